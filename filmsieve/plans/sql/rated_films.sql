-- uses: described_films
SELECT * FROM described_films WHERE rating_score > 0 AND rating_count >= 100
