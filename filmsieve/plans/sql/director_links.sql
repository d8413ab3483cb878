-- Every two directors who share a film, in both directions, and every director with themselves.
-- uses: described_films
SELECT DISTINCT director, unnest(director_set) AS partner
FROM (SELECT unnest(director_set) AS director, director_set FROM described_films)
