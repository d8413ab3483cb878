-- uses: plain_valid_rows
SELECT year, avg(rating_score) AS mean_score FROM plain_valid_rows GROUP BY year ORDER BY year
