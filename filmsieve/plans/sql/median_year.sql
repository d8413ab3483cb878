-- uses: parse_movies
SELECT quantile_disc(year, 0.5) AS median_year FROM parse_movies
