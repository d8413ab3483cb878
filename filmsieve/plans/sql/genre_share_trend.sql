-- uses: rated_films
WITH years AS (
    SELECT year, count(*) AS films FROM rated_films GROUP BY year
), cells AS (
    SELECT genre, year, count(*) AS movie_count, sum(rating_score) AS scores
    FROM rated_films, unnest(genre_set) AS entries (genre)
    GROUP BY ALL
)
SELECT cell.genre, cell.year, cell.movie_count,
    cell.movie_count / this_year.films AS film_share,
    coalesce(cell_before.movie_count, 0) / year_before.films AS previous_share,
    (
        SELECT sum(scores) / sum(movie_count)
        FROM cells AS near
        WHERE near.genre = cell.genre AND near.year BETWEEN cell.year - 4 AND cell.year
    ) AS five_year_score
FROM cells AS cell
JOIN years AS this_year ON this_year.year = cell.year
LEFT JOIN years AS year_before ON year_before.year = cell.year - 1
LEFT JOIN cells AS cell_before ON cell_before.genre = cell.genre AND cell_before.year = cell.year - 1
