-- uses: rated_films
WITH credits AS (
    SELECT *, unnest(director_set) AS director FROM rated_films
), genre_counts AS (
    SELECT director, genre, count(*) AS films
    FROM credits, unnest(genre_set) AS entries (genre)
    GROUP BY ALL
), main_genres AS (
    SELECT director, first(genre ORDER BY films DESC, genre) AS main_genre
    FROM genre_counts
    GROUP BY director
)
SELECT director,
    count(*) AS movie_count,
    min(year) AS first_year,
    max(year) AS last_year,
    sum(rating_count)::BIGINT AS total_votes,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating,
    first(movie_id ORDER BY rating_score DESC, rating_count DESC, movie_id) AS best_movie_id,
    main_genre
FROM credits LEFT JOIN main_genres USING (director)
GROUP BY director, main_genre
