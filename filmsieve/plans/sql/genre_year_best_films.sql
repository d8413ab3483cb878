-- uses: rated_films
SELECT genre, year,
    row_number() OVER (
        PARTITION BY genre, year ORDER BY rating_score DESC, rating_count DESC, movie_id
    )::INTEGER AS place,
    movie_id, title, rating_score, rating_count
FROM rated_films, unnest(genre_set) AS entries (genre)
WHERE year IS NOT NULL
QUALIFY place <= 3
