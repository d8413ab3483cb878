-- uses: rated_films
WITH weighted AS (
    SELECT movie_id, title, rating_score, rating_count,
        (
            (rating_count * score_units * count(*) OVER () + 100 * sum(score_units) OVER ())
            // ((rating_count::BIGINT + 100) * count(*) OVER ()) + 500_000
        ) // 1_000_000 / 1e6 AS weighted_score
    FROM rated_films
)
SELECT *, row_number() OVER (ORDER BY weighted_score DESC, rating_count DESC, movie_id) AS film_rank
FROM weighted
