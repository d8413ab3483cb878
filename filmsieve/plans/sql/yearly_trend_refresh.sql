-- uses: film_versions
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', received_at AT TIME ZONE 'UTC')::DATE AS week_start
    FROM movie_updates
), editions AS (
    SELECT DISTINCT ON (week_start, movie_id) *, round(rating_score * 1e12)::HUGEINT AS score_units
    FROM weeks JOIN film_versions ON received_at IS NULL OR received_at < week_start + 7
    ORDER BY crawled_at DESC, update_id DESC
)
SELECT week_start, year,
    count(*) AS total_movies,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating,
    sum(rating_count)::BIGINT AS total_ratings
FROM editions
WHERE NOT delisted AND rating_score > 0 AND rating_count >= 100 AND year BETWEEN 2000 AND 2020
GROUP BY ALL
