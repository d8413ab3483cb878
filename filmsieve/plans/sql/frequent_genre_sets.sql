-- uses: rated_films
WITH RECURSIVE entries AS (
    SELECT movie_id, rating_score, unnest(genre_set) AS genre FROM rated_films
), films AS (
    SELECT count(DISTINCT movie_id) FROM entries
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY genre) / (FROM films) AS own_support FROM entries
), subsets AS (
    SELECT movie_id, rating_score, [genre] AS items, own_support AS by_chance FROM singles
    UNION ALL
    SELECT movie_id, singles.rating_score, list_append(items, genre), by_chance * own_support
    FROM subsets JOIN singles USING (movie_id)
    WHERE genre > items[-1]
)
SELECT array_to_string(items, '/') AS genre_set,
    len(items)::INTEGER AS set_size,
    count(*) AS movie_count,
    avg(rating_score) AS mean_score,
    count(*) / (FROM films) AS support,
    count(*) / (FROM films) / max(by_chance) AS lift
FROM subsets
WHERE len(items) > 1
GROUP BY items
HAVING 1000 * count(*) >= (FROM films)
