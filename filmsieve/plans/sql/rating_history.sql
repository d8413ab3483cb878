-- uses: accepted_updates
WITH crawls AS (
    SELECT DISTINCT ON (movie_id, crawled_at) *, [if(delisted, -1, rating_score)] AS state
    FROM accepted_updates
    ORDER BY update_id DESC
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at)
        - row_number() OVER (PARTITION BY movie_id, state ORDER BY crawled_at) AS run
    FROM crawls
)
SELECT movie_id,
    min(crawled_at) AS valid_from,
    lead(min(crawled_at)) OVER (PARTITION BY movie_id ORDER BY min(crawled_at)) AS valid_to,
    state[1] AS rating_score,
    count(*) AS crawl_count,
    last(rating_count ORDER BY crawled_at) AS last_votes
FROM runs
GROUP BY movie_id, state, delisted, run
QUALIFY NOT delisted
