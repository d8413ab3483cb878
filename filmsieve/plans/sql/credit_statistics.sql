-- The figures of every director credit as it is written.
-- uses: rated_films
SELECT piece,
    trim(piece, ' ') AS director,
    count(*) AS movie_count,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating,
    floor(100 * stddev_samp(rating_score) + 0.5 + 1e-10) / 100 AS rating_stddev
FROM rated_films, unnest(regexp_split_to_array(directors, '[,/]')) AS pieces (piece)
GROUP BY piece
