-- uses: described_films
WITH films AS (
    SELECT genre_set,
        list_distinct(regexp_extract_all(summary, '[^\pZ\t-\r\x{85}\x1c-\x1f]+')) AS word_set
    FROM described_films
    WHERE len(genre_set) > 0 AND len(word_set) > 0
), per_genre AS (
    SELECT genre, count(*) AS genre_size FROM films, unnest(genre_set) AS genres (genre) GROUP BY ALL
), usages AS (
    SELECT genre_set, unnest(word_set) AS word FROM films
), per_word AS (
    SELECT word, count(*) AS all_films FROM usages GROUP BY ALL
), per_pair AS (
    SELECT genre, word, count(*) AS genre_films
    FROM (SELECT unnest(genre_set) AS genre, word FROM usages)
    GROUP BY ALL
), scored AS (
    SELECT *, genre_films * (SELECT count(*) FROM films) - genre_size * all_films AS surplus
    FROM per_pair JOIN per_genre USING (genre) JOIN per_word USING (word)
)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY surplus DESC, word)::INTEGER AS place,
    word, genre_films, all_films,
    surplus / (SELECT count(*) FROM films) AS excess
FROM scored
QUALIFY place <= 10
