-- uses: rated_films
SELECT genre, country, period AS decade,
    count(*) AS movie_count,
    avg(rating_score) AS mean_score,
    sum(rating_count)::BIGINT AS total_votes
FROM rated_films,
    unnest(list_append(genre_set, NULL)) AS by_genre (genre),
    unnest(list_append(country_set, NULL)) AS by_country (country),
    unnest([rated_films.decade, NULL]) AS by_decade (period)
GROUP BY genre, country, period
