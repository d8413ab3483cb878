-- uses: clean_movies
SELECT sum(rating_count)::BIGINT AS total FROM clean_movies
