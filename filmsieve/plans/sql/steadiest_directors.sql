-- uses: credit_statistics
SELECT director, movie_count, avg_rating, rating_stddev
FROM credit_statistics
WHERE movie_count >= 3
ORDER BY rating_stddev, piece
LIMIT 20
