-- uses: credit_statistics
SELECT director, movie_count, avg_rating
FROM credit_statistics
WHERE movie_count >= 5
ORDER BY avg_rating DESC, piece
LIMIT 20
