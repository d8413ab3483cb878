-- uses: credit_statistics
SELECT director, movie_count, avg_rating
FROM credit_statistics
ORDER BY movie_count DESC, piece
LIMIT 20
