-- uses: cast_lenient
SELECT *
FROM cast_lenient
WHERE movie_id IS NOT NULL AND year IS NOT NULL AND rating_score > 0 AND rating_count >= 100
