-- uses: judged_records
SELECT movie_id, title, year, rating_score, rating_count, reason
FROM judged_records
WHERE reason IS NOT NULL
