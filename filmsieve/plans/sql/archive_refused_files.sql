-- uses: csv_records
SELECT file_name, list_filter(
    ['movie_id', 'title', 'year', 'rating_score', 'rating_count', 'collect_count',
     'genres', 'countries', 'directors'],
    lambda required: NOT list_contains(fields, required)
) AS missing_columns
FROM csv_records
WHERE source = 'archive_files' AND number = 1 AND len(missing_columns) > 0
