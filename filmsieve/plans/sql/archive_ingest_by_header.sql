-- uses: csv_records, archive_refused_files
WITH headers AS (
    SELECT source, file_name, fields AS header
    FROM csv_records ANTI JOIN archive_refused_files USING (file_name)
    WHERE source = 'archive_files' AND number = 1
)
SELECT file_name,
    fields[list_position(header, 'movie_id')] AS movie_id,
    fields[list_position(header, 'title')] AS title,
    fields[list_position(header, 'year')] AS year,
    fields[list_position(header, 'rating_score')] AS rating_score,
    fields[list_position(header, 'rating_count')] AS rating_count,
    fields[list_position(header, 'collect_count')] AS collect_count,
    fields[list_position(header, 'genres')] AS genres,
    fields[list_position(header, 'countries')] AS countries,
    fields[list_position(header, 'directors')] AS directors,
    fields[list_position(header, 'summary')] AS summary,
    fields[list_position(header, 'original_title')] AS original_title,
    fields[list_position(header, 'runtime')] AS runtime
FROM csv_records JOIN headers USING (source, file_name)
WHERE number > 1
