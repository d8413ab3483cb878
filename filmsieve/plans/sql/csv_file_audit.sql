-- uses: csv_records
SELECT file_name, byte_size,
    count(fields) AS record_count,
    count(*) FILTER (len(fields) < 10) AS short_records,
    count(*) FILTER (len(fields) > 10) AS long_records,
    count(*) FILTER (contains(array_to_string(fields[1:10], ''), chr(10))) AS multiline_records,
    count(fields) FILTER (fields[1] IS NULL) AS keyless_records
FROM (SELECT file_name, strlen(content) AS byte_size FROM movie_files)
LEFT JOIN (FROM csv_records WHERE source = 'movie_files' AND number > 1) USING (file_name)
GROUP BY ALL
