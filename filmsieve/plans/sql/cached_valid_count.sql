-- uses: plain_valid_rows
SELECT count(*) AS valid_count FROM plain_valid_rows
