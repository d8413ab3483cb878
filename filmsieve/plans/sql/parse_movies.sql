-- uses: parsed_numbers
SELECT * EXCLUDE (values_present) FROM parsed_numbers WHERE movie_id IS NOT NULL
