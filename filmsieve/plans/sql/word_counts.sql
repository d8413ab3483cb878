SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(line_text, '[^\pZ\t-\r\x{85}\x1c-\x1f]+')) AS word FROM text_lines)
GROUP BY word
