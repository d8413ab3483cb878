-- uses: word_counts
SELECT * FROM word_counts ORDER BY word_count DESC, word LIMIT 10
