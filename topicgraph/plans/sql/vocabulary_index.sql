-- Dense 0-based id of each vocabulary word in code-point order.
SELECT word, (row_number() OVER (ORDER BY word) - 1)::BIGINT AS word_id FROM word_vectors
