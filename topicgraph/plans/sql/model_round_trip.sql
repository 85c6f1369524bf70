-- The saved vocabulary, unchanged.
SELECT word, vector FROM word_vectors
