-- Every seed entry with whether the vocabulary knows it.
SELECT request_id, (u.i - 1)::INTEGER AS pos, u.w AS word, u.w IN (SELECT word FROM word_vectors) AS known
FROM seed_requests,
     LATERAL (SELECT unnest(s) AS w, generate_subscripts(s, 1) AS i
              FROM (SELECT string_split(regexp_replace(seeds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',') AS s)) u
WHERE seeds IS NOT NULL
