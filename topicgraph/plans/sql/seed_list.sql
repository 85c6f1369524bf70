-- Comma-separated seed entries per request, weight 0.3, empty entries and repeats kept.
SELECT request_id, (u.i - 1)::INTEGER AS pos, u.w AS word, 0.3::DOUBLE AS weight
FROM seed_requests,
     LATERAL (SELECT unnest(s) AS w, generate_subscripts(s, 1) AS i
              FROM (SELECT string_split(regexp_replace(seeds, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',') AS s)) u
WHERE seeds IS NOT NULL
