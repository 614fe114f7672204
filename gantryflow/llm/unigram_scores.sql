-- The CRC-32 of each id's digits is worked out bit by bit, with the reflected polynomial 0xEDB88320.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        xor(list_reduce(
            flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295
        ), 4294967295) % 10 = 0 AS held_out,
        list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ), '') AS tokens
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, n
