WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), triples AS (
    SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM texts
), places AS (
    SELECT row_no, place, if(a = 'general', 'gpl', a) AS label
    FROM triples
    WHERE (a IN ('mit', 'apache') AND b = 'license') OR (a = 'general' AND b = 'public' AND c = 'license')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words
