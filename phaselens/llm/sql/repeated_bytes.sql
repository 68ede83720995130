WITH encoded AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), numbered AS (
    SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM encoded
), windows AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte,
           CASE WHEN place + 199 <= octet_length(bytes) THEN bytes[place:place + 199] END AS string
    FROM numbered
), counted AS (
    SELECT doc_id, place, byte, count(string) OVER (PARTITION BY string) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM counted
), marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span FROM judged
)
SELECT doc_id,
       count(byte) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
