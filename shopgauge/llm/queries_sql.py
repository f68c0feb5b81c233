"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

# Hex-encode text (two digits per byte), since DuckDB only slices strings by character.
REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents),
bytes AS (
    SELECT doc_id, n_bytes, unnest(range(n_bytes)) AS place,
           unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM bytes),
repeats AS (
    SELECT *, place + 50 <= n_bytes AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeated
    FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats),
edges AS (
    SELECT *, removed AND NOT lag(removed, 1, FALSE) OVER (
        PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, texts.n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN edges USING (doc_id)
GROUP BY doc_id, texts.n_bytes
"""
