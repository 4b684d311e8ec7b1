"""DuckDB queries for the document jobs whose results can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""

# All columns of the likelihood job except the attention model's score. The empty string represents the end token.
UNIGRAM_SCORES = r"""
WITH RECURSIVE crc_steps AS (
    SELECT DISTINCT doc_id, 0 AS step, 4294967295::BIGINT AS crc FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
        xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1))
    FROM crc_steps WHERE step < 8 * length(doc_id::VARCHAR)
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(xor(crc, 4294967295) % 7 = 2, false) AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents LEFT JOIN (FROM crc_steps WHERE step = 8 * length(doc_id::VARCHAR)) USING (doc_id)
), tokens AS (
    SELECT number, doc_id, held_out, unnest(list_append(regexp_extract_all(folded, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, n
"""
