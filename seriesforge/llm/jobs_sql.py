"""Brute-force DuckDB reference queries for the jobs that produce exact results."""

ARCHIVED_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
compared AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS last
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(page_id = last, 'response', 'revisit') AS record_type, nullif(last, page_id) AS refers_to
FROM compared
"""

NEAREST_SIGN_CODES = """
WITH codes AS (
    SELECT vec_id, array_to_string([if(value > 0, '1', '0') FOR value IN embedding], '') AS code
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
      AND list_bool_or([value <> 0 FOR value IN embedding])
),
distances AS (
    SELECT asking.vec_id AS query_id, other.vec_id, hamming(asking.code, other.code) AS distance
    FROM codes AS asking JOIN codes AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
       vec_id, distance::INT AS distance
FROM distances
QUALIFY rank <= 10
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION
    SELECT other_id, root FROM reached JOIN links USING (doc_id) WHERE root < other_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(root) AS component_id,
       min(root) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""
