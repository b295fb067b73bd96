"""DuckDB reference queries that the tests use to verify the results of some corpus jobs."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload_digest), page_id) AS response
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(response = page_id, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM ranked
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[first:first + 4], ' ') FOR first IN range(1, greatest(len(words) - 3, 2))])
               AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, other_id
    FROM pairs JOIN sizes one ON one.doc_id = pairs.doc_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 75 * (one.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM texts
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
