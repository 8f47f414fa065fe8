"""DuckDB implementations of the corpus reports that can be expressed in SQL."""

SUBSTRING_DEDUP_REPORT = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([md5(array_to_string(words[i : i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS content
    FROM texts
),
later AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""

EXACT_DUPLICATE_GROUPS = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY text)"""
