"""DuckDB SQL reference implementations of selected corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES_SQL = f"""
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, text_sha256
FROM digests WINDOW equal AS (PARTITION BY text_sha256)
"""
