"""DuckDB reference SQL for the upload query that does not require decoding files."""

FINGERPRINTS = """
    SELECT *, count(*) OVER (PARTITION BY sha256) AS copies, first(object_key) OVER arrival AS first_key,
           first(last_modified) OVER arrival AS first_modified, row_number() OVER arrival > 1 AS is_resend
    FROM (
        SELECT DISTINCT object_key, last_modified, octet_length(content) AS byte_count, sha256(content) AS sha256
        FROM ingest_objects WHERE NOT ends_with(object_key, '/')
    )
    WINDOW arrival AS (PARTITION BY sha256 ORDER BY last_modified, object_key)
"""
