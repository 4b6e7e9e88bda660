"""DuckDB reference SQL for the bucket queries."""

from lakeweir.plans.common_sql import (
    OBJECT_IS_UPLOAD,
    file_name,
    format_iso_timestamp,
    stem,
    table_name,
)

_LATEST_LISTING = """(
    SELECT object_key, last_modified, size_bytes FROM bucket_listings
    WHERE listed_at = (SELECT max(listed_at) FROM bucket_listings)
)"""
_UPLOADS = f"(SELECT * FROM bucket_listings WHERE {OBJECT_IS_UPLOAD})"
_LOOSE_FILE_BACKLOG = f"""(
    SELECT *, row_number() OVER (ORDER BY object_key) AS place, (place - 1) // 1000 + 1 AS run_no,
           strftime(last_modified, 'silver/parquet_by_hour/year=%Y/month=%m/day=%d/hour=%H/')
               || {file_name("object_key")} AS destination_key
    FROM {_LATEST_LISTING} WHERE starts_with(object_key, 'landing/parquet/') AND ends_with(lower(object_key), '.parquet')
)"""
_HOUR_LABELS = """
    year(last_modified)::INT AS "year", strftime(last_modified, '%m') AS "month",
    strftime(last_modified, '%d') AS "day", strftime(last_modified, '%H') AS "hour"
"""

# Replay the polls in order to compute the cursor before and after each one.
_CURSORS = f"""(
    WITH RECURSIVE polls AS (
        SELECT listed_at, row_number() OVER (ORDER BY listed_at) AS poll_no,
               max(last_modified) FILTER ({OBJECT_IS_UPLOAD}) AS newest
        FROM bucket_listings GROUP BY listed_at
    ),
    replay AS (
        SELECT poll_no, listed_at, NULL::TIMESTAMP AS cursor_before, coalesce(newest, listed_at) AS cursor_after
        FROM polls WHERE poll_no = 1
        UNION ALL
        SELECT polls.poll_no, polls.listed_at, cursor_after, if(newest > cursor_after, newest, cursor_after)
        FROM replay JOIN polls ON polls.poll_no = replay.poll_no + 1
    )
    SELECT * EXCLUDE (poll_no) FROM replay
)"""
_IS_REQUESTED = "cursor_before IS NULL OR last_modified > cursor_before"

INGEST_OBJECTS = f"SELECT *, object_key[8:] AS relative_key FROM {_LATEST_LISTING} WHERE {OBJECT_IS_UPLOAD}"

OBJECTS_SINCE_CURSOR = f"""
    SELECT *, row_number() OVER (ORDER BY last_modified, object_key) AS position,
           max(last_modified) OVER () AS next_cursor
    FROM {_LATEST_LISTING} WHERE {OBJECT_IS_UPLOAD} AND last_modified > TIMESTAMP '2025-10-26 23:59:59'
"""

RUN_REQUESTS = f"""
    SELECT listed_at, row_number() OVER (PARTITION BY listed_at ORDER BY last_modified, object_key) AS position,
           object_key AS s3_key, {format_iso_timestamp("last_modified")} AS s3_last_modified,
           s3_last_modified || '|' || object_key AS run_key
    FROM {_UPLOADS} JOIN {_CURSORS} USING (listed_at) WHERE {_IS_REQUESTED}
"""

POLL_REPORT = f"""
    SELECT listed_at, count(object_key) AS objects_seen, cursor_before,
           count(object_key) FILTER ({_IS_REQUESTED}) AS requested,
           coalesce(sum(size_bytes) FILTER ({_IS_REQUESTED}), 0)::BIGINT AS requested_bytes, cursor_after,
           last(object_key ORDER BY last_modified, object_key) FILTER ({_IS_REQUESTED}) AS last_key
    FROM {_CURSORS} LEFT JOIN {_UPLOADS} USING (listed_at)
    GROUP BY listed_at, cursor_before, cursor_after
"""

MISSED_OBJECTS = f"""
    SELECT object_key, last_modified, listed_at AS first_listed_at, cursor_before AS cursor_at,
           if(last_modified = cursor_before, 'tie', 'late') AS reason
    FROM (SELECT object_key, last_modified, min(listed_at) AS listed_at FROM {_UPLOADS} GROUP BY ALL)
    JOIN {_CURSORS} USING (listed_at) WHERE last_modified <= cursor_before
"""

LISTING_CHANGES = """
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY listed_at) AS poll_no FROM bucket_listings),
    earlier AS (
        SELECT poll_no + 1 AS poll_no, object_key, last_modified AS old_modified, size_bytes AS old_size FROM numbered
    ),
    later AS (SELECT poll_no, object_key, last_modified AS new_modified, size_bytes AS new_size FROM numbered)
    SELECT listed_at, object_key,
           CASE WHEN old_size IS NULL THEN 'added' WHEN new_size IS NULL THEN 'removed' ELSE 'modified' END AS change,
           old_modified, old_size, new_modified, new_size
    FROM earlier FULL JOIN later USING (poll_no, object_key)
    JOIN (SELECT DISTINCT poll_no, listed_at FROM numbered WHERE poll_no > 1) USING (poll_no)
    WHERE NOT ends_with(object_key, '/')
      AND (old_modified IS DISTINCT FROM new_modified OR old_size IS DISTINCT FROM new_size)
"""

UPLOAD_FORMATS = rf"""
    SELECT DISTINCT object_key, nullif(regexp_extract(lower(object_key), '\.(xlsx|xls|csv)$', 1), '') AS format,
           format IS NOT NULL AS accepted
    FROM {_UPLOADS}
"""

TABLE_NAMES = f"""
    SELECT DISTINCT object_key, {file_name("object_key")} AS file_name, {stem("object_key")} AS stem,
           {table_name("object_key")} AS table_name, 'silver.' || table_name AS full_name
    FROM {_UPLOADS}
"""

TABLE_NAME_COLLISIONS = rf"""
    SELECT table_name, stem, count(*) OVER (PARTITION BY table_name) AS stems, objects, first_modified,
           row_number() OVER (PARTITION BY table_name ORDER BY first_modified, stem) = 1 AS is_first
    FROM (
        SELECT {table_name("object_key")} AS table_name, {stem("object_key")} AS stem,
               count(DISTINCT object_key) AS objects, min(last_modified) AS first_modified
        FROM {_UPLOADS} WHERE regexp_matches(lower(object_key), '\.(xlsx|xls|csv)$') GROUP BY ALL
    )
    QUALIFY stems > 1
"""

LOOSE_FILES = f"SELECT object_key, last_modified, size_bytes, place <= 500 AS in_next_run FROM {_LOOSE_FILE_BACKLOG}"

HOUR_DESTINATIONS = f"""
    SELECT object_key, {_HOUR_LABELS}, destination_key, count(*) OVER same AS same_destination,
           object_key < max(object_key) OVER same AS would_be_lost,
           destination_key IN (SELECT object_key FROM {_LATEST_LISTING}) AS destination_exists
    FROM {_LOOSE_FILE_BACKLOG} WINDOW same AS (PARTITION BY destination_key)
"""

TOUCHED_PARTITIONS = f"""
    SELECT run_no, {_HOUR_LABELS}, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
           string_agg(destination_key, chr(10) ORDER BY object_key) AS destination_keys
    FROM {_LOOSE_FILE_BACKLOG} GROUP BY ALL
"""

BACKLOG_RUNS = f"""
    WITH loose AS (SELECT *, date_trunc('hour', last_modified) AS hour_start FROM {_LOOSE_FILE_BACKLOG}),
    rewrites AS (
        SELECT visit.run_no, hour_start, sum(size_bytes) AS bytes, min(loose.run_no) = visit.run_no AS is_new
        FROM (SELECT DISTINCT run_no, hour_start FROM loose) visit JOIN loose USING (hour_start)
        WHERE loose.run_no <= visit.run_no GROUP BY visit.run_no, hour_start
    )
    SELECT * FROM (
        SELECT run_no, count(*) AS files, sum(size_bytes)::BIGINT AS moved_bytes,
               min(object_key) AS first_key, max(object_key) AS last_key
        FROM loose GROUP BY run_no
    ) JOIN (
        SELECT run_no, count(*) AS touched_hours, count(*) FILTER (is_new) AS new_hours,
               sum(bytes)::BIGINT AS rewritten_bytes
        FROM rewrites GROUP BY run_no
    ) USING (run_no)
"""

SMALL_FILES = f"""
    SELECT regexp_replace(object_key, '[^/]*$', '') AS folder, count(*) AS files,
           sum(size_bytes)::BIGINT AS total_bytes, min(size_bytes) AS smallest_bytes, max(size_bytes) AS largest_bytes,
           count(*) FILTER (size_bytes < 134217728) AS small_files,
           greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS target_files,
           files > target_files AS needs_compaction, ends_with(folder, '_tmp/') AS is_staging
    FROM {_LATEST_LISTING}
    WHERE regexp_matches(object_key, '^(silver|warehouse)/') AND ends_with(lower(object_key), '.parquet')
    GROUP BY folder
"""

FOLDER_TOTALS = f"""
    SELECT coalesce(array_to_string(pieces[1:depth], '/'), '') || if(depth > 0, '/', '') AS folder, depth,
           count(*) AS objects, count(*) FILTER (depth = len(pieces) - 1) AS direct_objects,
           sum(size_bytes)::BIGINT AS total_bytes, min(last_modified) AS oldest, max(last_modified) AS newest
    FROM (
        SELECT *, string_split(object_key, '/') AS pieces, unnest(range(len(pieces))) AS depth
        FROM {_LATEST_LISTING} WHERE NOT ends_with(object_key, '/')
    )
    GROUP BY ALL
"""
