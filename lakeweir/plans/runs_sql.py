"""DuckDB reference SQL for the run history queries."""

from lakeweir.plans.common_sql import (
    OBJECT_IS_UPLOAD,
    format_iso_timestamp,
    to_local_time,
    minute_parts,
    stem,
)

TAGGED_RUNS = r"""(
    SELECT * EXCLUDE (tag, shift),
           if(abs(shift) <= 18 * 60 AND tag.clock >= '0001', try_cast(tag.clock AS TIMESTAMP) - to_minutes(shift), NULL)
               AS last_modified,
           if(coalesce(s3_last_modified, '') = '', started_at, last_modified) AS ingest_utc
    FROM (
        SELECT *, regexp_extract(
                   regexp_replace(s3_last_modified, 'Z$', '+00:00'),
                   '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)([+-])(\d\d):([0-5]\d)$',
                   ['clock', 'sign', 'hh', 'mm']
               ) AS tag,
               if(tag['sign'] = '-', -1, 1) * (try_cast(tag['hh'] AS INT) * 60 + try_cast(tag['mm'] AS INT)) AS shift
        FROM run_history
    )
)"""

PENDING_OBJECTS = f"""
    SELECT object_key, last_modified, min(listed_at) AS first_listed_at,
           max(listed_at) = (SELECT max(listed_at) FROM bucket_listings) AS still_listed
    FROM bucket_listings
    ANTI JOIN (SELECT s3_key AS object_key, last_modified FROM {TAGGED_RUNS}) USING (object_key, last_modified)
    WHERE {OBJECT_IS_UPLOAD} GROUP BY object_key, last_modified
"""

RUNS_TO_RETRY = f"""
    SELECT s3_key, last_modified, count(*) OVER version AS attempts,
           count(*) FILTER (status = 'SUCCESS') OVER version AS successes,
           if(successes = 0, 'retry', 'deduplicate') AS action,
           run_id AS last_run_id, status AS last_status, started_at AS last_started_at
    FROM {TAGGED_RUNS} WHERE s3_key IS NOT NULL AND last_modified IS NOT NULL
    WINDOW version AS (PARTITION BY s3_key, last_modified)
    QUALIFY successes <> 1 AND row_number() OVER (version ORDER BY started_at DESC, run_id DESC) = 1
"""

RUN_TAG_TIMES = f"""
    SELECT run_id,
           CASE WHEN last_modified IS NOT NULL THEN 'valid' WHEN ingest_utc IS NULL THEN 'invalid' ELSE 'missing' END
               AS tag_state,
           ingest_utc, {to_local_time("ingest_utc")} AS ingest_local, {format_iso_timestamp("ingest_utc")} AS iso_text
    FROM {TAGGED_RUNS}
"""

SILVER_KEYS = f"""
    SELECT *, count(*) OVER (PARTITION BY silver_key) - 1 AS clashes
    FROM (
        SELECT run_id, {minute_parts("ingest_utc")}, printf('%05d', epoch_us(started_at) // 1000000 % 100000) AS suffix,
               strftime({to_local_time("ingest_utc")}, 'silver/year=%Y/month=%m/day=%d/hour=%H/minute=%M/')
                   || {stem("s3_key")} || '_' || suffix || '.parquet' AS silver_key
        FROM {TAGGED_RUNS} WHERE s3_key IS NOT NULL AND ingest_utc IS NOT NULL
    )
"""
