"""DuckDB reference SQL for the final results of the streaming queries."""

from lakeweir.plans import silver_sql
from lakeweir.plans.common_sql import (
    DATED_BATCH_ROWS,
    OBJECT_IS_UPLOAD,
    format_iso_timestamp,
    minute_parts,
)

VERSION_REQUESTS = f"""
    SELECT s3_last_modified || '|' || s3_key AS run_key, *
    FROM (
        SELECT DISTINCT object_key AS s3_key, {format_iso_timestamp("last_modified")} AS s3_last_modified
        FROM bucket_listings WHERE {OBJECT_IS_UPLOAD}
    )
"""

BATCH_ROWS_BY_MINUTE = (
    f"SELECT DISTINCT *, {minute_parts('source_modified')} FROM batch_rows"
)

NEWEST_TRANSACTIONS = (
    f"SELECT * EXCLUDE (first_seen) FROM ({silver_sql.LATEST_TRANSACTIONS})"
)

BATCH_DAYS = f"""
    SELECT value_date, count(*) AS row_count, count(DISTINCT source_key) AS sources, sum(valor) AS valor_sum
    FROM {DATED_BATCH_ROWS} GROUP BY value_date
"""
