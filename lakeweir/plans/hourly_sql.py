"""DuckDB reference SQL for the hourly query that does not require decoding files."""

from lakeweir.plans.common_sql import to_local_time

HOURS_FROM_MINUTES = f"""
    SELECT year(source_modified) AS "year", month(source_modified) AS "month", day(source_modified) AS "day",
           hour(source_modified) AS "hour",
           count(DISTINCT date_trunc('minute', {to_local_time("source_modified")})) AS minute_folders,
           1::BIGINT AS data_files, count(*) AS row_count, count(DISTINCT id) AS id_count,
           sum(valor) FILTER (isfinite(valor)) AS valor_sum
    FROM (SELECT DISTINCT * FROM batch_rows) GROUP BY ALL
"""
