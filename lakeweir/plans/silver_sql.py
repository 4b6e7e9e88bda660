"""DuckDB reference SQL for the silver queries."""

from lakeweir.plans.common_sql import (
    NEWEST_FIRST,
    TRANSACTION_VALUES,
    select_current_rows,
    minute_parts,
    table_name,
)

_DISTINCT_ROWS = "(SELECT DISTINCT * FROM transaction_rows)"
_SECOND_LOAD_START = "TIMESTAMP '2025-10-27'"
_IS_ON_LONGEST_DAY = (
    "source_modified >= '2025-10-25 22:00' AND source_modified < '2025-10-26 23:00'"
)

ROWS_BY_MINUTE = f"SELECT *, {minute_parts('source_modified')} FROM {_DISTINCT_ROWS}"

MINUTES_OF_DAY = f"""
    SELECT "hour", "minute", count(*) AS row_count, count(DISTINCT (source_key, source_modified)) AS versions,
           count(DISTINCT id_transaccion) AS transactions,
           min(source_modified) AS first_upload, max(source_modified) AS last_upload
    FROM ({ROWS_BY_MINUTE}) WHERE {_IS_ON_LONGEST_DAY} GROUP BY ALL
"""

RELOADED_FOLDERS = f"""
    SELECT {minute_parts("source_modified")}, count(*) AS rows_before,
           if(bool_or({_IS_ON_LONGEST_DAY}), count(DISTINCT (source_key, row_no)) FILTER (is_current), count(*))
               AS rows_after
    FROM (
        SELECT *, source_modified = max(source_modified) OVER (PARTITION BY source_key) AS is_current
        FROM transaction_rows
    )
    GROUP BY 1, 2, 3, 4, 5
"""

TABLE_GROWTH = f"""
    SELECT *, (sum(inserted_rows) OVER appends)::BIGINT AS rows_after, row_number() OVER appends = 1 AS created_table
    FROM (
        SELECT source_key, source_modified, {table_name("source_key")} AS table_name, count(*) AS inserted_rows
        FROM {_DISTINCT_ROWS} GROUP BY ALL
    )
    WHERE table_name <> '' WINDOW appends AS (PARTITION BY table_name ORDER BY source_modified, source_key)
"""

ROWS_AS_OF = f"""
    SELECT *, min(source_modified) FILTER (source_modified > {_SECOND_LOAD_START}) OVER source AS replaced_at
    FROM {_DISTINCT_ROWS} WINDOW source AS (PARTITION BY source_key)
    QUALIFY source_modified = max(source_modified) FILTER (source_modified <= {_SECOND_LOAD_START}) OVER source
"""

CURRENT_ROWS = f"SELECT * FROM {select_current_rows('transaction_rows')}"

LATEST_TRANSACTIONS = f"""
    SELECT id_transaccion, {TRANSACTION_VALUES}, source_key, source_modified, row_no,
           min(source_modified) OVER (PARTITION BY id_transaccion) AS first_seen
    FROM transaction_rows WHERE id_transaccion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY {NEWEST_FIRST}) = 1
"""


def _batch_state(condition: str) -> str:
    return f"""(
        SELECT id, struct_pack(fecha, valor, source_key, source_modified) AS state
        FROM {select_current_rows(f"(SELECT * FROM batch_rows WHERE {condition})")} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
    )"""


BATCH_MERGE_ACTIONS = f"""
    SELECT id,
           CASE WHEN earlier.state IS NULL THEN 'inserted' WHEN later.state IS NULL THEN 'deleted'
                WHEN earlier.state.fecha IS DISTINCT FROM later.state.fecha
                  OR earlier.state.valor IS DISTINCT FROM later.state.valor THEN 'updated'
                ELSE 'unchanged' END AS action,
           unnest(coalesce(later.state, earlier.state))
    FROM {_batch_state(f"source_modified < {_SECOND_LOAD_START}")} earlier
    FULL JOIN {_batch_state("true")} later USING (id)
"""

VERSION_CHANGES = f"""
    WITH numbered AS (
        SELECT *, dense_rank() OVER (PARTITION BY source_key ORDER BY source_modified) AS version_no
        FROM transaction_rows
    ),
    kept AS (
        SELECT source_key, version_no, id_transaccion, arg_max(struct_pack({TRANSACTION_VALUES}), row_no) AS later
        FROM numbered WHERE id_transaccion IS NOT NULL GROUP BY ALL
    )
    SELECT source_key, source_modified,
           CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS change,
           id_transaccion, unnest(coalesce(later, earlier))
    FROM kept
    FULL JOIN (SELECT source_key, version_no + 1 AS version_no, id_transaccion, later AS earlier FROM kept)
        USING (source_key, version_no, id_transaccion)
    JOIN (SELECT DISTINCT source_key, version_no, source_modified FROM numbered) USING (source_key, version_no)
    WHERE earlier IS DISTINCT FROM later
"""

DUPLICATION_STATS = f"""
    SELECT source_key, count(DISTINCT source_modified) AS versions,
           count(DISTINCT (source_modified, row_no)) AS appended_rows, count(*) - appended_rows AS redelivered_rows,
           count(DISTINCT row_no) FILTER (source_modified = newest) AS current_rows,
           count(DISTINCT (id_transaccion, {TRANSACTION_VALUES})) AS distinct_rows,
           appended_rows / current_rows AS inflation
    FROM (SELECT *, max(source_modified) OVER (PARTITION BY source_key) AS newest FROM transaction_rows)
    GROUP BY source_key
"""

SOURCE_GROUPS = """
    WITH RECURSIVE holdings AS (
        SELECT *, min(source_key) OVER holders AS least_holder, count(*) OVER holders > 1 AS is_shared
        FROM (SELECT DISTINCT source_key, id_transaccion FROM transaction_rows WHERE id_transaccion IS NOT NULL)
        WINDOW holders AS (PARTITION BY id_transaccion)
    ),
    links AS (
        SELECT source_key AS here, least_holder AS there FROM holdings
        UNION SELECT least_holder, source_key FROM holdings
    ),
    reach AS (
        SELECT DISTINCT source_key, source_key AS reached FROM transaction_rows
        UNION SELECT source_key, there FROM reach JOIN links ON reached = here
    )
    SELECT source_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size,
           coalesce(shared_ids, 0) AS shared_ids
    FROM (SELECT source_key, min(reached) AS group_key FROM reach GROUP BY ALL)
    LEFT JOIN (SELECT source_key, count(*) AS shared_ids FROM holdings WHERE is_shared GROUP BY ALL) USING (source_key)
"""

BATCH_ID_GAPS = f"""
    SELECT id + 1 AS gap_start, lead(id) OVER ids - 1 AS gap_end, gap_end - id AS missing_ids,
           holder AS source_before, lead(holder) OVER ids AS source_after
    FROM (SELECT id, min(source_key) AS holder FROM {select_current_rows("batch_rows")} WHERE id IS NOT NULL GROUP BY id)
    WINDOW ids AS (ORDER BY id) QUALIFY missing_ids > 0
"""
