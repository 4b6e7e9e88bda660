"""DuckDB reference SQL for the model, data quality and ad-hoc queries."""

from lakeweir.plans.common_sql import (
    DATED_BATCH_ROWS,
    NEWEST_FIRST,
    TRANSACTION_VALUES,
    select_current_rows,
)


def _normalize_text(column: str) -> str:
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"nullif(lower(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')), '') AS {column}"


def _finite_or_null(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, NULL)"


_AMOUNT = f"""
    cantidad * {_finite_or_null("precio_unitario")} * (1 - coalesce({_finite_or_null("descuento")}, 0))
    + coalesce({_finite_or_null("coste_envio")}, 0)
"""

CLEAN_TRANSACTIONS = f"""
    SELECT id_transaccion, id_producto, id_cliente, fecha_evento, fecha_evento::DATE AS event_date, cantidad,
           {_normalize_text("region")}, {_normalize_text("metodo_pago")}, {_finite_or_null(_AMOUNT)} AS amount
    FROM transaction_rows WHERE id_transaccion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY {NEWEST_FIRST}) = 1
"""

CUSTOMER_SUMMARY = f"""
    SELECT id_cliente, count(*) AS transactions, count(DISTINCT id_producto) AS products,
           count(DISTINCT event_date) AS active_days, sum(amount) AS revenue,
           min(fecha_evento) AS first_event, max(fecha_evento) AS last_event,
           first(metodo_pago ORDER BY uses DESC, metodo_pago) AS usual_payment
    FROM (SELECT *, count(metodo_pago) OVER (PARTITION BY id_cliente, metodo_pago) AS uses FROM ({CLEAN_TRANSACTIONS}))
    WHERE id_cliente IS NOT NULL GROUP BY id_cliente
"""

BATCH_MONTHS = f"""
    SELECT date_trunc('month', value_date)::DATE AS "month", count(*) AS row_count,
           count(DISTINCT source_key) AS sources, count(valor) AS valor_count, sum(valor) AS valor_sum,
           avg(valor) AS valor_avg, min(valor) AS valor_min, max(valor) AS valor_max
    FROM {DATED_BATCH_ROWS} GROUP BY ALL
"""

DAILY_REVENUE = f"""
    SELECT event_date, region, count(*) AS transactions, count(DISTINCT id_cliente) AS customers,
           sum(cantidad)::BIGINT AS units, sum(amount) AS revenue
    FROM ({CLEAN_TRANSACTIONS}) GROUP BY ALL
"""

TRANSACTION_HISTORY = f"""
    WITH observations AS (
        SELECT *, struct_pack({TRANSACTION_VALUES}) AS tracked FROM transaction_rows WHERE id_transaccion IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_transaccion, source_modified ORDER BY {NEWEST_FIRST}) = 1
    ),
    openings AS (
        SELECT * FROM observations
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id_transaccion ORDER BY source_modified)
    )
    SELECT id_transaccion, {TRANSACTION_VALUES}, source_modified AS valid_from,
           lead(source_modified) OVER history AS valid_to, row_number() OVER history AS version_no
    FROM openings WINDOW history AS (PARTITION BY id_transaccion ORDER BY source_modified)
"""

_FAILURE_CONDITIONS = {
    "customer_not_null": "id_cliente IS NULL",
    "discount_range": "descuento NOT BETWEEN 0 AND 0.25",
    "event_not_null": "fecha_evento IS NULL",
    "id_not_null": "id_transaccion IS NULL",
    "id_unique": "id_uses > 1",
    "price_range": "precio_unitario NOT BETWEEN 5 AND 500",
    "quantity_range": "cantidad NOT BETWEEN 1 AND 10",
    "region_accepted": "region NOT IN ('Norte', 'Sur', 'Este', 'Oeste', 'Centro')",
}
_TESTED_ROWS = f"""(
    SELECT *, count(id_transaccion) OVER (PARTITION BY id_transaccion) AS id_uses
    FROM {select_current_rows("transaction_rows")}
)"""

RULE_FAILURES = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, count(*) AS checked, count(*) FILTER ({condition}) AS failures, failures = 0 AS passed
    FROM {_TESTED_ROWS}
    """ for rule, condition in _FAILURE_CONDITIONS.items())

FAILED_ROWS = f"""
    SELECT * EXCLUDE (id_uses),
           concat_ws(',', {", ".join(f"if({condition}, '{rule}', NULL)" for rule, condition in _FAILURE_CONDITIONS.items())}) AS failed_rules
    FROM {_TESTED_ROWS} WHERE failed_rules <> ''
"""

BUILD_REPORT = f"""
    SELECT rule AS node, 'test' AS kind, failures AS row_count, if(passed, 'ok', 'warn') AS status
    FROM ({RULE_FAILURES})
    UNION ALL SELECT 'model_clean_transactions', 'view', count(*), 'ok' FROM ({CLEAN_TRANSACTIONS})
    UNION ALL SELECT 'model_customer_summary', 'view', count(*), 'ok' FROM ({CUSTOMER_SUMMARY})
    UNION ALL SELECT 'model_incremental_daily', 'view', count(*), 'ok' FROM ({DAILY_REVENUE})
    UNION ALL SELECT 'model_batch_monthly', 'view', count(*), 'ok' FROM ({BATCH_MONTHS})
    UNION ALL SELECT 'snapshot_history', 'snapshot', count(*), 'ok' FROM ({TRANSACTION_HISTORY})
"""

MISSING_PARENTS = " UNION ALL ".join(
    f"""
    SELECT '{foreign_key}' AS child_column, count(*) AS checked, count(*) - count({foreign_key}) AS null_rows,
           count({foreign_key}) FILTER ({parent_key} IS NULL) AS failures,
           count(DISTINCT {foreign_key}) FILTER ({parent_key} IS NULL) AS missing_keys, failures = 0 AS passed
    FROM {child_table} LEFT JOIN (SELECT DISTINCT {parent_key} FROM {parent_table}) ON {foreign_key} = {parent_key}
    """
    for child_table, foreign_key, parent_table, parent_key in [
        ("lineitem", "l_orderkey", "orders", "o_orderkey"),
        ("lineitem", "l_partkey", "part", "p_partkey"),
        ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
        ("orders", "o_custkey", "customer", "c_custkey"),
        ("customer", "c_nationkey", "nation", "n_nationkey"),
        ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ]
)

REVENUE_BY_NATION = f"""
    SELECT r_name, n_name, year(o_orderdate) AS order_year, count(*) AS line_count,
           count(DISTINCT o_orderkey) AS order_count, sum({_finite_or_null("l_extendedprice * (1 - l_discount)")}) AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
    GROUP BY ALL
"""

REGION_PAYMENT_TOTALS = f"""
    SELECT ['detail', 'region', 'payment', 'total'][grouping(region, metodo_pago) + 1] AS level, region, metodo_pago,
           count(*) AS transactions, count(DISTINCT id_cliente) AS customers,
           sum(amount) AS revenue, avg(amount) AS average_amount
    FROM ({CLEAN_TRANSACTIONS}) GROUP BY CUBE (region, metodo_pago) HAVING count(*) > 0
"""

TOP_PRODUCTS = f"""
    WITH monthly AS (
        SELECT date_trunc('month', event_date)::DATE AS "month", id_producto,
               sum(cantidad)::BIGINT AS units, sum(amount) AS revenue
        FROM ({CLEAN_TRANSACTIONS})
        WHERE event_date IS NOT NULL AND id_producto IS NOT NULL AND cantidad IS NOT NULL GROUP BY ALL
    )
    SELECT sold.month,
           row_number() OVER (PARTITION BY sold.month ORDER BY sold.units DESC, sold.id_producto) AS position,
           sold.id_producto, sold.units, sold.revenue, earlier.units AS previous_units
    FROM monthly sold
    LEFT JOIN monthly earlier
        ON earlier.id_producto = sold.id_producto AND earlier.month = sold.month - INTERVAL 1 MONTH
    QUALIFY position <= 10
"""
