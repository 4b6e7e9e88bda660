"""Queries that build the sales models and run data quality tests and ad-hoc SQL on the loaded data."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lakeweir.jobs.declared import TRANSACTION_FEED, load_feed
from lakeweir.jobs.merge import MERGED_BATCHES, MERGED_TRANSACTIONS, upsert_newest
from lakeweir.jobs.organize import Organizer
from lakeweir.jobs.tables import CheckedRows
from lakeweir.lake import Lake
from lakeweir.models.build import build_nodes, build_project, run_sql, update_snapshot
from lakeweir.models.incremental import daily_revenue
from lakeweir.models.project import sales_project
from lakeweir.operators.quality import (
    Relationship,
    TableResolver,
    check_referential_integrity,
    rule_report,
)
from lakeweir.operators.versions import get_current_rows
from lakeweir.plans.loads import create_lake_with_tables, split_into_loads
from lakeweir.schemas import CHANNEL_TRANSACTION_SCHEMA, type_names
from lakeweir.sinks.hourly import HourlyDataset
from lakeweir.sinks.objects import export_objects
from lakeweir.sinks.parquet import write_parquet
from lakeweir.sources.tables import read_table

ORDER_RELATIONSHIPS = (
    Relationship("line_has_order", "lineitem", "l_orderkey", "orders", "o_orderkey"),
    Relationship("line_has_part", "lineitem", "l_partkey", "part", "p_partkey"),
    Relationship("line_has_supplier", "lineitem", "l_suppkey", "supplier", "s_suppkey"),
    Relationship("order_has_customer", "orders", "o_custkey", "customer", "c_custkey"),
    Relationship(
        "customer_has_nation", "customer", "c_nationkey", "nation", "n_nationkey"
    ),
    Relationship(
        "supplier_has_nation", "supplier", "s_nationkey", "nation", "n_nationkey"
    ),
)

# Pre-aggregate each level before joining it to the next, to avoid skew from hot order, customer or nation keys.
REVENUE_BY_NATION = """
    WITH lines AS (
        SELECT l_orderkey, l_extendedprice * (1 - l_discount) AS net FROM {{ ref('lineitem') }}
    ),
    per_order AS (
        SELECT l_orderkey, count(*) AS line_count, sum(if(abs(net) < double('inf'), net, NULL)) AS revenue
        FROM lines
        GROUP BY ALL
    ),
    per_customer AS (
        SELECT o_custkey, CAST(year(o_orderdate) AS bigint) AS order_year,
               sum(line_count) AS line_count, count(*) AS order_count, sum(revenue) AS revenue
        FROM per_order JOIN {{ ref('orders') }} ON l_orderkey = o_orderkey
        GROUP BY ALL
    ),
    per_nation AS (
        SELECT c_nationkey, order_year,
               sum(line_count) AS line_count, sum(order_count) AS order_count, sum(revenue) AS revenue
        FROM per_customer JOIN {{ ref('customer') }} ON o_custkey = c_custkey
        GROUP BY ALL
    )
    SELECT r_name, n_name, order_year,
           sum(line_count) AS line_count, sum(order_count) AS order_count, sum(revenue) AS revenue
    FROM per_nation
    JOIN {{ ref('nation') }} ON c_nationkey = n_nationkey
    JOIN {{ ref('region') }} ON n_regionkey = r_regionkey
    GROUP BY ALL
"""

# Pre-aggregate by customer so the cube does not expand every transaction into four rows.
REGION_PAYMENT_TOTALS = """
    WITH per_customer AS (
        SELECT region, metodo_pago, id_cliente,
               count(*) AS transactions, sum(amount) AS revenue, count(amount) AS priced
        FROM {{ ref('model_clean_transactions') }}
        GROUP BY ALL
    )
    SELECT CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'region' WHEN 2 THEN 'payment' ELSE 'total' END AS level,
           region, metodo_pago, sum(transactions) AS transactions, count(DISTINCT id_cliente) AS customers,
           sum(revenue) AS revenue, try_divide(sum(revenue), sum(priced)) AS average_amount
    FROM per_customer
    GROUP BY CUBE (region, metodo_pago)
"""

TOP_PRODUCTS = """
    WITH monthly AS (
        SELECT trunc(event_date, 'MONTH') AS month, id_producto, sum(cantidad) AS units, sum(amount) AS revenue
        FROM {{ ref('model_clean_transactions') }}
        WHERE event_date IS NOT NULL AND id_producto IS NOT NULL AND cantidad IS NOT NULL
        GROUP BY ALL
    ),
    compared AS (
        SELECT *, if(lag(month) OVER history = add_months(month, -1), lag(units) OVER history, NULL) AS previous_units
        FROM monthly
        WINDOW history AS (PARTITION BY id_producto ORDER BY month)
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC, id_producto) AS place FROM compared
    )
    SELECT month, CAST(place AS bigint) AS position, id_producto, units, revenue, previous_units
    FROM ranked
    WHERE place <= 10
"""

STORED_TABLES_BY_DAY = r"""
    WITH sales AS (
        SELECT 'upload' AS origin, fecha_evento, id_cliente, cantidad FROM transaction_files
        UNION ALL
        SELECT 'hourly', fecha_evento, id_cliente, cantidad FROM parquet_by_hour
        UNION ALL
        SELECT 'merged', fecha_evento, id_cliente, cantidad FROM merged_transactions
    ),
    dated AS (
        SELECT origin, CAST(fecha_evento AS date) AS event_date, id_cliente, cantidad, NULL AS valor FROM sales
        UNION ALL
        SELECT 'batch',
               if(fecha RLIKE r'\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z', try_cast(trim(fecha) AS date), NULL),
               NULL, NULL, if(abs(valor) < double('inf'), valor, NULL)
        FROM merged_batches
    )
    SELECT event_date,
           count_if(origin = 'upload') AS upload_rows, count_if(origin = 'hourly') AS hourly_rows,
           count_if(origin = 'merged') AS merged_rows, count_if(origin = 'batch') AS merged_batch_rows,
           count(DISTINCT id_cliente) AS customers, sum(cantidad) AS units, sum(valor) AS valor_sum
    FROM dated
    GROUP BY event_date
"""


def build_models_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spreadsheet rows into catalog tables, build the full sales project, and return the build report.

    The report has row counts for views and snapshots, and failure counts for tests. Failing tests only warn.
    """
    lake, project = Lake.fresh(spark), sales_project()
    for name in project.sources:
        rows = read_table(spark, data_dir, name)
        location = f"{lake.catalog.location}/{name}"
        write_parquet(rows, location)
        lake.catalog.register_files(name, location, rows.schema)
    return build_project(project, lake)


def model_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view, with one cleaned row per transaction and its computed amount.

    Keeps the latest upload of each id, and trims and lowercases the region and payment method.
    """
    return _build_view(spark, data_dir, "model_clean_transactions")


def model_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view of each customer's activity, revenue and most frequent payment method."""
    return _build_view(spark, data_dir, "model_customer_summary")


def model_batch_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view that aggregates current batch values by month."""
    return _build_view(spark, data_dir, "model_batch_monthly")


def model_incremental_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily revenue model from one load, then refresh it incrementally after a second.

    Matches a full refresh: late transactions count toward their event date, and corrected ones leave their old group.
    """
    model = daily_revenue(Lake.fresh(spark))
    for load in split_into_loads(read_table(spark, data_dir, "transaction_rows")):
        upsert_newest(model.source, load)
        model.refresh()
    return model.target.read()


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the SCD Type 2 transaction history from one load, then update it with a later load.

    Each version is valid from the upload that introduced its values until the one that changed them. Each id has one
    open version, even if it is missing from later uploads.
    """
    lake = Lake.fresh(spark)
    snapshot = sales_project().node("snapshot_history")
    initial_load, incremental_load = split_into_loads(
        read_table(spark, data_dir, snapshot.source)
    )
    update_snapshot(snapshot, lake, initial_load)
    return update_snapshot(snapshot, lake, incremental_load).read()


def data_tests(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run the sales project's data quality tests on the current transaction rows."""
    return rule_report(
        sales_project().rules, _build_table_resolver(spark, data_dir), strict
    )


def quarantine_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the current transaction rows that fail validation, and return each with all its failed tests.

    Uniqueness is checked before any row is removed, so all rows with a duplicate id are quarantined.
    """
    checked = CheckedRows(Lake.fresh(spark), "transactions")
    checked.check(sales_project().rules, _build_table_resolver(spark, data_dir))
    return checked.quarantined()


def data_tests_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the order tables and count orphaned rows.

    Null foreign keys are counted separately and are not failures.
    """
    return check_referential_integrity(
        ORDER_RELATIONSHIPS, cache(lambda name: read_table(spark, data_dir, name))
    )


def sql_revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by nation and year with SQL over five registered tables."""
    lake = create_lake_with_tables(
        spark, data_dir, "lineitem", "orders", "customer", "nation", "region"
    )
    return run_sql(lake, REVENUE_BY_NATION)


def sql_region_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the staging view for totals by region and payment method, with subtotals and a grand total."""
    return run_sql(
        _create_lake_with_view(spark, data_dir, "model_clean_transactions"),
        REGION_PAYMENT_TOTALS,
    )


def sql_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the staging view for each month's top ten products by units sold, with their previous month's units."""
    return run_sql(
        _create_lake_with_view(spark, data_dir, "model_clean_transactions"),
        TOP_PRODUCTS,
    )


def sql_across_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the upload table, hourly table and both merged tables by day in a single SQL query.

    Each table is first written by its own job. A row count mismatch on a given day indicates a missing or
    duplicate load.
    """
    lake = Lake.fresh(spark)
    load_feed(lake, TRANSACTION_FEED, read_table(spark, data_dir, "ingest_objects"))

    organizer = Organizer(HourlyDataset(lake))
    organizer.dataset.extend_schema(type_names(CHANNEL_TRANSACTION_SCHEMA))
    export_objects(read_table(spark, data_dir, "hourly_objects"), lake.root)
    organizer.absorb(
        export_objects(read_table(spark, data_dir, "landing_objects"), lake.root)
    )
    organizer.adopt()

    MERGED_TRANSACTIONS.merge(lake, read_table(spark, data_dir, "transaction_rows"))
    MERGED_BATCHES.merge(lake, read_table(spark, data_dir, "batch_rows"))
    return run_sql(lake, STORED_TABLES_BY_DAY)


def _create_lake_with_view(spark: SparkSession, data_dir: str, model: str) -> Lake:
    project = sales_project().select(model)
    lake = create_lake_with_tables(spark, data_dir, *project.sources)
    build_nodes(project, lake)
    return lake


def _build_view(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return _create_lake_with_view(spark, data_dir, model).catalog.table(model)


def _build_table_resolver(spark: SparkSession, data_dir: str) -> TableResolver:
    return {
        "current_transaction_rows": get_current_rows(
            read_table(spark, data_dir, "transaction_rows")
        )
    }.__getitem__
