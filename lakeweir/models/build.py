"""Build a project in a lake: create views and snapshots in dependency order, then run the data tests."""

import logging
from contextlib import ExitStack
from dataclasses import replace
from functools import cache, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.lake import Lake
from lakeweir.models.project import Model, Project, ProjectError, Snapshot, resolve_refs
from lakeweir.operators.history import compute_scd2_changes
from lakeweir.operators.keyed import semi_join_keys
from lakeweir.operators.quality import rule_report
from lakeweir.scratch import materialize_and_measure, scratch_scope
from lakeweir.session import create_empty_df
from lakeweir.sinks.committed import KeyedTable

_REPORT_SCHEMA = "node string, kind string, row_count bigint, status string"
_REPORTS_TABLE = "build_reports"

logger = logging.getLogger(__name__)


def build_project(
    project: Project, lake: Lake, strict: bool = False, load: str | None = None
) -> DataFrame:
    """Build every node, run the tests, and store and return a report with one row per view, snapshot and test.

    Test failures are warnings unless ``strict`` is set. Rebuilding without new input leaves all nodes unchanged.
    """
    reports = lake.state(_REPORTS_TABLE)
    build_no = reports.commit().number + 1
    with scratch_scope(), ExitStack() as stack:
        relations = build_nodes(project, lake)
        for node in project.build_order():
            if isinstance(node, Model) and node.cached and not node.inline:
                stack.callback(
                    lake.catalog.table(node.name)
                    .persist(StorageLevel.DISK_ONLY)
                    .unpersist
                )

        @cache
        def read(name: str) -> DataFrame:
            return lake.spark.sql(f"SELECT * FROM {relations[name]}")

        kinds = {model.name: "view" for model in project.models if not model.inline}
        kinds |= {snapshot.name: "snapshot" for snapshot in project.snapshots}
        results = [
            read(name).agg(F.lit(name), F.lit(kind), F.count("*"), F.lit("ok"))
            for name, kind in kinds.items()
        ]
        if project.rules:
            status = F.when(F.col("passed"), "ok").otherwise("warn")
            results.append(
                rule_report(project.rules, read, strict).select(
                    "rule", F.lit("test"), "failures", status
                )
            )
        report = reduce(
            DataFrame.union, results, create_empty_df(lake.spark, _REPORT_SCHEMA)
        )
        reports.append(report.withColumn("build_no", F.lit(build_no)), load)
    logger.info(
        "build %d made %d views and snapshots and ran %d tests",
        build_no,
        len(kinds),
        len(project.rules),
    )
    return reports.read().filter(F.col("build_no") == build_no).drop("build_no")


def build_after_load(project: Project, lake: Lake, load: str) -> None:
    """Build the nodes whose sources are loaded, unless the latest build already ran for this load."""
    if lake.state(_REPORTS_TABLE).commit().note != load:
        build_project(prune_unloaded_nodes(project, lake), lake, load=load)


def prune_unloaded_nodes(project: Project, lake: Lake) -> Project:
    """Return the project without the nodes that depend on a source that has never been loaded."""
    loaded = set(filter(lake.catalog.has_table, project.sources))
    if unloaded := sorted(set(project.sources) - loaded):
        logger.warning(
            "leaving out the nodes that read tables without a load: %s",
            ", ".join(unloaded),
        )
    return project.fed_by(loaded)


def build_nodes(
    project: Project, lake: Lake, update_snapshots: bool = True
) -> dict[str, str]:
    """Create the views, update the snapshots, and return a mapping from node name to SQL relation."""
    catalog = lake.catalog
    if unloaded := [name for name in project.sources if not catalog.has_table(name)]:
        raise ProjectError(f"no load has been committed for: {', '.join(unloaded)}")
    relations = {name: catalog.full_name(name) for name in project.sources}
    for node in project.build_order():
        if isinstance(node, Snapshot):
            if update_snapshots or not get_snapshot_table(node, lake).commit().number:
                catch_up_snapshot(
                    node,
                    lake,
                    lake.spark.sql(f"SELECT * FROM {relations[node.source]}"),
                )
            query = get_snapshot_table(node, lake).as_sql()
        else:
            query = resolve_refs(node.sql, relations.__getitem__)
        if isinstance(node, Model) and node.inline:
            relations[node.name] = f"(\n{query}\n)"
        else:
            catalog.create_view(node.name, query)
            relations[node.name] = catalog.full_name(node.name)
    return relations


def get_snapshot_table(snapshot: Snapshot, lake: Lake) -> KeyedTable:
    return lake.keyed_table(snapshot.name, [snapshot.tracking.key, "valid_from"])


@scratch_scope()
def update_snapshot(snapshot: Snapshot, lake: Lake, rows: DataFrame) -> KeyedTable:
    """Close superseded SCD Type 2 periods and insert new ones in a single commit. Replaying rows is a no-op."""
    table = get_snapshot_table(snapshot, lake)
    existing = (
        table.read_matching(rows, [snapshot.tracking.key])
        if table.commit().number
        else None
    )
    table.replace(compute_scd2_changes(rows, snapshot.tracking, existing))
    return table


@scratch_scope()
def catch_up_snapshot(snapshot: Snapshot, lake: Lake, source: DataFrame) -> None:
    """Update a snapshot with the loads added to its source since the last build, including late-arriving ones.

    A load is identified by its observation time and row count, so detecting new loads scans only that column. Other
    columns are read only from files that overlap the new time range.
    """
    time_col = snapshot.tracking.observed_at
    seen = lake.state(f"snapshots/{snapshot.name}")
    unseen = seen.unseen(
        source.dropna(subset=[time_col]).groupBy(time_col).count(), [time_col, "count"]
    )
    loads, load_count = materialize_and_measure(unseen, F.count("*"))
    if seen.commit().number:
        if not load_count:
            return
        source = semi_join_keys(
            source.filter(F.col(time_col) >= loads.agg(F.min(time_col)).scalar()),
            loads,
            [time_col],
        )
    update_snapshot(
        replace(snapshot, tracking=replace(snapshot.tracking, time_count=load_count)),
        lake,
        source,
    )
    seen.append(loads)


def run_sql(lake: Lake, text: str) -> DataFrame:
    """Run SQL against the lake's tables and views, referenced by name or as ``{{ ref('name') }}``."""
    return lake.catalog.sql(resolve_refs(text, lake.catalog.full_name))
