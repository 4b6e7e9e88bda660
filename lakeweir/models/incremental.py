"""Incremental models over a keyed table that recompute only the groups affected by source changes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeweir.lake import Lake
from lakeweir.models.project import sales_project
from lakeweir.operators.keyed import semi_join_keys, join_lookup
from lakeweir.schemas import TRANSACTION_ID
from lakeweir.scratch import materialize, scratch_scope
from lakeweir.sinks.committed import KeyedTable

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalModel:
    """An incrementally maintained table: ``target = aggregate(prepare(source))``.

    ``prepare`` is a row-wise transformation that preserves the source keys and adds the target keys. ``aggregate``
    groups by the target keys. The target records the last source commit applied, so a refresh is idempotent, catches
    up on any number of loads, and recovers from a failure between the source and target commits.
    """

    source: KeyedTable
    target: KeyedTable
    prepare: Transformation
    aggregate: Transformation

    @scratch_scope()
    def refresh(self) -> None:
        applied_commit = self.target.commit().note or 0
        latest_commit = self.source.commit().number
        if applied_commit == latest_commit:
            return
        if not applied_commit:
            self.target.replace(
                self.aggregate(self.prepare(self.source.read(latest_commit))),
                note=latest_commit,
            )
            return
        # A changed row affects both its old group and its new group.
        changed = self.prepare(self.source.rows_changed_since(applied_commit))
        affected_keys = materialize(changed.select(*self.target.keys).distinct())
        if self.source.is_small():
            prepared = self.prepare(self.source.read(latest_commit))
        else:
            prepared = self._rows_by_group(latest_commit).read_matching(
                affected_keys, self.target.keys
            )
        prepared = join_lookup(prepared, affected_keys, self.target.keys, "left_semi")
        self.target.replace(
            self.aggregate(prepared), removed=affected_keys, note=latest_commit
        )

    def _rows_by_group(self, latest_commit: int) -> KeyedTable:
        """Refresh and return a large source's prepared rows, clustered by group so that reads can skip other groups."""
        keys = list(dict.fromkeys([*self.target.keys, *self.source.keys]))
        by_group = KeyedTable(
            self.target.spark, f"{self.target.root}/rows_by_group", keys
        )
        if not (applied_commit := by_group.commit().note):
            by_group.replace(
                self.prepare(self.source.read(latest_commit)), note=latest_commit
            )
        elif applied_commit < latest_commit:
            changed = materialize(self.source.rows_changed_since(applied_commit))
            current = semi_join_keys(
                self.source.read_matching(changed, self.source.keys),
                changed,
                self.source.keys,
            )
            by_group.replace(
                self.prepare(current), removed=self.prepare(changed), note=latest_commit
            )
        return by_group


def daily_revenue(lake: Lake) -> IncrementalModel:
    """Return the model of revenue per day and region, based on the latest record for each transaction."""
    project = sales_project()
    return IncrementalModel(
        source=lake.keyed_table("newest_transactions", [TRANSACTION_ID]),
        target=lake.keyed_table("daily_revenue", ["event_date", "region"]),
        prepare=lambda df: project.node("model_clean_transactions").over(
            newest_transactions=df
        ),
        aggregate=lambda df: project.node("model_incremental_daily").over(
            model_clean_transactions=df
        ),
    )


def daily_batch_totals(lake: Lake) -> IncrementalModel:
    """Return the model of batch totals per day, based on the latest version of each batch file."""
    project = sales_project()
    return IncrementalModel(
        source=lake.keyed_table("current_batch_rows", ["source_key"]),
        target=lake.keyed_table("batch_daily", ["value_date"]),
        prepare=lambda df: project.node("dated_batch_rows").over(current_batch_rows=df),
        aggregate=lambda df: project.node("batch_daily").over(dated_batch_rows=df),
    )
