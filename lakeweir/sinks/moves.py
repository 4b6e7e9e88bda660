"""Journaled bulk moves of files and directories that can resume after an interruption at any point.

A run persists its full plan before it is marked as open. Every move is idempotent, so recovering an open
run simply replays its incomplete steps. Data replaced by a move is backed up, never deleted.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lakeweir import storage, tasks
from lakeweir.schemas import concat_schemas, build_schema
from lakeweir.sinks.parquet import write_parquet

_MOVE_SCHEMA = build_schema(
    source=StringType(),
    target=StringType(),
    displaced=StringType(),
    written_by=TimestampNTZType(),
    keeps_source=BooleanType(),
)
_PLAN_SCHEMA = concat_schemas(_MOVE_SCHEMA, build_schema(step=IntegerType()))
_START_FORMAT = "%Y%m%dT%H%M%S%f"

logger = logging.getLogger(__name__)


def build_moves(
    df: DataFrame,
    source: Column,
    target: Column,
    displaced: Column | None = None,
    written_by: Column | None = None,
    keeps_source: bool = False,
) -> DataFrame:
    """Build a DataFrame with one move per input row.

    If ``displaced`` is set, an existing target is first moved to that path. If ``written_by`` is set, a source
    modified after that time is skipped, because it is not the version the run processed. If ``keeps_source``
    is true, the source is copied instead of moved.
    """
    values = map(F.lit, (source, target, displaced, written_by, keeps_source))
    return df.select(
        [
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, _MOVE_SCHEMA)
        ]
    )


@dataclass(frozen=True)
class Run:
    """A named run and the directory that holds its recovery state."""

    spark: SparkSession
    name: str
    folder: str

    @property
    def started(self) -> datetime:
        return datetime.strptime(self.name.partition("-")[0], _START_FORMAT).replace(
            tzinfo=UTC
        )

    @property
    def stage(self) -> str:
        """The staging directory for files that the run will move into place."""
        return self.location("staged")

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the run directory and read it back."""
        write_parquet(df, self.location(name))
        return self.stored(name, df.schema)

    def stored(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))


class MoveJournal:
    """Tracks the runs of one job. ``before`` and ``after`` are idempotent hooks called around each run's moves."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        after: Callable[[Run], None] = lambda run: None,
        before: Callable[[Run], None] = lambda run: None,
    ):
        self.spark = spark
        self.root = root
        self.after = after
        self.before = before

    def begin(self) -> Run:
        """Recover any interrupted runs, then return a new run, which has no effect until it is published."""
        for run in self.open_runs():
            logger.warning("finishing run %s, which was stopped", run.folder)
            self._move(run)
            self.close(run)
        return self._run(f"{datetime.now(UTC):{_START_FORMAT}}-{uuid.uuid4().hex[:8]}")

    def commit(self, run: Run, steps: Sequence[DataFrame]) -> None:
        self.publish(run, steps)
        self.close(run)

    def publish(self, run: Run, steps: Sequence[DataFrame]) -> None:
        """Persist the plan, then execute its steps in order. Moves within a step run in parallel."""
        if storage.is_object_store(self.root):
            steps = [
                file_step
                for step in steps
                for file_step in _split_into_file_steps(step)
            ]
        plan = reduce(
            DataFrame.union,
            [step.withColumn("step", F.lit(index)) for index, step in enumerate(steps)],
        )
        observation = Observation()
        run.store(
            "plan", plan.observe(observation, F.collect_set("step").alias("steps"))
        )
        storage.write_bytes(
            self._marker(run),
            json.dumps({"steps": sorted(observation.get["steps"])}).encode(),
        )
        self._move(run)

    def close(self, run: Run) -> None:
        self.after(run)
        storage.move(self._marker(run), run.location("closed"))

    def open_runs(self) -> list[Run]:
        """Return the runs that are published but not closed, oldest first."""
        names = sorted(
            entry.base_name for entry in storage.entries(f"{self.root}/open")
        )
        return [self._run(name) for name in names if not name.startswith(".")]

    def _move(self, run: Run) -> None:
        self.before(run)
        for step in json.loads(storage.read_bytes(self._marker(run)))["steps"]:
            if not storage.exists(done_marker := run.location(f"step-{step}.done")):
                tasks.for_each(
                    run.stored("plan", _PLAN_SCHEMA)
                    .filter(F.col("step") == step)
                    .drop("step"),
                    carry_out,
                )
                storage.write_bytes(done_marker, b"")

    def _marker(self, run: Run) -> str:
        return f"{self.root}/open/{run.name}"

    def _run(self, name: str) -> Run:
        return Run(self.spark, name, f"{self.root}/runs/{name}")


def carry_out(
    source: str,
    target: str,
    displaced: str | None = None,
    written_by: datetime | None = None,
    keeps_source: bool = False,
) -> None:
    """Execute a single move, resuming it if it was partially completed."""
    source_info = storage.info(source)
    if source_info.type == fs.FileType.NotFound or (
        written_by and storage.modified_at(source_info) > written_by
    ):
        return
    if keeps_source and source_info.is_file:
        storage.copy(source, target)
        return
    if keeps_source:
        if storage.exists(displaced or target) and storage.exists(target):
            return
        for suffix in storage.list_relative_paths(source):
            storage.copy(source + suffix, f"{source}.copy{suffix}")
        source += ".copy"
    if displaced and storage.exists(target):
        storage.move(target, displaced)
    storage.move(source, target)


def _split_into_file_steps(moves: DataFrame) -> list[DataFrame]:
    """Split a step into two file-level steps spread across tasks: back up the targets, then move the sources."""
    backup_moves = build_moves(
        moves.filter(F.col("displaced").isNotNull()),
        F.col("target"),
        F.col("displaced"),
    )
    return [
        tasks.flat_map(
            tasks.repartition_evenly(step), _expand_to_file_moves, _MOVE_SCHEMA
        )
        for step in (backup_moves, moves)
    ]


def _expand_to_file_moves(move: dict) -> Iterator[dict]:
    for suffix in storage.list_relative_paths(move["source"]):
        yield {
            **move,
            "source": move["source"] + suffix,
            "target": move["target"] + suffix,
            "displaced": None,
        }
