"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakeweir import storage
from lakeweir.session import is_local, qualify_path, session_settings
from lakeweir.sinks.parquet import write_parquet

# Without this, shuffle files stay on disk until their query plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused location under ``spark.checkpoint.dir``, which only a local session may leave unset.

    Such a session gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="lakeweir-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{qualify_path(spark, checkpoint_dir)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table and return a scan of that table."""
    return _write(df, _get_scratch_root(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate tables and shuffle files."""
    folder = _get_scratch_root(spark)
    with scratch_scope(), session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _write(build_df(), folder)


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` created within this context."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            filesystem, path = storage.resolve(folder)
            with suppress(FileNotFoundError):
                filesystem.delete_dir(path)


def _get_scratch_root(spark: SparkSession) -> str:
    folder = new_scratch_path(spark, "scratch")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


def _write(df: DataFrame, folder: str) -> DataFrame:
    write_parquet(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
