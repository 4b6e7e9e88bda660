"""SparkSession creation and configuration helpers."""

import os
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeweir import s3a, storage

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Workbooks cost far more to process per byte than the plain rows Spark's default is tuned for.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Polling jobs repeatedly build and run the same few hundred plans; these two settings reduce that overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
# For each overridden setting: the session's base value under ``None``, then each active override, oldest first.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for lakeweir jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("lakeweir").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from data size, such as opening files.

    A cluster may scale up, so it uses the larger of its current core count and the number of shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path against the session's default file system so that it resolves identically on every node.

    For S3 paths, also make the session's endpoint and credentials available to tasks.
    """
    if not storage.has_scheme(location):
        location = _default_file_system(spark).removesuffix("/") + os.path.abspath(
            location
        )
    if location.startswith(("s3:", "s3a:", "s3n:")):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        storage.configure_s3a(dict(hadoop_conf.getPropsWithPrefix(s3a.PREFIX)))
    return location.rstrip("/")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings.

    Threads may exit in any order: the latest active override applies, and the last to exit restores the base value.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, str(value)))
        yield


def force_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit AQE partition coalescing, since small files are expensive to open, decompress and write."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def prefer_small_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size for Python tasks from 64 MB to 4 MB, unless the session already sets one.

    This is not a context manager because DataFrames are lazy and use the settings in effect at execution time.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    value = str(4 * 1024 * 1024)
    with _settings_lock:
        if overrides := _setting_overrides.get((spark, name)):
            overrides[None] = overrides[None] or value
        elif spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _settings_lock:
        overrides = _setting_overrides.get((spark, name)) or {
            None: spark.conf.get(name, None)
        }
        spark.conf.set(name, value)
        _setting_overrides[spark, name], overrides[token] = overrides, value
    try:
        yield
    finally:
        with _settings_lock:
            del overrides[token]
            *earlier_values, latest_value = overrides.values()
            if not earlier_values:
                del _setting_overrides[spark, name]
            if latest_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest_value)


@lru_cache(maxsize=1)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").collect()[0]["value"]
