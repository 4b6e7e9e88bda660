"""Analyze ingestion run history: launched versions, required retries and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions import keys, times
from lakeweir.operators.keyed import anti_join_keys, with_group_aggregates
from lakeweir.schemas import OBJECT_VERSION_COLUMNS

SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
CANCELED = "CANCELED"

# A run's file suffix is the last five digits of its start time in Unix epoch seconds.
_SUFFIX_DIGITS = 5

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def with_version(runs: DataFrame) -> DataFrame:
    """Add the object version from each run's tags; ``last_modified`` is null if its tag is missing or invalid."""
    return runs.withColumns(
        {
            "object_key": F.col("s3_key"),
            "last_modified": times.parse_instant(F.col("s3_last_modified")),
        }
    )


def with_ingest_time(runs: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Add each run's ingest time from its ``s3_last_modified`` tag, or its start time if the tag is missing."""
    is_missing = F.coalesce("s3_last_modified", F.lit("")) == ""
    tag_state = (
        F.when(is_missing, "missing")
        .when(F.col("last_modified").isNotNull(), "valid")
        .otherwise("invalid")
    )
    ingest_utc = F.when(is_missing, F.col("started_at")).otherwise(
        F.col("last_modified")
    )
    return (
        with_version(runs)
        .withColumns({"tag_state": tag_state, "ingest_utc": ingest_utc})
        .withColumns(
            {
                "ingest_local": times.to_local_time(ingest_utc, zone),
                "iso_text": times.iso_text(ingest_utc),
            }
        )
    )


def find_unlaunched_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return object versions that have no run of any status."""
    return anti_join_keys(versions, with_version(runs), OBJECT_VERSION_COLUMNS)


def find_versions_to_repair(runs: DataFrame) -> DataFrame:
    """Return launched versions that did not succeed exactly once, with the repair action and their latest run."""
    attempts = (
        with_version(runs)
        .groupBy("s3_key", "last_modified")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == SUCCESS).alias("successes"),
            F.max(F.struct("started_at", "run_id", "status")).alias("last"),
        )
        .filter(
            F.col("s3_key").isNotNull()
            & F.col("last_modified").isNotNull()
            & (F.col("successes") != 1)
        )
    )
    return attempts.select(
        "s3_key",
        "last_modified",
        "attempts",
        "successes",
        F.when(F.col("successes") == 0, "retry")
        .otherwise("deduplicate")
        .alias("action"),
        *[
            F.col("last")[name].alias(f"last_{name}")
            for name in ("run_id", "status", "started_at")
        ],
    )


def build_timestamped_file_keys(
    runs: DataFrame, zone: str = times.DEFAULT_ZONE, prefix: str = keys.SILVER_PREFIX
) -> DataFrame:
    """Build each run's silver file key from its file stem and start time, and count collisions with other runs.

    These names can collide within the same second and about every 28 hours, so one file overwrites another.
    """
    partition_cols = times.minute_parts(F.col("ingest_utc"), zone)
    epoch_seconds = F.floor(
        times.seconds_between(
            F.lit("1970-01-01").cast("timestamp_ntz"), F.col("started_at")
        )
    )
    suffix = F.lpad(
        F.pmod(epoch_seconds.cast("bigint"), F.lit(10**_SUFFIX_DIGITS)).cast("string"),
        _SUFFIX_DIGITS,
        "0",
    )
    folder = times.partition_folder({name: F.col(name) for name in partition_cols})
    silver_key = F.format_string(
        "%s%s/%s_%s.parquet",
        F.lit(prefix),
        folder,
        keys.stem(F.col("s3_key")),
        "suffix",
    )
    file_keys = (
        with_ingest_time(runs, zone)
        .filter(F.col("s3_key").isNotNull() & F.col("ingest_utc").isNotNull())
        .withColumns({**partition_cols, "suffix": suffix})
        .select("run_id", *partition_cols, "suffix", silver_key.alias("silver_key"))
    )
    return with_group_aggregates(
        file_keys, ["silver_key"], (F.count("*") - 1).alias("clashes")
    )


def compute_daily_delays(runs: DataFrame) -> DataFrame:
    """Compute daily latency from upload to successful ingestion in seconds: exact maximum and approximate quantiles."""
    percentiles = [50, 95, 99]
    delay = times.seconds_between(F.col("last_modified"), F.col("ended_at")).cast(
        "double"
    )
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_version(runs)
        .filter((F.col("status") == SUCCESS) & delay.isNotNull())
        .groupBy(F.col("ended_at").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("runs"),
            F.max(delay).alias("max_seconds"),
            *[
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
