"""Linear model of file ingestion time, with a fixed cost and a per-byte cost for each format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.functions import keys, times
from lakeweir.operators.keyed import join_lookup
from lakeweir.operators.runs import SUCCESS, with_version
from lakeweir.schemas import OBJECT_VERSION_COLUMNS

_ANY_FORMAT = "any"


def get_run_durations(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return successful runs of listed CSV and XLSX files with ``format``, ``size_bytes`` and ``actual_seconds``."""
    duration_seconds = times.seconds_between(
        F.col("started_at"), F.col("ended_at")
    ).cast("double")
    successful_runs = (
        with_version(runs)
        .withColumns(
            {
                "format": keys.upload_format(F.col("object_key")),
                "actual_seconds": duration_seconds,
            }
        )
        .filter(
            (F.col("status") == SUCCESS)
            & (F.col("actual_seconds") > 0)
            & F.col("format").isin("csv", "xlsx")
        )
    )
    return join_lookup(
        successful_runs,
        versions.select(*OBJECT_VERSION_COLUMNS, "size_bytes"),
        OBJECT_VERSION_COLUMNS,
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Fit ``fixed_seconds`` and ``seconds_per_byte`` per format, plus a fallback row for unseen formats.

    Uses weighted least squares on the median durations of log2 size buckets, so stuck runs do not distort the fit.
    Buckets are weighted by sample count and scaled to relative error, so a few very large files do not dominate.
    """
    size_buckets = (
        training_df.withColumn(
            "format", F.explode(F.array("format", F.lit(_ANY_FORMAT)))
        )
        .groupBy("format", F.floor(F.log2(F.greatest("size_bytes", F.lit(1)))))
        .agg(
            F.percentile_approx("size_bytes", 0.5).cast("double").alias("size"),
            F.percentile_approx("actual_seconds", 0.5).alias("seconds"),
            F.count("*").alias("examples"),
        )
    )
    size, seconds = F.col("size"), F.col("seconds")
    weight = F.col("examples") / (seconds * seconds)
    moments = {
        "size": size,
        "seconds": seconds,
        "square": size * size,
        "product": size * seconds,
    }
    weighted_means = size_buckets.groupBy("format").agg(
        *[
            (F.sum(weight * moment) / F.sum(weight)).alias(name)
            for name, moment in moments.items()
        ],
        F.count("*").alias("bands"),
    )
    slope = F.try_divide(
        F.col("product") - size * seconds, F.col("square") - size * size
    )
    seconds_per_byte = F.greatest(F.when(F.col("bands") > 1, slope), F.lit(0.0))
    intercept = seconds - seconds_per_byte * size
    return weighted_means.select(
        "format",
        intercept.alias("fixed_seconds"),
        seconds_per_byte.alias("seconds_per_byte"),
    )


def predict(files: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, which is non-negative and null only if the model had no training data."""
    entries = F.collect_list(
        F.struct("format", F.struct("fixed_seconds", "seconds_per_byte"))
    )
    coefficients_by_format = F.col("_lines")
    coefficients = F.col("_line")
    estimate = coefficients["fixed_seconds"] + coefficients["seconds_per_byte"] * F.col(
        "size_bytes"
    )
    return (
        files.withColumn("_lines", model.agg(F.map_from_entries(entries)).scalar())
        .withColumn(
            "_line",
            F.coalesce(
                coefficients_by_format[F.col("format")],
                coefficients_by_format[_ANY_FORMAT],
            ),
        )
        .withColumn("predicted_seconds", F.when(estimate < 0, 0.0).otherwise(estimate))
        .drop("_lines", "_line")
    )
