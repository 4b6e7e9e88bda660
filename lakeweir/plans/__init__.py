"""Ready-made queries, each a function of a session and a folder of Parquet tables.

Queries that store something do so in a new lake under the session's checkpoint folder and return what
they read back from it. The ``*_sql`` modules state the same results in DuckDB SQL, for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeweir.plans import (
    analytics,
    bucket,
    hourly,
    ingestion,
    runs,
    silver,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Every query of this package by the name of its function."""
    return {
        name: function
        for module in (
            ingestion,
            uploads,
            bucket,
            runs,
            silver,
            hourly,
            analytics,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
