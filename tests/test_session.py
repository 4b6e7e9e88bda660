"""Tests for temporary Spark session configuration overrides."""

from contextlib import ExitStack

import pytest
from pyspark.errors import IllegalArgumentException

from lakeweir.session import session_settings

MAX_RECORDS_KEY = "spark.sql.files.maxRecordsPerFile"


def test_override_stays_active_when_earlier_context_exits(spark):
    with ExitStack() as earlier_context:
        earlier_context.enter_context(session_settings(spark, {MAX_RECORDS_KEY: 1}))
        with session_settings(spark, {MAX_RECORDS_KEY: 2}):
            earlier_context.close()
            assert spark.conf.get(MAX_RECORDS_KEY) == "2"
    assert spark.conf.get(MAX_RECORDS_KEY, None) is None


def test_invalid_setting_rolls_back_other_overrides(spark):
    settings = {MAX_RECORDS_KEY: 1, "spark.sql.shuffle.partitions": "many"}
    with pytest.raises(IllegalArgumentException), session_settings(spark, settings):
        pass
    assert spark.conf.get(MAX_RECORDS_KEY, None) is None
