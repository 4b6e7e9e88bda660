"""Column expressions for time partitioning and ISO 8601 parsing and formatting.

Timestamps are ``timestamp_ntz`` values in UTC. All functions are independent of the session time zone.
"""

from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Madrid"

DAY_PARTS = ["year", "month", "day"]
HOUR_PARTS = [*DAY_PARTS, "hour"]
MINUTE_PARTS = [*HOUR_PARTS, "minute"]
TIME_OF_DAY_PARTS = ["hour", "minute"]

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_ISO_INSTANT_PATTERN = (
    rf"\A({_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)(?:{_OFFSET_PATTERN})\z"
)


def utc_literal(ts: datetime | None) -> Column:
    """Return a UTC timestamp literal. Naive datetimes are assumed to be in UTC."""
    if ts is not None and ts.tzinfo:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return F.lit(ts and ts.isoformat()).cast("timestamp_ntz")


def to_local_time(utc: Column, zone: str = DEFAULT_ZONE) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def is_on_local_date(utc: Column, day: date, zone: str = DEFAULT_ZONE) -> Column:
    """Check whether a timestamp falls on a local date. The extra, wider range filter enables predicate pushdown."""
    midnight = datetime(day.year, day.month, day.day)
    is_in_range = utc.between(
        utc_literal(midnight - timedelta(days=1)),
        utc_literal(midnight + timedelta(days=2)),
    )
    return is_in_range & (to_local_time(utc, zone).cast("date") == day.isoformat())


def minute_parts(utc: Column, zone: str = DEFAULT_ZONE) -> dict[str, Column]:
    """Extract the year, month, day, hour and minute in the given time zone."""
    return _parts(to_local_time(utc, zone), MINUTE_PARTS)


def hour_parts(utc: Column) -> dict[str, Column]:
    """Extract the year, month, day and hour in UTC."""
    return _parts(utc, HOUR_PARTS)


def _parts(ts: Column, names: list[str]) -> dict[str, Column]:
    return {name: F.extract(F.lit(name), ts).cast("bigint") for name in names}


def zero_pad_parts(parts: Mapping[str, Column]) -> dict[str, Column]:
    """Zero-pad partition values for folder names: four digits for the year and two for the other fields."""
    return {
        name: F.lpad(part.cast("string"), 4 if name == "year" else 2, "0")
        for name, part in parts.items()
    }


def partition_folder(parts: Mapping[str, Column]) -> Column:
    """Build a Hive-style partition path, such as ``year=2025/month=03/day=07``."""
    return F.concat_ws(
        "/",
        *[
            F.concat(F.lit(f"{name}="), text)
            for name, text in zero_pad_parts(parts).items()
        ],
    )


def day_folder(folder: Column) -> Column:
    """Return the day-level prefix of an hour or minute partition path."""
    return F.substring_index(folder, "/", len(DAY_PARTS))


def truncate_to_hour(ts: Column) -> Column:
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def iso_text(utc: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting fractional seconds when they are zero."""
    text = F.translate(utc.cast("string"), " ", "T")
    fraction = F.when(
        text.contains("."), F.rpad(F.substring_index(text, ".", -1), 6, "0")
    )
    formatted = F.concat_ws(".", F.substring_index(text, ".", 1), fraction)
    return F.when(utc.isNotNull(), F.concat(formatted, F.lit("+00:00")))


def parse_instant(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with an offset and convert it to UTC. Return null for any other input."""
    local_ts = F.regexp_extract(text, _ISO_INSTANT_PATTERN, 1).try_cast("timestamp_ntz")
    offset = F.when(text.endswith("Z"), "+00:00").otherwise(F.right(text, F.lit(6)))
    return F.when(
        local_ts.isNotNull(), F.convert_timezone(offset, F.lit("UTC"), local_ts)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in the exact format ``YYYY-MM-DD HH:MM:SS``. Return null for any other input."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
