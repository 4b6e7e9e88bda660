"""Type inference and casting for spreadsheet and CSV cell values.

A decoded column is a struct of ``texts`` (one string per cell, null for missing values) and ``kinds`` (the cell
types stored in the workbook). ``kinds`` is empty for CSV columns because all CSV fields are text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakeweir.functions.times import parse_timestamp

# Kinds are bit flags, so the kinds found in a column can be combined with bitwise OR.
BOOLEAN = 1
INTEGER = 2
DECIMAL = 4
DATE = 8
TEXT = 16

# Strings that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BOOLEAN_PATTERN = r"\A(?:True|TRUE|true|False|FALSE|false)\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


@dataclass(frozen=True)
class Cell:
    """A cell's text and its workbook cell type. ``workbook_kind`` is null for CSV fields."""

    text: Column
    workbook_kind: Column

    @property
    def stored_kind(self) -> Column:
        return F.coalesce(self.workbook_kind, F.lit(TEXT))

    def to(self, data_type: DataType) -> Column:
        """Cast the value to ``data_type``, returning null if its kind is incompatible."""
        match data_type.simpleString():
            case "bigint":
                return _parse_bigint(self.text)
            case "double":
                is_number = (self.workbook_kind == DECIMAL) | self.text.rlike(
                    _DECIMAL_PATTERN
                )
                return F.when(is_number, self.text.try_cast("double"))
            case "boolean":
                return F.when(
                    self.text.rlike(_BOOLEAN_PATTERN), self.text.try_cast("boolean")
                )
            case "timestamp_ntz":
                workbook_timestamp = self.text.try_cast("timestamp_ntz")
                return F.when(self.workbook_kind == DATE, workbook_timestamp).otherwise(
                    parse_timestamp(self.text)
                )
            case "string":
                return F.when(self.stored_kind == TEXT, self.text)
            case other:
                raise ValueError(f"cells cannot be read as {other}")


def infer_common_kind(values: Column, workbook_kinds: Column) -> Column:
    """Return the first kind that matches all of a column's non-null values, or 0 if there are no values.

    Only dates require the workbook cell type; other kinds can be inferred from the text. Each check
    short-circuits on the first mismatch, so inference is cheap for text columns.
    """

    def all_match(predicate: Callable[[Column], Column]) -> Column:
        return F.forall(values, predicate)

    date_count = F.size(workbook_kinds) - F.size(
        F.array_remove(workbook_kinds, F.lit(DATE).cast("tinyint"))
    )
    return (
        F.when(F.size(values) == 0, 0)
        .when(F.size(values) == date_count, DATE)
        .when(all_match(lambda text: _parse_bigint(text).isNotNull()), INTEGER)
        .when(all_match(lambda text: text.rlike(_DECIMAL_PATTERN)), DECIMAL)
        .when(all_match(lambda text: text.rlike(_BOOLEAN_PATTERN)), BOOLEAN)
        .otherwise(TEXT)
    )


def infer_column_type(kinds: Column) -> Column:
    """Return the narrowest column type compatible with every kind in the ``kinds`` bitmask."""
    return (
        F.when(kinds == BOOLEAN, "boolean")
        .when(kinds == INTEGER, "bigint")
        .when(kinds == DATE, "timestamp_ntz")
        .when(kinds.isin(DECIMAL, INTEGER | DECIMAL), "double")
        .otherwise("string")
    )


def _parse_bigint(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
