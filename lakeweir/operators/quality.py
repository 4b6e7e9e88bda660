"""Data quality tests: declare column-level rules and find the rows that violate them."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.keyed import join_lookup
from lakeweir.scratch import materialize

TableResolver = Callable[[str], DataFrame]


class DataTestError(RuntimeError):
    """Raised in strict mode when rows violate a rule."""


@dataclass(frozen=True)
class Rule(ABC):
    """A constraint on one column. Nulls pass every rule except ``NotNull``."""

    name: str
    table: str
    column: str

    def inputs(self) -> set[str]:
        return {self.table}

    @abstractmethod
    def flag(self, df: DataFrame, flag_col: str, get_table: TableResolver) -> DataFrame:
        """Add the column named by ``flag_col``, which is true for rows that violate the rule."""


@dataclass(frozen=True)
class NotNull(Rule):
    def flag(self, df: DataFrame, flag_col: str, get_table: TableResolver) -> DataFrame:
        return df.withColumn(flag_col, F.col(self.column).isNull())


@dataclass(frozen=True)
class AcceptedValues(Rule):
    values: Sequence[object]

    def flag(self, df: DataFrame, flag_col: str, get_table: TableResolver) -> DataFrame:
        return df.withColumn(flag_col, ~F.col(self.column).isin(*self.values))


@dataclass(frozen=True)
class InRange(Rule):
    """Require values within an inclusive range. NaN is always out of range."""

    least: float
    greatest: float

    def flag(self, df: DataFrame, flag_col: str, get_table: TableResolver) -> DataFrame:
        return df.withColumn(
            flag_col, ~F.col(self.column).between(self.least, self.greatest)
        )


@dataclass(frozen=True)
class Unique(Rule):
    """Require unique values. Every row with a duplicated value fails."""

    def flag(self, df: DataFrame, flag_col: str, get_table: TableResolver) -> DataFrame:
        non_null_df = get_table(self.table).filter(F.col(self.column).isNotNull())
        duplicates = (
            non_null_df.groupBy(self.column)
            .agg((F.count("*") > 1).alias(flag_col))
            .filter(F.col(flag_col))
        )
        return join_lookup(df, duplicates, [self.column], "left")


@dataclass(frozen=True)
class Relationship(Rule):
    """Require each value to exist in a parent table's column (a foreign key constraint)."""

    parent: str
    parent_column: str

    def inputs(self) -> set[str]:
        return {self.table, self.parent}

    def flag(self, df: DataFrame, flag_col: str, get_table: TableResolver) -> DataFrame:
        parent_keys = (
            get_table(self.parent)
            .select(F.col(self.parent_column).alias(self.column))
            .distinct()
        )
        joined_df = join_lookup(
            df, parent_keys.withColumn(flag_col, F.lit(False)), [self.column], "left"
        )
        return joined_df.withColumn(
            flag_col, F.coalesce(flag_col, F.col(self.column).isNotNull())
        )


def rule_report(
    rules: Sequence[Rule], get_table: TableResolver, strict: bool = False
) -> DataFrame:
    """Return one row per rule with its ``checked`` and ``failures`` row counts and whether it ``passed``.

    All rules for a table share one pass over it. Strict mode evaluates eagerly and raises ``DataTestError`` on failure.
    """
    tables = dict.fromkeys(rule.table for rule in rules)
    reports = [
        _count_failures(
            table, [rule for rule in rules if rule.table == table], get_table
        )
        for table in tables
    ]
    report = reduce(DataFrame.union, reports).withColumn(
        "passed", F.col("failures") == 0
    )
    if strict:
        report = materialize(report)
        if failed_rules := report.filter(~F.col("passed")).collect():
            raise DataTestError(
                "; ".join(
                    f"{row['failures']} rows fail {row['rule']}" for row in failed_rules
                )
            )
    return report


def with_failed_rules(rules: Sequence[Rule], get_table: TableResolver) -> DataFrame:
    """Add ``failed_rules``: each row's sorted, comma-separated failed rules, or null. Rules must share one table."""
    (table,) = {rule.table for rule in rules}
    flagged_df, flag_cols = _flag_rule_failures(table, rules, get_table)
    failed_rules = F.concat_ws(
        ",", *[F.when(F.col(flag_cols[name]), name) for name in sorted(flag_cols)]
    )
    return flagged_df.withColumn(
        "failed_rules", F.nullif(failed_rules, F.lit(""))
    ).drop(*flag_cols.values())


def check_referential_integrity(
    rules: Sequence[Relationship], get_table: TableResolver
) -> DataFrame:
    """Count orphaned rows and distinct missing keys per relationship. Only distinct values are joined."""

    def build_report(rule: Relationship) -> DataFrame:
        key_counts = (
            get_table(rule.table).groupBy(rule.column).agg(F.count("*").alias("_rows"))
        )
        row_count = F.col("_rows")
        is_orphan = F.col("_is_orphan")
        return rule.flag(key_counts, "_is_orphan", get_table).agg(
            F.lit(rule.column).alias("child_column"),
            F.zeroifnull(F.sum(row_count)).alias("checked"),
            F.zeroifnull(F.sum(F.when(F.col(rule.column).isNull(), row_count))).alias(
                "null_rows"
            ),
            F.zeroifnull(F.sum(F.when(is_orphan, row_count))).alias("failures"),
            F.count_if(is_orphan).alias("missing_keys"),
        )

    return reduce(DataFrame.union, map(build_report, rules)).withColumn(
        "passed", F.col("failures") == 0
    )


def _count_failures(
    table: str, rules: Sequence[Rule], get_table: TableResolver
) -> DataFrame:
    """Count failures per rule. Pre-aggregating by the first ``Unique`` column checks it without a second scan."""
    unique_rules = [rule for rule in rules if isinstance(rule, Unique)][:1]
    flagged_df, flag_cols = _flag_rule_failures(
        table, [rule for rule in rules if rule not in unique_rules], get_table
    )
    partial_counts = flagged_df.groupBy(
        *[F.col(rule.column).alias("_value") for rule in unique_rules]
    ).agg(
        F.count("*").alias("_rows"),
        *[F.count_if(flag_col).alias(flag_col) for flag_col in flag_cols.values()],
    )
    duplicate_count = F.when(
        F.col("_value").isNotNull() & (F.col("_rows") > 1), F.col("_rows")
    )
    row_count = F.zeroifnull(F.sum("_rows")).alias("checked")
    failures = {
        rule.name: F.zeroifnull(F.sum(flag_cols.get(rule.name, duplicate_count)))
        for rule in rules
    }
    counts = [
        F.struct(F.lit(name).alias("rule"), row_count, count.alias("failures"))
        for name, count in failures.items()
    ]
    return partial_counts.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts")
    )


def _flag_rule_failures(
    table: str, rules: Sequence[Rule], get_table: TableResolver
) -> tuple[DataFrame, dict[str, str]]:
    """Return the table with one failure flag column per rule, and a mapping from rule name to flag column."""
    flag_cols = {rule.name: f"_fails_{index}" for index, rule in enumerate(rules)}
    return (
        reduce(
            lambda df, rule: rule.flag(df, flag_cols[rule.name], get_table),
            rules,
            get_table(table),
        ),
        flag_cols,
    )
