"""Resample data sources to target weights using only native Spark expressions.

If a source's target is 2.4 times its size, every document is emitted twice, and a third time if its hash is below a
sampling threshold. The threshold is derived from histograms of word counts by hash bucket, refining only the bucket in
which the budget is exhausted. This avoids sorting documents or collecting a source into a single task. The hash is
independent of the budget, so the mixture for a smaller budget is a subset of the mixture for any larger one.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeweir.llm.corpus import unique_column_name
from lakeweir.operators.keyed import join_lookup
from lakeweir.operators.ordered import OrderedGroups, rows_before
from lakeweir.scratch import (
    materialize,
    materialize_and_measure,
    materialize_with_cleanup,
)

HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class DataMixture:
    """Allocate ``budget`` times the corpus word count across sources by weight, capping each at ``max_epochs`` epochs.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the sources
    in code point order, nulls last. A capped source's excess allocation is redistributed to the others by weight.
    Documents are never split, so a source deviates from its target by at most half a document. Sampling is
    deterministic for a given ``seed``.

    Null is treated as a separate source. Null or blank texts have size 0, and texts are never truncated. Within a
    source, rows with the same id (including null) share a hash: they are counted separately and sampled the same
    number of times. Empty input returns no rows.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 3
    seed: int = 0

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` in words, source size and target, and sampled words and copies."""
        sizes_df = materialize(self._sizes(docs))
        plan_df = materialize_with_cleanup(
            docs.sparkSession, lambda: self._plan(sizes_df)
        )
        copies = self._copies(F.col("plan"))
        sampled_words = (F.col("size") * copies).alias("taken")
        return join_lookup(sizes_df, plan_df, ["source"]).select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            sampled_words,
            copies.alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixture with one row per sampled copy, preserving all input columns.

        Adds a zero-based copy index, ``epoch``, replacing any existing column of that name.
        """
        plan_df = materialize_with_cleanup(
            docs.sparkSession, lambda: self._plan(materialize(self._sizes(docs)))
        )
        join_key = unique_column_name(docs, "source")
        plan_col = unique_column_name(docs, "plan")
        copies = self._copies(F.col(plan_col))
        df = docs.join(
            plan_df.toDF(join_key, plan_col),
            F.col("source").eqNullSafe(F.col(join_key)),
        ).filter(copies > 0)
        return df.withColumn("epoch", F.explode(F.sequence(F.lit(0), copies - 1))).drop(
            join_key, plan_col
        )

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        return docs.select(
            "doc_id", "source", F.zeroifnull(word_count).cast("long").alias("size")
        )

    def _hash(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id"), 64 - HASH_BITS
        )

    def _copies(self, plan: Column) -> Column:
        return plan["epochs"] + F.when(self._hash() < plan["threshold"], 1).otherwise(0)

    def _plan(self, sizes_df: DataFrame) -> DataFrame:
        """Compute each source's size, target, number of full epochs and sampling threshold for the partial epoch."""
        sources = materialize(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        targets_df = self._with_targets(
            materialize(self._with_weights(sources))
        ).withColumn("epochs", full_epochs)
        remainder = F.col("target") - F.col("epochs") * F.col("source_size")
        hashed_df = sizes_df.select("source", "size", self._hash().alias("hash"))
        thresholds_df = _compute_sampling_thresholds(
            hashed_df,
            targets_df.select("source", remainder.alias("budget")).filter("budget > 0"),
        )
        plan = F.struct("source_size", "target", "epochs", "threshold").alias("plan")
        return join_lookup(targets_df, thresholds_df, ["source"], "left").select(
            "source", plan
        )

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight = F.lit(0.0)
            for index, (source, value) in enumerate(self.weights.items()):
                weight = (weight if index else F).when(
                    F.col("source").eqNullSafe(source), float(value)
                )
            return sources.withColumn("weight", F.zeroifnull(weight))
        sources = sources.withColumn("is_null", F.isnull("source"))
        ranked_df = OrderedGroups.sized_for(sources, [], ["is_null", "source"]).scan(
            sources, {"rank": rows_before()}
        )
        weights = F.lit([float(value) for value in self.weights])
        return ranked_df.select(
            "source",
            "source_size",
            weights[F.col("rank") % len(self.weights)].alias("weight"),
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Assign targets by water-filling: raise words per unit weight until uncapped sources cover the remainder."""
        capacity = F.col("source_size") * float(self.max_epochs)
        level = 0.0
        while True:
            is_capped = capacity <= level * F.col("weight")
            remaining = self.budget * F.sum("source_size") - F.sum(
                F.when(is_capped, capacity).otherwise(0)
            )
            next_level = sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
            ).first()[0]
            if (
                next_level is None
                or next_level < level
                or math.isclose(next_level, level, rel_tol=1e-14)
            ):
                return sources.withColumn(
                    "target", F.least(capacity, level * F.col("weight"))
                )
            level = next_level


def _compute_sampling_thresholds(rows: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Find each source's hash threshold such that the total size of the rows below it is closest to its budget."""
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("words")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        rows = rows.withColumn("bucket", F.shiftright("hash", shift))
        histogram_df = rows.groupBy("source", "bucket").agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("least"),
            F.max("hash").alias("greatest"),
        )
        boundary_df, n_unresolved = materialize_and_measure(
            join_lookup(
                histogram_df.withColumn("before", preceding_words),
                budgets_df,
                ["source"],
            )
            .withColumn("budget", F.col("budget") - F.col("before"))
            .filter("budget >= 0 AND budget < words"),
            F.count_if(F.col("least") < F.col("greatest")),
        )
        if not n_unresolved:
            break
        budgets_df = boundary_df.select("source", "budget")
        rows = materialize(
            join_lookup(
                rows,
                boundary_df.select("source", "bucket"),
                ["source", "bucket"],
                "left_semi",
            )
        )
    include_boundary = (2 * F.col("budget") >= F.col("words")).cast("long")
    return boundary_df.select(
        "source", (F.col("least") + include_boundary).alias("threshold")
    )
