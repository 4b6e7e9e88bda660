"""Connected components, and grouping of sources linked by shared keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.keyed import join_lookup, with_group_aggregates
from lakeweir.scratch import materialize, materialize_and_measure


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges with ``high > low``, map each non-root node (``high``) to its component's minimum node (``low``).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step adds edges or collects adjacency lists, and each iteration halves a chain's length.
    """
    high = F.col("high")
    low = F.col("low")
    min_node = F.col("least")
    changed = True
    while changed:
        parents = edges.groupBy(high.alias("low")).agg(F.min(low).alias("least"))
        large_star = join_lookup(edges, parents, ["low"], "left").select(
            high,
            F.coalesce(min_node, low).alias("low"),
            min_node.isNotNull().alias("moved"),
        )
        small_star = (
            with_group_aggregates(large_star, ["high"], F.min(low).alias("least"))
            .groupBy(
                F.when(low == min_node, high).otherwise(low).alias("high"),
                min_node.alias("low"),
            )
            .agg(F.bool_or(F.col("moved") | (low != min_node)).alias("moved"))
        )
        edges, changed = materialize_and_measure(small_star, F.count_if("moved"))
    return edges.select(high, low)


def group_sources_by_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Group sources into connected components by shared keys, and count the keys each source shares.

    Sources that share a key are linked to the minimum source rather than pairwise, so a key needs one edge per source.
    """
    source_key_pairs = materialize(df.select("source_key", key).distinct())
    shared_keys = (
        source_key_pairs.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("source_key").alias("low"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    joined = join_lookup(source_key_pairs, shared_keys, [key], "left")
    links = materialize(
        joined.groupBy("source_key", "low").agg(F.count("low").alias("shared_ids"))
    )
    edges = links.select(F.col("source_key").alias("high"), "low").filter(
        F.col("high") != F.col("low")
    )
    members = (
        links.groupBy("source_key")
        .agg(F.sum("shared_ids").alias("shared_ids"))
        .join(
            find_component_roots(edges).withColumnRenamed("high", "source_key"),
            "source_key",
            "left",
        )
        .withColumn("group_key", F.coalesce("low", "source_key"))
    )
    return with_group_aggregates(
        members, ["group_key"], F.count("*").alias("group_size")
    ).select("source_key", "group_key", "group_size", "shared_ids")
