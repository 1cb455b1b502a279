"""Connected components by iterative graph contraction."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import written


def find_connected_components(
    df: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group members that are transitively connected through shared link values.

    Returns each non-null member with ``group_id``, the component's smallest member, and
    ``group_size``. A null link connects nothing.

    Each iteration merges every member into its neighbour with the lowest hash and drops links
    with only one member. Rehashing halves a chain per iteration regardless of id order (see
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Members of a
    link are never joined pairwise, so the cost stays linear even for a link shared by millions.
    """
    edges = df.select(member_col, link_col).toDF("member", "link")
    edges = written(edges.filter("member IS NOT NULL").distinct())
    parent_mappings = [
        edges.select("member", F.col("member").alias("parent")).distinct()
    ]
    for seed in count():
        merged = written(_merge_neighbouring_components(edges, seed))
        if merged.isEmpty():
            break
        parent_mappings.append(merged.select("member", "parent").distinct())
        edges = merged.select(F.col("parent").alias("member"), "link").distinct()

    roots = written(_resolve_roots(parent_mappings))
    components = roots.groupBy("parent").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        join_lookup(roots, components, "parent")
        .drop("parent")
        .withColumnRenamed("member", member_col)
    )


def _merge_neighbouring_components(edges: DataFrame, seed: int) -> DataFrame:
    """Keep the distinct edges whose link has several members, and add each member's parent."""
    hashed_member = F.struct(F.xxhash64(F.lit(seed), "member"), "member")
    link_stats = edges.groupBy("link").agg(
        F.min(hashed_member).alias("lowest"), F.count("*").alias("members")
    )
    active_edges = join_lookup(edges, link_stats.filter("members > 1"), "link", "inner")
    parents = active_edges.groupBy("member").agg(
        F.min("lowest")["member"].alias("parent")
    )
    return join_lookup(active_edges, parents, "member", "inner").select(
        "member", "parent", "link"
    )


def _resolve_roots(parent_mappings: Sequence[DataFrame]) -> DataFrame:
    """Resolve each original member to its root, joining the later, smaller mappings first."""
    roots = parent_mappings[-1]
    for parents in reversed(parent_mappings[:-1]):
        joined_df = join_lookup(parents, roots.toDF("parent", "root"), "parent")
        roots = joined_df.select("member", F.coalesce("root", "parent").alias("parent"))
    return roots
