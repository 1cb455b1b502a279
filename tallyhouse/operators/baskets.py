"""Exact item co-occurrence statistics that avoid enumerating pairs in the largest baskets.

A basket of k items has O(k^2) pairs, so one wholesale order can cost more than all others
combined. Each operator here avoids that blowup differently while still counting every basket.
All take the output of ``build_basket_items``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.session import checkpoint, written

# A basket up to this size is cheaper to self-join than to defer and probe.
_SMALL_BASKET_SIZE = 16
# A basket up to this size needs fewer messages with direct item-to-item edges than with a hub.
_PAIRED_BASKET_SIZE = 3
_ROWS_PER_BLOCK = 256
_ITERATIONS_PER_CHECKPOINT = 5
_PAIR_COLUMNS = ("item_a", "item_b")


def build_basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize the distinct ``basket`` and ``item`` pairs, with each basket's ``size``."""
    basket_items = (
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return written(join_lookup(basket_items, sizes, "basket", "inner"))


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find pairs ``item_a`` < ``item_b`` that occur ``together`` in at least ``min_baskets``.

    Each item defers up to ``min_baskets - 1`` of its largest baskets. A frequent pair shares more
    than that, so its smallest shared basket still generates it as a candidate. Deferred baskets
    are then probed only for candidates. This is the prefix filter of set similarity joins
    (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning",
    2006).
    """
    multi_item_baskets = basket_items.filter("size > 1")
    prefix_rows = join_lookup(
        multi_item_baskets,
        _frequent_items(multi_item_baskets, min_baskets),
        "item",
        "inner",
    ).filter("NOT array_contains(aside, basket)")
    left, right = (
        prefix_rows.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("item", "aside", "open")}
        )
        for side in "ab"
    )
    # A basket deferred by just one item can only match one of the other's unmatched prefix baskets.
    support_upper_bound = F.expr("""together + size(array_intersect(aside_a, aside_b))
        + least(size(array_except(aside_a, aside_b)), open_b - together)
        + least(size(array_except(aside_b, aside_a)), open_a - together)""")
    candidates = written(
        _block_join_on_basket(left, right, "item_b")
        .filter("item_a < item_b")
        .groupBy(*_PAIR_COLUMNS, "aside_a", "aside_b", "open_a", "open_b")
        .agg(F.count("*").alias("together"))
        .filter(support_upper_bound >= min_baskets)
    )
    baskets_to_probe = {
        "item_b": F.col("aside_a"),
        "item_a": F.array_except("aside_b", "aside_a"),
    }
    probes = union_all(
        candidates.select(
            *_PAIR_COLUMNS,
            F.explode(baskets).alias("basket"),
            F.col(item_col).alias("item"),
        )
        for item_col, baskets in baskets_to_probe.items()
    )
    matches = join_lookup(probes, basket_items, ["basket", "item"], "semi").withColumn(
        "together", F.lit(1)
    )
    pairs = union_all([candidates, matches]).groupBy(*_PAIR_COLUMNS)
    return pairs.agg(F.sum("together").alias("together")).filter(
        F.col("together") >= min_baskets
    )


def _frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the items that occur in at least ``min_baskets`` baskets.

    ``aside`` lists an item's deferred baskets, and ``open`` counts its remaining (prefix) baskets.
    """
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred_by_item = (
        basket_items.filter(F.col("size") > _SMALL_BASKET_SIZE)
        .withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") < min_baskets)
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("basket")).alias("aside"))
    )
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    deferred_baskets = F.coalesce("aside", F.array())
    return frequent_items.join(deferred_by_item, "item", "left").select(
        "item",
        deferred_baskets.alias("aside"),
        (F.col("count") - F.size(deferred_baskets)).alias("open"),
    )


def centrality(basket_items: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the degree (``neighbours``) and PageRank ``score`` of items that share a basket.

    The edge between two items is weighted by the number of baskets that contain both.
    """
    multi_item_baskets = basket_items.filter("size > 1")
    item_stats = multi_item_baskets.groupBy("item").agg(
        F.max(F.struct("size", "basket"))["basket"].alias("home"),
        F.sum(F.col("size") - 1).alias("weight"),
    )
    # Number items by their largest basket (``home``) so that it spans few bitmap words.
    items = written(
        item_stats.orderBy("home", "item").withColumn(
            "item_no", F.monotonically_increasing_id()
        )
    )
    edges = written(join_lookup(multi_item_baskets, items, "item").drop("item"))
    return (
        items.join(_count_neighbours(edges), "item_no")
        .join(_page_rank(items, edges, iterations, damping), "item_no")
        .select("item", "neighbours", "score")
    )


def _count_neighbours(edges: DataFrame) -> DataFrame:
    """Count the distinct other items that share a basket with each item.

    The item's largest basket (``home``) is counted from its size alone. The other baskets are
    merged as bitmaps of 64 items per word, and contribute only bits not set in the home basket.
    """
    bitmaps = edges.groupBy("basket", "size", F.expr("item_no DIV 64 AS word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(item_no % 64))")).alias("bits")
    )
    non_home_edges = edges.filter("basket != home").select(
        "basket", "size", "item_no", "home"
    )
    grouped_bitmaps = _block_join_on_basket(non_home_edges, bitmaps, "word").groupBy(
        "item_no", "home", "word"
    )
    home_bitmaps = bitmaps.drop("size").toDF("home", "word", "home_bits")
    new_bits = F.col("bits").bitwiseAND(F.bitwise_not(F.zeroifnull("home_bits")))
    non_home_counts = join_lookup(
        grouped_bitmaps.agg(F.bit_or("bits").alias("bits")),
        home_bitmaps,
        ["home", "word"],
    ).select("item_no", F.bit_count(new_bits).alias("found"))
    home_counts = edges.filter("basket = home").select(
        "item_no", (F.col("size") - 1).alias("found")
    )
    return (
        home_counts.unionByName(non_home_counts)
        .groupBy("item_no")
        .agg(F.sum("found").alias("neighbours"))
    )


def _page_rank(
    items: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank by propagating scores through hubs, at a cost linear in basket-item rows."""
    item_to_hub, hub_to_item = _build_hub_edges(items, edges)
    uniform_score = 1 / max(items.count(), 1)
    flow = F.sum(F.col("score") * F.col("gain") / F.col("weight")).alias("flow")
    next_score = (F.sum("flow") * damping + (1 - damping) * uniform_score).alias(
        "score"
    )
    scores = items.select("item_no", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        flows = (
            join_lookup(item_to_hub, scores, "item_no", "inner")
            .groupBy("hub")
            .agg(flow)
        )
        scores = (
            join_lookup(hub_to_item, flows, "hub", "inner")
            .groupBy("item_no")
            .agg(next_score)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores


def _build_hub_edges(items: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the item-to-hub edges, weighted by ``gain``, and the hub-to-item edges.

    Each item has a private hub with a negative id, to which its neighbours in small baskets send
    directly. Each larger basket is a shared hub. A shared hub also returns an item's own
    contribution, so a negative edge to the item's private hub cancels that self-loop.
    """
    is_small = F.col("size") <= _PAIRED_BASKET_SIZE
    private_hub = (-1 - F.col("item_no")).alias("hub")
    small_baskets = edges.filter(is_small)
    large_baskets = edges.filter(~is_small)
    hubs = (
        large_baskets.select("basket")
        .distinct()
        .withColumn("hub", F.monotonically_increasing_id())
    )
    shared_hub_edges = written(
        join_lookup(large_baskets, written(hubs), "basket").select(
            "item_no", "weight", "hub"
        )
    )
    direct_edges = small_baskets.join(
        small_baskets.select("basket", private_hub), "basket"
    ).filter("hub != -1 - item_no")
    contributions = union_all([direct_edges, shared_hub_edges]).withColumn(
        "gain", F.lit(1)
    )
    self_loop_corrections = shared_hub_edges.select(
        "item_no", "weight", private_hub, F.lit(-1).alias("gain")
    )
    grouped_edges = union_all([contributions, self_loop_corrections]).groupBy(
        "item_no", "weight", "hub"
    )
    item_to_hub = written(grouped_edges.agg(F.sum("gain").alias("gain")))
    return item_to_hub, shared_hub_edges.drop("weight").unionByName(
        items.select("item_no", private_hub)
    )


def _block_join_on_basket(left: DataFrame, right: DataFrame, salt_by: str) -> DataFrame:
    """Salt the join on ``basket`` so that a large basket's matches are spread across tasks."""
    num_blocks = F.ceil(F.col("size") / _ROWS_PER_BLOCK).cast("int")
    replicated_df = left.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    salted_df = right.withColumn("block", F.pmod(F.hash(salt_by), num_blocks))
    return replicated_df.join(salted_df.drop("size"), ["basket", "block"])
