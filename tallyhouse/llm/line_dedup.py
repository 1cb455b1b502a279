"""Exact and near-duplicate line removal using only native Spark expressions.

MinHash LSH over character shingles assigns similar lines to the same buckets. Candidate pairs are
verified with exact Jaccard similarity, and union-find merges the matches into connected components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import deduplicate_by_doc_id
from tallyhouse.llm.scratch import (
    Scratch,
    broadcast_if_small,
    rebalance_partitions,
    materialize_result,
)
from tallyhouse.llm.union_find import DisjointSets
from tallyhouse.operators.joins import join_lookup

_HASH_BITS = 31
_SMALL_GROUP_SIZE = 16
_LINES_PER_BLOCK = 512
_STEP_BITS = 2
_SKETCH_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Lines match if their ``shingle_chars``-character shingle sets meet the Jaccard ``threshold``.

    A pair with similarity s is a candidate with probability about 1 - (1 - s^rows)^bands. With the
    defaults that is 98% at 0.8, 99.7% at 0.85 and 99.98% at 0.9. Exact duplicates are always found.
    """

    shingle_chars: int = 10
    threshold: float = 0.8
    bands: int = 8
    rows: int = 4


def remove_similar_lines(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove the lines flagged by ``find_repeated_lines`` from each document.

    Returns ``doc_id``, the remaining ``text``, ``n_removed`` and ``removed_lines``. Null text
    becomes an empty string.
    """
    texts = deduplicate_by_doc_id(docs).selectExpr("doc_id", "nvl(text, '') AS text")
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return texts.join(find_repeated_lines(docs, config), "doc_id", "left").select(
        "doc_id",
        remove_lines(F.col("text"), F.col("removed_lines")).alias("text"),
        F.size(removed).cast("long").alias("n_removed"),
        removed.alias("removed_lines"),
    )


def find_repeated_lines(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find all but the first line, by ``doc_id`` and position, in each component of similar lines.

    Returns ``doc_id`` and the zero-based ``removed_lines`` for each document with duplicates.
    Text is split on line feeds. Blank lines (and so null and empty texts) are never flagged, and a
    line shorter than a shingle only matches exact copies. Lines and shingles are identified by
    64-bit hashes. Rows with the same ``doc_id`` are treated as one document.
    """
    lines = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter((F.col("line") >= "!") | F.col("line").rlike(r"\S"))
        .withColumn("line_id", F.xxhash64("line"))
    )
    with Scratch(docs.sparkSession, dictionaries=False) as scratch:
        bucket_members, n_members = scratch.counted(
            _find_shared_buckets(lines, config, scratch)
        )
        candidate_ids = broadcast_if_small(
            bucket_members.select("line_id").distinct(), n_members
        )
        flagged = join_lookup(
            lines, candidate_ids.withColumn("is_involved", F.lit(True)), "line_id"
        )
        occurrences = scratch.table(
            flagged.withColumn("line", F.expr("if(is_involved, line, NULL)"))
        )
        distinct_lines = scratch.table(
            occurrences.filter("is_involved").groupBy("line_id", "line").count()
        )
        components = _find_connected_components(
            bucket_members, distinct_lines, config, scratch
        )
        occurrences = components.find(
            occurrences.select("doc_id", "line_no", "line_id"), "line_id", "root"
        )
        line_numbers = F.sort_array(F.collect_list("line_no")).alias("removed_lines")
        removed = materialize_result(
            _exclude_first_occurrence(occurrences).groupBy("doc_id").agg(line_numbers)
        )
    (n_values,) = removed.agg(F.zeroifnull(F.sum(1 + F.size("removed_lines")))).first()
    return broadcast_if_small(removed, n_values)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers`` from ``text``. A null array removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        _evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, func)


def _exclude_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Drop the first occurrence of each ``root``, ordered by ``doc_id`` and ``line_no``."""
    root_stats = occurrences.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    repeated = join_lookup(occurrences, root_stats.filter("n > 1"), "root", "inner")
    copy_no = F.row_number().over(
        Window.partitionBy("doc_id", "root").orderBy("line_no")
    )
    numbered = repeated.repartition("doc_id").withColumn("copy_no", copy_no)
    return numbered.filter("doc_id != first OR copy_no > 1")


def _find_shared_buckets(
    lines: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``bucket`` and ``line_id`` for LSH buckets with more than one distinct line."""
    signatures = scratch.table(_minhash_signatures(lines, config))
    line_buckets = signatures.select("line_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        line_buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    shared_buckets = broadcast_if_small(
        *scratch.counted(rebalance_partitions(shared_buckets))
    )
    return rebalance_partitions(
        line_buckets.join(shared_buckets, "bucket", "left_semi")
    )


def _min_hash_per_bin(lines: DataFrame, shingle_chars: int, bin_bits: int) -> DataFrame:
    """Return each ``line_id`` with one column per bin holding that bin's minimum shingle hash.

    A hash's top bits select its bin. Each line is processed a few shingles per step, and a step
    updates only the bins that its hashes fall into.
    """
    # Fixed-width bytes can be sliced at any offset in constant time, unlike UTF-8 strings.
    width = 2 * shingle_chars
    step = 2 * 2**_STEP_BITS
    low_bits = _HASH_BITS - bin_bits
    # Within a step, OR adds the offset without an overflow check. The last step repeats the last shingle.
    starts = (
        F.expr(f"if((start | {n}) < last, start | {n}, last)")
        for n in range(0, step, 2)
    )
    hashes = {
        f"hash_{n}": F.hash(F.substring("units", start, width))
        for n, start in enumerate(starts)
    }
    bin_exprs = [f"shiftright({name}, {low_bits})" for name in hashes]

    def touched_bins_mask(word_index: int) -> Column:
        flags = (
            f"shiftleft(bigint(shiftright({expr}, 6) = {word_index}), {expr} & 63)"
            for expr in bin_exprs
        )
        return F.expr(" | ".join(flags))

    def min_hash_for_bin(bin_index: int) -> Column:
        # XOR with the bin's prefix makes its own hashes sort below all others.
        prefix = bin_index << low_bits
        xored_hashes = ", ".join(f"{name} ^ {prefix}" for name in hashes)
        is_touched = (
            f"(touched_{bin_index // 64} & shiftleft(1L, {bin_index % 64})) != 0"
        )
        return F.expr(
            f"min(least({xored_hashes})) FILTER (WHERE {is_touched}) ^ {prefix} AS bin_{bin_index}"
        )

    return (
        lines.select("line_id", F.encode("line", "UTF-16BE").alias("units"))
        .withColumn("last", F.greatest(F.length("units") - width + 1, F.lit(1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), "last", F.lit(step))))
        .withColumns(
            {name: col.bitwiseAND(2**_HASH_BITS - 1) for name, col in hashes.items()}
        )
        .withColumns(
            {
                f"touched_{n // 64}": touched_bins_mask(n // 64)
                for n in range(0, 2**bin_bits, 64)
            }
        )
        .groupBy("line_id")
        .agg(*map(min_hash_for_bin, range(2**bin_bits)))
    )


def _minhash_signatures(lines: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each line's LSH buckets from its one-permutation MinHash signature.

    A shingle's top hash bits select a bin, and each bin keeps its minimum hash. Empty bins are then
    densified by copying from the non-empty bin whose index is nearest by XOR distance.
    """
    signature_length = config.bands * config.rows
    bin_bits = (signature_length - 1).bit_length()
    signatures = _min_hash_per_bin(lines, config.shingle_chars, bin_bits)
    bin_cols = signatures.columns[1:]
    for bit in range(bin_bits):
        if bit == bin_bits // 2:
            # The sort splits the generated code, which would otherwise be too large to compile.
            signatures = signatures.sortWithinPartitions("line_id")
        signatures = signatures.withColumns(
            {
                name: F.coalesce(name, bin_cols[n ^ 2**bit])
                for n, name in enumerate(bin_cols)
            }
        )
    # Stride the bins of each band so that densification does not copy values between them.
    bands = (bin_cols[n : signature_length : config.bands] for n in range(config.bands))
    buckets = [F.xxhash64(F.lit(n), *band) for n, band in enumerate(bands)]
    return signatures.select("line_id", F.array(*buckets).alias("buckets"))


def _find_connected_components(
    bucket_members: DataFrame,
    distinct_lines: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DisjointSets:
    """Merge the similar lines in each bucket into components without enumerating all pairs.

    The most frequent line in a bucket is its leader, and the rest are followers. Each follower is
    first compared with the leader, which resolves a large cluster of near-duplicates in linear
    time. Only followers still outside the leader's component are then compared with the others.
    """
    member_counts = join_lookup(
        bucket_members, distinct_lines.select("line_id", "count"), "line_id"
    )
    most_frequent = F.max_by("line_id", F.struct("count", "line_id")).alias("leader")
    with_leader = join_lookup(
        bucket_members,
        member_counts.groupBy("bucket").agg(most_frequent),
        "bucket",
        "inner",
    )
    leader_pairs = (
        with_leader.filter("line_id != leader").select("leader", "line_id").distinct()
    )
    followers = scratch.table(
        _with_symmetric_difference(leader_pairs, distinct_lines, config.shingle_chars)
    )

    components = DisjointSets(scratch)
    is_similar = _meets_threshold(
        config, F.size("deviations"), F.col("n") + F.col("leader_n")
    )
    components.unite(followers.filter(is_similar).select("leader", "line_id"))
    with_roots = components.find(
        components.find(followers, "line_id", "root"), "leader", "main"
    )
    unresolved, n_unresolved = scratch.counted(_filter_unresolved_groups(with_roots))
    if n_unresolved:
        candidates = scratch.table(
            _prune_candidates(unresolved, config).withColumn("sketch", _parity_sketch())
        )
        components.unite(_find_cross_component_edges(candidates, config))
    return components


def _meets_threshold(
    config: SimilarityConfig, diff_size: Column, total_size: Column
) -> Column:
    """Check the Jaccard threshold from two sets' symmetric difference size and summed sizes."""
    numerator, denominator = (
        Fraction(config.threshold).limit_denominator(10**6).as_integer_ratio()
    )
    return diff_size.cast("long") * (denominator + numerator) <= total_size.cast(
        "long"
    ) * (denominator - numerator)


def _shingles(line_col: str, shingle_chars: int) -> Column:
    def hash_shingles(encoded: Column) -> Column:
        last_start = F.greatest(F.length(encoded) - 4 * shingle_chars + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(4))
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.substring(encoded, start, 4 * shingle_chars)),
        )

    return _evaluate_once(F.encode(line_col, "UTF-32"), hash_shingles)


def _with_symmetric_difference(
    leader_pairs: DataFrame, distinct_lines: DataFrame, shingle_chars: int
) -> DataFrame:
    """Add the sizes of both shingle sets and their symmetric difference, ``deviations``.

    Two followers of the same leader have the same symmetric difference as their ``deviations``,
    which are much smaller than the full shingle sets.
    """
    texts = distinct_lines.select("line_id", "line")
    pairs = join_lookup(
        join_lookup(leader_pairs, texts, "line_id"),
        texts.toDF("leader", "leading"),
        "leader",
    )
    shingled = pairs.withColumns(
        {name: _shingles(name, shingle_chars) for name in ("line", "leading")}
    )
    # The union is ordered: the line's shingles, the sentinel, then the leader-only shingles.
    sentinel = F.lit(0).cast("long")
    shingle_union = F.array_union(F.concat("line", F.array(sentinel)), "leading")
    diffs = (
        shingled.withColumns(
            {"added": F.array_except("line", "leading"), "both": shingle_union}
        )
        .withColumn("n", F.array_position("both", sentinel).cast("int") - 1)
        .withColumn("missing", F.slice("both", F.col("n") + 2, F.size("both")))
    )
    return diffs.selectExpr(
        "leader",
        "line_id",
        "n",
        "n - size(added) + size(missing) AS leader_n",
        "added || missing AS deviations",
    )


def _filter_unresolved_groups(followers: DataFrame) -> DataFrame:
    """Keep groups of multiple followers with at least one outside the leader's ``main`` component."""
    groups = followers.groupBy("leader").agg(
        F.count("*").alias("size"),
        F.bool_or(F.col("root") != F.col("main")).alias("has_strays"),
    )
    return join_lookup(
        followers, groups.filter("has_strays AND size > 1"), "leader", "inner"
    )


def _prune_candidates(followers: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop lines in large groups that cannot match any other follower.

    The deviations unique to each line give a lower bound on a pair's symmetric difference. This
    prunes lines that fill in the same template with different words, without pairwise comparison.
    """
    exploded = followers.filter(F.col("size") > _SMALL_GROUP_SIZE).withColumn(
        "one", F.explode("deviations")
    )
    shingle_counts = exploded.groupBy("leader", "one").agg(
        F.count("*").alias("lines"), F.min("line_id").alias("line_id")
    )
    unique_counts = (
        shingle_counts.filter("lines = 1").groupBy("leader", "line_id").count()
    )
    diff_budget = F.col("n") * ((1 - config.threshold) / (1 + config.threshold))
    slack = F.ceil(diff_budget) - F.zeroifnull("count")
    followers = followers.join(unique_counts, ["leader", "line_id"], "left").withColumn(
        "slack", slack
    )
    max_slack = followers.groupBy("leader").agg(F.max("slack").alias("most_slack"))
    return join_lookup(followers, max_slack, "leader", "inner").filter(
        "slack + most_slack >= 0"
    )


def _parity_sketch() -> Column:
    """Build a bitmap where each deviation flips one bit. Small groups get zeros to save the cost."""
    deviations = f"if(size > {_SMALL_GROUP_SIZE}, deviations, array())"
    word_index = f"pmod(shiftright(one, 6), {_SKETCH_WORDS})"
    bit_mask = "shiftleft(1L, int(one & 63))"
    merge_exprs = (
        f"(bits, one) -> if({word_index} = {n}, bits ^ {bit_mask}, bits)"
        for n in range(_SKETCH_WORDS)
    )
    return F.array(
        *(
            F.expr(f"aggregate({deviations}, 0L, {merge_expr})")
            for merge_expr in merge_exprs
        )
    )


def _difference_lower_bound(sketch: Column, other: Column) -> Column:
    """Return the sketches' Hamming distance, a lower bound on two followers' symmetric difference.

    Both followers must have the same leader.
    """
    return sum(
        F.bit_count(sketch[n].bitwiseXOR(other[n])) for n in range(_SKETCH_WORDS)
    )


def _find_cross_component_edges(
    followers: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair followers outside their leader's component with similar followers in other components.

    Large groups are split into blocks for the join.
    """
    n_blocks = F.ceil(F.col("size") / _LINES_PER_BLOCK)
    unmatched_struct = F.struct(
        "line_id", "root", "n", "slack", "sketch", "deviations"
    ).alias("stray")
    all_blocks = F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")
    unmatched = followers.filter("root != main").select(
        "leader", unmatched_struct, all_blocks
    )
    with_block = followers.withColumn("block", F.pmod("line_id", n_blocks))
    intersection_size = F.size(F.array_intersect("deviations", "stray.deviations"))
    diff_size = (
        F.size("deviations") + F.size("stray.deviations") - 2 * intersection_size
    )
    min_diff_size = _difference_lower_bound(F.col("sketch"), F.col("stray.sketch"))
    total_size = F.col("n") + F.col("stray.n")
    return (
        with_block.join(unmatched, ["leader", "block"])
        .filter("(root = main OR root < stray.root) AND slack + stray.slack >= 0")
        .filter(
            _meets_threshold(config, min_diff_size, total_size)
            & _meets_threshold(config, diff_size, total_size)
        )
        .select("line_id", "stray.line_id")
    )
