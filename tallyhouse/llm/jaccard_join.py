"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Spark partitions the documents into bounded tiles so that every similar pair shares a tile. Each
tile is then joined by T-occurrence search. Pairs are counted and merged into connected components
within the tile, so they are never materialized as rows.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.hashing import shingle_hashes, hash_words
from tallyhouse.llm.scratch import Scratch, broadcast_if_small, materialize_result
from tallyhouse.llm.tasks import Rows, map_rows
from tallyhouse.llm.union_find import DisjointSets
from tallyhouse.operators.joins import join_lookup

_SLICE_SHINGLES = 500_000
_TILE_KEYS = ["leader", "low_slice", "high_slice"]


class _TileMember(NamedTuple):
    slice: int
    set_id: int
    copies: int
    earlier_leaders: np.ndarray
    shingles: np.ndarray


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sets_per_slice: int = 256,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``n_links`` (the number of directly linked documents).

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is one shingle; a null, empty or blank text has no shingles or links.
    Shingles are compared by 64-bit hashes. Rows are deduplicated by ``doc_id``.

    Identical sets are searched once. A large group of distinct near-duplicates is split into slices
    of about ``sets_per_slice`` sets, and each pair of slices forms a tile. Slicing does not affect
    the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_texts(docs)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with Scratch(docs.sparkSession) as scratch:
        summaries = scratch.table(_summarize_sets(texts, shingle_words, min_similarity))
        members = scratch.table(_group_identical_sets(summaries))
        candidates = broadcast_if_small(
            scratch.table(_filter_candidate_sets(summaries, members, min_similarity))
        )
        sets = scratch.table(
            _build_shingle_sets(texts.join(candidates, "doc_id"), shingle_words)
        )
        leaders = scratch.table(
            _assign_leaders(scratch.table(_build_prefixes(sets, min_similarity)))
        )
        tiles = (
            _replicate_to_tiles(sets, leaders, sets_per_slice)
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
        )
        search = partial(_join_tiles, least=min_similarity)
        matches = scratch.table(
            map_rows(tiles, search, "set_id long, root long, partners long")
        )

        components = DisjointSets(scratch)
        components.unite(matches.select("set_id", "root"))
        link_counts = matches.groupBy("set_id").agg(F.sum("partners").alias("partners"))
        linked = join_lookup(
            components.find(members, "set_id", "component_id"), link_counts, "set_id"
        )
        n_links = (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links")
        return materialize_result(
            linked.select("doc_id", "n_shingles", "component_id", n_links)
        )


def _shingle_set(text: str, size: int) -> np.ndarray:
    word_hashes = hash_words(text.encode().lower().split())
    hashes = np.sort(shingle_hashes(word_hashes, size).view(np.int64))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _meets_threshold(count: Column, total: Column, least: Fraction) -> Column:
    return (
        count.cast("long") * least.denominator >= total.cast("long") * least.numerator
    )


def _summarize_sets(texts: DataFrame, size: int, least: Fraction) -> DataFrame:
    """Compute each set's size, digest and ``witnesses``, its shingles within a fixed hash range.

    The range samples twice the fraction of a set that may be missing from a similar set.
    """
    max_hash = min(int(2 * (1 - least) * 2**64), 2**64 - 1) - 2**63

    def summarize_rows(rows: Rows) -> Rows:
        for doc_id, text in rows:
            shingles = _shingle_set(text, size)
            yield doc_id, len(shingles), xxh3_128_digest(shingles), shingles[
                shingles <= max_hash
            ]

    schema = "doc_id long, n_shingles long, digest binary, witnesses array<long>"
    return map_rows(texts, summarize_rows, schema)


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Add the smallest id (``set_id``) and count (``copies``) of identical non-empty sets."""
    by_digest = summaries.filter("n_shingles > 0").groupBy("digest")
    groups = by_digest.agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    )
    return join_lookup(summaries.drop("witnesses"), groups, "digest").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(set_id, doc_id) AS set_id",
        "nvl(copies, 1) AS copies",
    )


def _filter_candidate_sets(
    summaries: DataFrame, members: DataFrame, least: Fraction
) -> DataFrame:
    """Return the distinct sets, pruning those that cannot match any other set.

    A shingle unique to one document cannot contribute to an overlap. For most documents, the
    ``witnesses`` sample alone has too many unique shingles, which avoids counting their full sets.
    """
    samples = summaries.select("doc_id", F.explode("witnesses").alias("shingle"))
    doc_freqs = samples.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("id")
    )
    unique_counts = (
        doc_freqs.filter("n = 1").groupBy(F.col("id").alias("doc_id")).count()
    )
    distinct = members.filter("doc_id = set_id AND n_shingles > 0").join(
        unique_counts, "doc_id", "left"
    )
    size = F.col("n_shingles")
    candidates = distinct.filter(
        _meets_threshold(size - F.zeroifnull("count"), size, least)
    )
    return candidates.select("doc_id", "copies")


def _build_shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    def shingle_rows(rows: Rows) -> Rows:
        for doc_id, text, copies in rows:
            shingles = _shingle_set(text, size)
            yield doc_id, copies, len(shingles), shingles

    schema = "set_id long, copies long, n_shingles int, shingles array<long>"
    return map_rows(texts.select("doc_id", "text", "copies"), shingle_rows, schema)


def _build_prefixes(sets: DataFrame, least: Fraction) -> DataFrame:
    """Select each set's prefix: enough of its rarest shared shingles that a match requires one."""
    exploded = sets.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared = join_lookup(
        exploded,
        exploded.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "shingle")
    ranked = shared.withColumn("place", F.row_number().over(frequency_window))
    in_prefix = _meets_threshold(F.col("place"), F.col("n_shingles"), least)
    return ranked.filter(in_prefix).select("set_id", "n_shingles", "shingle")


def _assign_leaders(prefixes: DataFrame) -> DataFrame:
    """Collect each set's ``leaders``: per prefix shingle, the smallest set id whose prefix has it.

    Linked sets share a prefix shingle and therefore a leader. Near-duplicates share many shingles
    but few leaders, so leaders are used as the blocking key instead of shingles.
    """
    by_shingle = prefixes.groupBy("shingle")
    leaders = by_shingle.agg(F.min("set_id").alias("leader"), F.count("*").alias("n"))
    joined = join_lookup(prefixes, leaders.filter("n > 1"), "shingle", "inner")
    return joined.groupBy("set_id", "n_shingles").agg(
        F.collect_set("leader").alias("leaders")
    )


def _replicate_to_tiles(
    sets: DataFrame, leaders: DataFrame, sets_per_slice: int
) -> DataFrame:
    """Replicate each set to every tile that includes its slice, for each of its leaders."""
    memberships = leaders.withColumn("leader", F.explode("leaders"))
    n_slices = F.greatest(
        F.count("*") / sets_per_slice, F.sum("n_shingles") / _SLICE_SHINGLES
    )
    groups = memberships.groupBy("leader").agg(F.ceil(n_slices).alias("slices"))
    return (
        join_lookup(memberships, groups, "leader", "inner")
        .join(sets.drop("n_shingles"), "set_id")
        .withColumn("slice", F.pmod(F.xxhash64("set_id"), F.col("slices")))
        .withColumn(
            "earlier_leaders",
            F.filter("leaders", lambda other: other < F.col("leader")),
        )
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("low_slice", F.least("slice", "facing"))
        .withColumn("high_slice", F.greatest("slice", "facing"))
        .select(*_TILE_KEYS, *_TileMember._fields)
    )


def _join_tiles(rows: Rows, least: Fraction) -> Rows:
    for (_, *slices), tile in groupby(rows, lambda row: row[: len(_TILE_KEYS)]):
        members = sorted(
            (_TileMember(*row[len(_TILE_KEYS) :]) for row in tile),
            key=lambda member: member[:2],
        )
        if [members[0].slice, members[-1].slice] == slices:
            yield from _join_tile(members, least)


def _join_tile(members: Sequence[_TileMember], least: Fraction) -> Rows:
    """Index the tile's first slice and probe it with each set in the last slice.

    Yields each linked set's id, its component root and its linked document count within this tile.
    A pair that shares several leaders is counted only under the smallest one.
    """
    indexed = [member for member in members if member.slice == members[0].slice]
    index = InvertedIndex([member.shingles for member in indexed])
    earlier_leaders = np.concatenate([member.earlier_leaders for member in indexed])
    member_indices = np.arange(len(indexed)).repeat(
        [len(member.earlier_leaders) for member in indexed]
    )
    sizes = np.array([len(member.shingles) for member in members])
    copies = np.array([member.copies for member in members])
    roots = np.arange(len(members))
    link_counts = np.zeros(len(members), np.int64)
    for position, query in enumerate(members):
        if query.slice != members[-1].slice:
            continue
        eligible = np.arange(len(indexed)) < position
        eligible[member_indices[np.isin(earlier_leaders, query.earlier_leaders)]] = (
            False
        )
        if not eligible.any():
            continue
        min_overlap = -(-len(query.shingles) * least.numerator // least.denominator)
        matches, overlaps = index.search(query.shingles, min_overlap, eligible)
        unions = sizes[matches] + sizes[position] - overlaps
        matches = matches[overlaps * least.denominator >= unions * least.numerator]
        link_counts[matches] += query.copies
        link_counts[position] += copies[matches].sum()
        roots[np.isin(roots, roots[matches])] = roots[position]
    for position in np.flatnonzero(link_counts):
        yield members[position].set_id, members[roots[position]].set_id, int(
            link_counts[position]
        )
