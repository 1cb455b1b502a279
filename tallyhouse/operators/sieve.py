"""Exact joins and aggregations that use Bloom filters to avoid shuffling most rows.

Each Bloom filter is a broadcast table of 64-bit words. It rules out most non-matching rows, so only
the remaining candidates are shuffled and checked exactly. Its size is bounded: more keys raise the
false positive rate but never change a result.

Inputs are scanned more than once, so they should be read directly from files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import written

_WORD_BITS = 19
_BITS_PER_KEY = 3


def build_bloom_filter(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter from the ``keys`` columns of ``table``."""
    return _build_bitmap_words(table.select(_fingerprint(keys)))


def build_duplicate_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the ``keys`` that occur more than once, including null keys."""
    return _build_bitmap_words(
        rows.groupBy(_fingerprint(keys)).count().filter("count > 1")
    )


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches. Equal keys stay together."""
    probed_df = _probe_bloom_filter(rows, bloom_filter, keys)
    return probed_df.filter("is_caught").drop("is_caught"), probed_df.filter(
        "!is_caught"
    ).drop("is_caught")


def bloom_semi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join when few ``rows`` match. Only Bloom filter candidates are shuffled."""
    candidates_df, _ = split_by_bloom_filter(
        rows, build_bloom_filter(table, keys), keys
    )
    return join_lookup(candidates_df, table, keys, "semi")


def bloom_anti_join_low_overlap(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join when few ``rows`` match. Only Bloom filter candidates are shuffled."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, build_bloom_filter(table, keys), keys
    )
    return candidates_df.join(table, list(keys), "anti").unionByName(unmatched_df)


def bloom_anti_join_high_overlap(
    rows: DataFrame, table: DataFrame, key: str
) -> DataFrame:
    """Anti join when most ``rows`` match. For most matching rows, only the join key is shuffled."""
    unmatched_keys_df = written(rows.select(key).distinct().join(table, key, "anti"))
    candidates_df, _ = split_by_bloom_filter(
        rows, build_bloom_filter(unmatched_keys_df, [key]), [key]
    )
    return candidates_df.join(
        unmatched_keys_df.toDF("absent"), F.col(key).eqNullSafe(F.col("absent")), "semi"
    )


def only_matching(
    rows: DataFrame, table: DataFrame, key: str, also: Column
) -> DataFrame:
    """Semi join at any match rate, additionally keeping the ``rows`` that satisfy ``also``.

    A Bloom filter first drops most unmatched rows. It is materialized because two passes use it.
    ``also`` must never be null.
    """
    candidates_df = _filter_bloom_match_or(
        also, rows, written(build_bloom_filter(table, [key])), key
    )
    return only_most(candidates_df, table, key, also)


def only_most(rows: DataFrame, table: DataFrame, key: str, also: Column) -> DataFrame:
    """Semi join when most ``rows`` match, additionally keeping those that satisfy ``also``.

    One Bloom filter is built from the unmatched keys, and a second from its false positives among
    the table's keys. A row is shuffled only if it hits the first filter and either hits the second
    or satisfies ``also``. ``also`` must never be null.
    """
    eligible_df = rows.filter(also | F.isnotnull(key))
    unmatched_keys_df = written(
        eligible_df.select(key).distinct().join(table, key, "anti")
    )
    bloom_filter = build_bloom_filter(unmatched_keys_df, [key])
    maybe_unmatched_df, matched_df = split_by_bloom_filter(
        eligible_df, bloom_filter, [key]
    )
    false_positives_df, _ = split_by_bloom_filter(
        table.select(key), bloom_filter, [key]
    )
    candidates_df = _filter_bloom_match_or(
        also, maybe_unmatched_df, build_bloom_filter(false_positives_df, [key]), key
    )
    flagged_df = join_lookup(
        candidates_df, unmatched_keys_df.withColumn("is_stray", F.lit(True)), key
    )
    return matched_df.unionByName(
        flagged_df.filter(also | F.isnull("is_stray")).drop("is_stray")
    )


def _filter_bloom_match_or(
    also: Column, rows: DataFrame, bloom_filter: DataFrame, key: str
) -> DataFrame:
    return (
        _probe_bloom_filter(rows, bloom_filter, [key])
        .filter(also | F.col("is_caught"))
        .drop("is_caught")
    )


def _fingerprint(keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    return F.shiftrightunsigned(key_hash, 64 - _WORD_BITS - 6 * _BITS_PER_KEY).alias(
        "fingerprint"
    )


def _word() -> Column:
    return F.shiftright("fingerprint", 6 * _BITS_PER_KEY)


def _bit_mask() -> Column:
    bit_positions = (
        f"int(shiftright(fingerprint, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )


def _build_bitmap_words(fingerprints_df: DataFrame) -> DataFrame:
    grouped_by_word = fingerprints_df.groupBy(_word().alias("sieve_word"))
    return grouped_by_word.agg(F.bit_or(_bit_mask()).alias("sieve_bits"))


def _probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    hashed_df = rows.select("*", _fingerprint(keys))
    mask = _bit_mask()
    probed_df = hashed_df.join(
        F.broadcast(bloom_filter), _word() == F.col("sieve_word"), "left"
    )
    might_contain = F.zeroifnull("sieve_bits").bitwiseAND(mask) == mask
    return probed_df.select(*rows.columns, might_contain.alias("is_caught"))
