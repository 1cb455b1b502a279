"""Exact substring deduplication using suffix arrays.

A suffix array over the whole corpus would not fit on one machine, so the corpus is partitioned into
small blocks that co-locate equal substrings. A *window* is a substring of the target length, and
its *anchor* (minimizer) is the shorter substring within it that has the lowest hash, so equal
windows have equal anchors. Consecutive windows that share an anchor form a *segment*. Segments
whose anchor occurs more than once are shuffled by anchor, and each block of segments gets its own
suffix array, in which equal windows are adjacent.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.corpus import deduplicate_by_doc_id
from tallyhouse.llm.hashing import expand_ranges, mix_bits
from tallyhouse.llm.scratch import Scratch, materialize_result
from tallyhouse.llm.suffix_array import prefix_classes
from tallyhouse.llm.tasks import Rows, map_rows
from tallyhouse.operators.joins import join_lookup

_SYMBOL_BYTES = 8
_BLOCK_BYTES = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 16
_CONTENT_KEYS = ["anchor", "digest"]


class _Segment(NamedTuple):
    anchor: int
    digest: int
    anchor_offset: int
    copies: int
    data: bytes


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, skew_limit: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges
    as ``start`` and ``stop``), ``kept_bytes`` and ``text``, where partially removed characters
    become U+FFFD. Matches may overlap or occur within one document, but never cross document
    boundaries. All occurrences are removed. Nothing is removed from null, empty or short texts.
    Input rows are deduplicated by ``doc_id``.

    An anchor with more than ``skew_limit`` segments is split using longer anchors, so that block
    size does not grow with the corpus. This setting does not affect the result.
    """
    if length < 3 * _SYMBOL_BYTES:
        raise ValueError(f"length must be at least {3 * _SYMBOL_BYTES} bytes")
    data = (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data")
    )
    texts = deduplicate_by_doc_id(docs).select(
        F.col("doc_id").cast("long").alias("id"), data
    )
    anchor_lengths = (length // 3, length - length // 8, length)
    with Scratch(docs.sparkSession) as scratch:
        with_copies = texts.withColumn("copies", F.lit(1))
        spans = _find_repeated_spans(
            with_copies, length, anchor_lengths, skew_limit, scratch
        )
        spans_by_doc = materialize_result(_collect_per_text(spans, "start", "stop"))
    empty_array = F.array().cast("array<long>")
    with_spans = texts.join(spans_by_doc, "id", "left").withColumns(
        {name: F.coalesce(name, empty_array) for name in ("start", "stop")}
    )
    schema = "doc_id long, n_bytes long, start array<long>, stop array<long>, kept_bytes binary"
    return map_rows(with_spans, _merge_and_remove_spans, schema).select(
        "doc_id",
        "n_bytes",
        F.arrays_zip("start", "stop").alias("spans"),
        "kept_bytes",
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"),
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    skew_limit: int,
    scratch: Scratch,
) -> DataFrame:
    """Find the spans (``id``, ``start``, ``stop``) of repeated windows, counting ``copies``."""
    anchor_length, *next_lengths = anchor_lengths
    locations = scratch.table(_locate_segments(texts, length, anchor_length))
    anchor_stats = locations.groupBy("anchor").agg(
        F.sum("copies").alias("occurrences"),
        (F.count("*") > skew_limit).alias("crowded"),
    )
    repeated_anchors = anchor_stats.filter("occurrences > 1").select(
        "anchor", "crowded"
    )
    locations = scratch.table(
        join_lookup(locations, repeated_anchors, "anchor", "inner")
    )
    segments = scratch.table(_deduplicate_segments(texts, locations))

    # The last level has no skew: an anchor that spans the whole window has one distinct segment.
    is_skewed = F.col("crowded") & F.lit(bool(next_lengths))
    partitioned = (
        segments.filter(~is_skewed).select(*_Segment._fields).repartition("anchor")
    )
    spans = map_rows(
        partitioned.sortWithinPartitions("anchor"),
        partial(_search_blocks, length=length),
        "anchor long, digest long, first long, last long",
    )
    if not segments.filter(is_skewed).isEmpty():
        skewed = segments.filter(is_skewed).select("id", "data", "copies")
        skewed_spans = _find_repeated_spans(
            skewed, length, next_lengths, skew_limit, scratch
        ).toDF("id", "first", "last")
        spans = spans.unionByName(
            skewed_spans.join(segments.select("id", *_CONTENT_KEYS), "id").drop("id")
        )
    return join_lookup(locations, spans, _CONTENT_KEYS, "inner").selectExpr(
        "id", "start + first AS start", "start + last AS stop"
    )


def _locate_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return each segment's location, anchor hash and content digest, without its bytes."""

    def split_texts(rows: Rows) -> Rows:
        for text_id, copies, data in rows:
            for offset in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
                chunk = data[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
                starts, stops, *rest = _split_into_segments(
                    chunk, length, anchor_length
                )
                yield text_id, copies, starts + offset, stops + offset, *rest

    columns = ["start", "stop", "anchor_offset", *_CONTENT_KEYS]
    schema = "id long, copies long, " + ", ".join(
        f"{name} array<long>" for name in columns
    )
    segmented = map_rows(texts.select("id", "copies", "data"), split_texts, schema)
    return segmented.select("id", "copies", F.inline(F.arrays_zip(*columns)))


def _split_into_segments(
    data: bytes, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return segment starts, stops, anchor offsets, anchor hashes and digests for ``data``."""
    hashes = mix_bits(_sliding_uint64_view(data))
    for step in _doubling_steps(_SYMBOL_BYTES, anchor_length):
        hashes = mix_bits(mix_bits(hashes[:-step]) + hashes[step:])
    # Pack the position into each hash's low bits, so the sliding minimum also gives the argmin.
    position_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + length).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, length - anchor_length + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    boundaries = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    starts = np.append(0, boundaries)
    stops = np.append(boundaries, len(minima)) + length - 1
    anchors = (minima[starts] & position_mask).astype(np.int64)
    digests = [
        xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), stops.tolist())
    ]
    signed = (
        np.asarray(values, np.uint64).view(np.int64)
        for values in (hashes[anchors], digests)
    )
    return starts, stops, anchors - starts, *signed


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) - _SYMBOL_BYTES + 1, "<u8", data, strides=(1,))


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    """Yield increments that grow ``width`` to ``target``, at most doubling it each time."""
    while width < target:
        yield min(width, target - width)
        width *= 2


def _deduplicate_segments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its bytes, occurrence count and a new ``id``."""
    offset_cols = ["start", "stop", "anchor_offset"]
    deduplicated = locations.groupBy(*_CONTENT_KEYS, "crowded").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("id", *offset_cols)).alias("place"),
    )
    flat = deduplicated.select(
        "place.*", *_CONTENT_KEYS, "copies", F.col("crowded").cast("long")
    )
    by_text = _collect_per_text(flat, *offset_cols, *_CONTENT_KEYS, "copies", "crowded")

    def extract(rows: Rows) -> Rows:
        for data, *columns in rows:
            for start, stop, *rest, is_skewed in zip(
                *(column.tolist() for column in columns)
            ):
                yield data[start:stop], *rest, bool(is_skewed)

    schema = "data binary, anchor_offset long, anchor long, digest long, copies long, crowded boolean"
    segments = map_rows(
        texts.select("id", "data").join(by_text, "id").drop("id"), extract, schema
    )
    return segments.withColumn("id", F.monotonically_increasing_id())


def _collect_per_text(rows: DataFrame, *columns: str) -> DataFrame:
    """Collect each column into one array per text. Row size is bounded by the text's length."""
    grouped = rows.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("all")
    )
    return grouped.select("id", *(f"all.{name}" for name in columns))


def _search_blocks(rows: Rows, length: int) -> Rows:
    """Batch segments into blocks, keeping each anchor group together, and search each block."""
    block, size = [], 0
    for _, anchor_group in groupby(
        map(_Segment._make, rows), lambda segment: segment.anchor
    ):
        for segment in anchor_group:
            block.append(segment)
            size += len(segment.data)
        if size >= _BLOCK_BYTES:
            yield from _search_block(block, length)
            block, size = [], 0
    if block:
        yield from _search_block(block, length)


def _search_block(block: Sequence[_Segment], length: int) -> Rows:
    """Yield the byte spans of each segment that are covered by a repeated window.

    The suffix array is built over 8-byte symbols, with every anchor aligned to a symbol boundary
    so that equal windows contain the same complete symbols. Windows that match on those symbols
    are then compared on the remaining bytes at either end.
    """
    buffer, segment_offsets = bytearray(), []
    for segment in block:
        buffer += bytes(-(len(buffer) + segment.anchor_offset) % _SYMBOL_BYTES)
        segment_offsets.append(len(buffer))
        buffer += segment.data
    buffer += bytes(-len(buffer) % _SYMBOL_BYTES)
    classes = prefix_classes(
        np.frombuffer(buffer, "<u8"), (length + 1) // _SYMBOL_BYTES - 1
    )

    counts = np.array([len(segment.data) - length + 1 for segment in block])
    windows, segment_ids = expand_ranges(np.array(segment_offsets), counts), np.arange(
        len(block)
    ).repeat(counts)
    head_bytes = -windows % _SYMBOL_BYTES
    words = _sliding_uint64_view(buffer)
    keys = [
        words[windows + shift]
        for shift in (0, length - 2 * _SYMBOL_BYTES, length - _SYMBOL_BYTES)
    ]
    keys.append(
        classes[(windows + head_bytes) // _SYMBOL_BYTES] * _SYMBOL_BYTES + head_bytes
    )
    copies = np.array([segment.copies for segment in block])[segment_ids]
    is_repeated = _sum_over_keys(keys, copies) > 1

    windows, segment_ids = windows[is_repeated], segment_ids[is_repeated]
    run_starts = np.flatnonzero(np.diff(windows, prepend=-2) > 1)
    run_ends = np.flatnonzero(np.diff(windows, append=len(buffer) + 2) > 1)
    for index, first, last in zip(
        segment_ids[run_starts], windows[run_starts], windows[run_ends]
    ):
        segment, offset = block[index], segment_offsets[index]
        yield segment.anchor, segment.digest, int(first - offset), int(
            last - offset + length
        )


def _sum_over_keys(keys: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    """Group rows by ``keys`` and return, for each row, its group's sum of ``values``."""
    order = np.lexsort(keys)
    is_new_group = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.append(0, np.cumsum(is_new_group))
    return np.bincount(group_ids, values)[group_ids]


def _merge_and_remove_spans(rows: Rows) -> Rows:
    """Merge each text's overlapping or adjacent spans and remove them. Spans must be sorted."""
    for doc_id, data, starts, stops in rows:
        if len(starts):
            max_stops = np.maximum.accumulate(stops)
            has_gap = starts[1:] > max_stops[:-1]
            starts = starts[np.append(True, has_gap)]
            stops = max_stops[np.append(has_gap, True)]
        gaps = zip([0, *stops.tolist()], [*starts.tolist(), len(data)])
        yield doc_id, len(data), starts, stops, b"".join(
            data[start:stop] for start, stop in gaps
        )
