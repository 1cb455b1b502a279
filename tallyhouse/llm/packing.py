"""Sequence packing with best-fit decreasing, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so the plan needs only their counts, and its size depends
on the sequence length rather than the corpus size. See Krell et al., "Efficient sequence packing
without cross-contamination" (2021), and Ding et al., "Fewer truncations improve language modeling"
(2024).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.scratch import materialize_result
from tallyhouse.llm.tasks import Rows, map_rows, repartition_for_parallelism
from tallyhouse.llm.tokenizer import load_encoder
from tallyhouse.session import from_records

_ROWS_PER_GROUP = 100_000
_MIN_SALTS = 64


class PlacementRun(NamedTuple):
    """Equal-length pieces, starting at ``first_rank``, placed ``each`` per consecutive sequence."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    each: int
    offset: int


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and pack the pieces with ``assign_slots``."""
    return assign_slots(split_into_pieces(docs, vocabulary, end_id, capacity), capacity)


def split_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields only ``end_id``.
    Rows with the same ``doc_id`` are treated as one document.
    """

    def tokenize_and_split(texts: Rows) -> Rows:
        for doc_id, ids in load_encoder(vocabulary).encode_all(texts, end_id):
            for piece, start in enumerate(range(0, len(ids), capacity)):
                piece_tokens = ids[start : start + capacity]
                yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_rows(select_texts(docs), tokenize_and_split, schema)


def assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Sequences are numbered from 0 and filled without gaps. Existing ``sequence_id`` and ``offset``
    columns are replaced, and other columns pass through. Pieces of equal length are ranked using
    ``doc_id`` and ``piece``, so the result is independent of partitioning. Empty input returns no
    rows.
    """
    pieces = materialize_result(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{name} long" for name in PlacementRun._fields)
    runs = from_records(pieces.sparkSession, plan_best_fit(histogram, capacity), schema)
    n_salts = max(_MIN_SALTS, max(histogram.values(), default=0) // _ROWS_PER_GROUP)
    ranks = _rank_within_length(pieces.select("doc_id", "piece", "length"), n_salts)
    assignments = ranks.join(_expand_runs_to_slots(runs), ["length", "rank"]).drop(
        "length", "rank"
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Assign each piece, longest first, to the fullest sequence with enough remaining capacity.

    Sequences with the same layout so far are tracked together as a range of sequence ids.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    runs, n_sequences = [], 0
    open_ranges: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect_left(open_ranges, (length,))
            new_range = (capacity, n_sequences, count)
            is_new = best_fit_index == len(open_ranges)
            free_space, first_sequence, n_available = (
                new_range if is_new else open_ranges.pop(best_fit_index)
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_available, (count - rank) // per_sequence)
            runs.append(
                PlacementRun(
                    length,
                    rank,
                    first_sequence,
                    n_used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            if is_new:
                n_sequences += n_used
            elif n_used < n_available:
                insort(
                    open_ranges,
                    (free_space, first_sequence + n_used, n_available - n_used),
                )
            if free_space > per_sequence * length:
                insort(
                    open_ranges,
                    (free_space - per_sequence * length, first_sequence, n_used),
                )
    return runs


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per ``sequence_id`` and list their ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", concatenated_ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def _rank_within_length(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Rank the pieces of each length from 0, salting to avoid skew on common lengths."""
    salted = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    salt_offsets = counts.select(
        "length", "salt", (running_total - F.col("count")).alias("earlier")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    )
    rank = (F.col("earlier") + row_number - 1).alias("rank")
    return salted.join(salt_offsets, ["length", "salt"]).select(
        "doc_id", "piece", "length", rank
    )


def _expand_runs_to_slots(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per piece. Long runs are chunked and repartitioned first."""
    last_index = F.col("n_sequences") * F.col("each") - 1
    starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_ROWS_PER_GROUP)))
    chunks = repartition_for_parallelism(runs.withColumn("n", starts))
    indices = F.sequence("n", F.least(last_index, F.col("n") + _ROWS_PER_GROUP - 1))
    return chunks.withColumn("n", F.explode(indices)).selectExpr(
        "length",
        "first_rank + n AS rank",
        "first_sequence + n DIV each AS sequence_id",
        "offset + n % each * length AS offset",
    )
