"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sanitize_text, select_texts
from tallyhouse.llm.hashing import tokenize_and_hash, shingle_hashes
from tallyhouse.llm.simhash import HammingIndex, Postings, window_fingerprints
from tallyhouse.llm.tasks import Rows, map_rows
from tallyhouse.operators.joins import union_all
from tallyhouse.session import from_records

_WINDOW_BATCH_SIZE = 128
_MATCH_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, distance int, similarity double"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    Words are lowercased alphanumeric runs. Each shingle of ``shingle_words`` words is weighted by
    its character count, which down-weights runs of short, common words. A window matches if its
    weighted Jaccard similarity to the item is at least ``threshold``. Windows whose fingerprint is
    within ``radius`` bits of the item's are verified first, and the rest only if they share enough
    shingles to score as high. The result is therefore independent of the radius.

    Items with fewer than ``item_words`` words are skipped because they would match by chance. Since
    other steps remove individual lines, each line with at least ``line_words`` words is also
    searched for separately. The abridged variants those steps can leave are searched for like full
    items: the first and last line together, with and without the shorter lines between them.
    """

    shingle_words: int = 3
    radius: int = 15
    threshold: float = 0.6
    item_words: int = 5
    line_words: int = 13


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    part_chars: int = 8_000_000,
) -> DataFrame:
    """Find the best matching window per document and benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the window's zero-based ``first_word`` and ``n_words``, the
    Hamming ``distance`` and the ``similarity``. Windows start at every word, and a document shorter
    than an item is one window. Null and empty texts never match, items with a null id are dropped,
    and documents and items are deduplicated. Ties go to the earliest window.

    The corpus is never shuffled. The benchmark is indexed and broadcast in chunks of about
    ``part_chars`` characters, at tens of bytes per character. The corpus is scanned once per chunk.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    scans = []
    for passages in _iter_benchmark_chunks(benchmark, config, part_chars):
        index = spark.sparkContext.broadcast(_PassageIndex(passages, config))
        scans.append(
            map_rows(texts, partial(_scan_documents, index=index), _MATCH_SCHEMA)
        )
    matches = union_all(scans) if scans else from_records(spark, [], _MATCH_SCHEMA)
    window = F.struct("first_word", "n_words", "distance", "similarity")
    best = F.min_by(window, F.struct(-F.col("similarity"), window)).alias("best")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


class _Shingles(NamedTuple):
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, text: str, size: int, min_words: int = 0) -> "_Shingles | None":
        """Build the text's shingles of ``size`` words, or return None if it has too few words."""
        word_hashes, lengths = tokenize_and_hash(text.lower())
        if len(word_hashes) < max(size, min_words):
            return None
        return cls(shingle_hashes(word_hashes, size), _window_sums(lengths, size))

    def bag(self, start: int = 0, stop: int | None = None) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        for shingle, weight in zip(*(values[start:stop].tolist() for values in self)):
            bag[shingle] += weight
        return bag


class _Passage(NamedTuple):
    item_id: int
    shingles: _Shingles


def _iter_benchmark_chunks(
    benchmark: DataFrame, config: MatchConfig, part_chars: int
) -> Iterator[list[_Passage]]:
    item_id = F.col("item_id").cast("long").alias("item_id")
    items = (
        benchmark.select(item_id, sanitize_text("text").alias("text"))
        .dropna()
        .distinct()
    )
    (n_chunks,) = items.agg(
        F.ceil(F.zeroifnull(F.sum(F.length("text"))) / part_chars)
    ).first()
    for chunk_id in range(n_chunks):
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_id
        )
        if passages := [
            p for item in chunk.collect() for p in _build_passages(*item, config)
        ]:
            yield passages


def _build_passages(item_id: int, text: str, config: MatchConfig) -> Iterator[_Passage]:
    min_words_by_passage = dict.fromkeys(text.split("\n"), config.line_words)
    min_words_by_passage |= dict.fromkeys(
        [*_abridged_variants(text, config), text], config.item_words
    )
    for passage, min_words in min_words_by_passage.items():
        if shingles := _Shingles.of(passage, config.shingle_words, min_words):
            yield _Passage(item_id, shingles)


def _abridged_variants(text: str, config: MatchConfig) -> list[str]:
    """Return the item with all inner lines removed, and with only the long inner lines removed."""
    n_words = {
        line: len(tokenize_and_hash(line.lower())[0]) for line in text.split("\n")
    }
    lines = [line for line in text.split("\n") if n_words[line]]
    if len(lines) < 3:
        return []
    first, *inner, last = lines
    short_lines = [line for line in inner if n_words[line] < config.line_words]
    return ["\n".join([first, *middle, last]) for middle in ([], short_lines)]


class _OverlapIndex:
    """Inverted shingle index over same-size passages, used to upper-bound window similarity."""

    def __init__(self, passages: Sequence[_Passage]):
        vocabularies = [np.unique(passage.shingles.hashes) for passage in passages]
        self._vocabulary = Postings(np.concatenate(vocabularies))
        self._numbers = np.arange(len(passages)).repeat([len(v) for v in vocabularies])
        self._totals = np.array(
            [passage.shingles.weights.sum() for passage in passages]
        )

    def bounds(
        self, shingles: _Shingles, starts: np.ndarray, width: int, threshold: float
    ) -> dict[tuple[int, int], float]:
        """Return similarity upper bounds that reach ``threshold``, by (window, passage) index."""
        covered = np.unique(starts[:, None] + np.arange(width))
        offsets = np.searchsorted(covered, starts)
        weights = shingles.weights[covered]
        positions, entries = self._vocabulary.find(shingles.hashes[covered])
        passage_ids = self._numbers[entries]
        window_totals = _window_sums(weights, width)[offsets]
        total_overlaps = np.bincount(passage_ids, weights[positions], len(self._totals))
        bounds = {}
        for passage_id in np.flatnonzero(
            total_overlaps / self._totals >= threshold
        ).tolist():
            hits = positions[passage_ids == passage_id]
            shared_weights = np.zeros_like(weights)
            shared_weights[hits] = weights[hits]
            overlaps = np.minimum(
                _window_sums(shared_weights, width)[offsets], self._totals[passage_id]
            )
            max_similarity = overlaps / (
                window_totals + self._totals[passage_id] - overlaps
            )
            for window_id in np.flatnonzero(max_similarity >= threshold).tolist():
                bounds[window_id, passage_id] = max_similarity[window_id]
        return bounds


class _PassageIndex:
    """A Hamming index per passage size, plus an inverted index from shingles to passage sizes."""

    def __init__(self, passages: Sequence[_Passage], config: MatchConfig):
        self.matching = config
        self._by_size = defaultdict(list)
        for passage in passages:
            self._by_size[len(passage.shingles.hashes)].append(passage)
        self._sizes = list(self._by_size)
        self._indexes = {}
        min_weights = []
        vocabularies = []
        for size, group in self._by_size.items():
            fingerprints = [
                window_fingerprints(*p.shingles, np.array([0]), size) for p in group
            ]
            self._indexes[size] = HammingIndex(
                np.concatenate(fingerprints), config.radius
            )
            min_weights.append(min(p.shingles.weights.sum() for p in group))
            vocabularies.append(np.unique([p.shingles.hashes for p in group]))
        self._overlaps = {
            size: _OverlapIndex(group) for size, group in self._by_size.items()
        }
        self._lightest = np.array(min_weights)
        self._vocabulary = Postings(np.concatenate(vocabularies))
        self._size_numbers = np.arange(len(self._sizes)).repeat(
            [len(v) for v in vocabularies]
        )

    def search(self, shingles: _Shingles) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield matches as (item id, start shingle, shingle count, distance, similarity).

        A match is skipped only if a better one for the same item has already been yielded.
        """
        threshold = self.matching.threshold
        best_similarity = defaultdict(lambda: threshold)
        for size, starts in self._possible_windows(shingles):
            width, index = min(size, len(shingles.hashes)), self._indexes[size]
            fingerprints = window_fingerprints(*shingles, starts, width)
            neighbors = {
                (window_id, passage_id)
                for window_id, passage_id, _ in index.search(fingerprints)
            }
            bounds = self._overlaps[size].bounds(shingles, starts, width, threshold)
            for window_id, passage_id in sorted(
                bounds, key=lambda pair: pair not in neighbors
            ):
                start = int(starts[window_id])
                passage = self._by_size[size][passage_id]
                if bounds[window_id, passage_id] < best_similarity[passage.item_id]:
                    continue
                window_bag = shingles.bag(start, start + width)
                passage_bag = passage.shingles.bag()
                overlap = (window_bag & passage_bag).total()
                similarity = overlap / (
                    window_bag.total() + passage_bag.total() - overlap
                )
                if similarity >= best_similarity[passage.item_id]:
                    best_similarity[passage.item_id] = similarity
                    distance = index.distance(fingerprints[window_id], passage_id)
                    yield passage.item_id, start, width, distance, similarity

    def _possible_windows(
        self, shingles: _Shingles
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield sizes and starts of candidate windows, pruning those that cannot pass verification.

        A window's overlap with a passage is at most its overlap with all passages of that size
        combined. This bound needs one cumulative sum, whereas a fingerprint needs 64.
        """
        positions, entries = self._vocabulary.find(shingles.hashes)
        size_ids = self._size_numbers[entries]
        threshold = self.matching.threshold
        total_overlaps = np.bincount(
            size_ids, shingles.weights[positions], len(self._sizes)
        )
        for size_id in np.flatnonzero(total_overlaps / self._lightest >= threshold):
            size = self._sizes[size_id]
            hits = positions[size_ids == size_id]
            width = min(size, len(shingles.hashes))
            shared_weights = np.zeros_like(shingles.weights)
            shared_weights[hits] = shingles.weights[hits]
            unions = np.maximum(
                _window_sums(shingles.weights, width), self._lightest[size_id]
            )
            starts = np.flatnonzero(
                _window_sums(shared_weights, width) / unions >= threshold
            )
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                yield size, starts[offset : offset + _WINDOW_BATCH_SIZE]


def _window_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[width:] - prefix_sums[:-width]


def _scan_documents(texts: Rows, index: Broadcast) -> Rows:
    passage_index = index.value
    size = passage_index.matching.shingle_words
    for doc_id, text in texts:
        if shingles := _Shingles.of(text, size):
            for item_id, start, width, *scores in passage_index.search(shingles):
                yield doc_id, item_id, start, width + size - 1, *scores
