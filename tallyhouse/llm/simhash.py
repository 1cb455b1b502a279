"""SimHash fingerprints and an index for exact Hamming radius search.

The index follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing" (2012).
"""

import numpy as np

from tallyhouse.llm.hashing import expand_ranges

_BLOCKS, _BLOCK_BITS = 4, 16


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the SimHash (weighted bitwise majority) of the feature window at each start."""
    positions = np.unique(starts[:, None] + np.arange(window_size))
    bits = np.unpackbits(hashes[positions].view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros((len(positions) + 1, 64), np.int64)
    np.cumsum(
        (2 * bits.astype(np.int64) - 1) * weights[positions, None],
        axis=0,
        out=votes[1:],
    )
    first = np.searchsorted(positions, starts)
    return (
        np.packbits(votes[first + window_size] > votes[first], axis=1)
        .view(np.uint64)
        .ravel()
    )


class Postings:
    """Inverted index from each key to its positions in an array, with batch lookup."""

    def __init__(self, keys: np.ndarray):
        self._places = np.argsort(keys, kind="stable")
        self._keys, self._starts, self._counts = np.unique(
            keys[self._places], return_index=True, return_counts=True
        )

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``values`` and the index into the keys for every match."""
        key_indices = np.searchsorted(self._keys, values).clip(max=len(self._keys) - 1)
        matched = np.flatnonzero(self._keys[key_indices] == values)
        starts = self._starts[key_indices[matched]]
        counts = self._counts[key_indices[matched]]
        return matched.repeat(counts), self._places[expand_ranges(starts, counts)]


class HammingIndex:
    """Indexes fingerprints by each of their four 16-bit blocks.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one block,
    so probing all values within that distance of each query block gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = [Postings(block) for block in _split_into_blocks(fingerprints)]
        masks = np.arange(1 << _BLOCK_BITS, dtype=np.uint16)
        self._flips = masks[np.bitwise_count(masks) <= radius // _BLOCKS]

    def search(self, queries: np.ndarray) -> list[tuple[int, int, int]]:
        """Return all distinct (query index, fingerprint index, distance) within the radius."""
        matches = set()
        for table, block in zip(self._tables, _split_into_blocks(queries)):
            probes, candidates = table.find((block[:, None] ^ self._flips).ravel())
            query_ids = probes // len(self._flips)
            distances = np.bitwise_count(
                queries[query_ids] ^ self._fingerprints[candidates]
            )
            mask = distances <= self._radius
            matches.update(
                zip(*(col[mask].tolist() for col in (query_ids, candidates, distances)))
            )
        return sorted(matches)

    def distance(self, query: np.uint64, index: int) -> int:
        """Return the Hamming distance between ``query`` and the fingerprint at ``index``."""
        return int(query ^ self._fingerprints[index]).bit_count()


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
