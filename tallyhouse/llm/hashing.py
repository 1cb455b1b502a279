"""64-bit hashes of words and shingles, as NumPy arrays."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier that mixes low bits into high bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[str | bytes]) -> np.ndarray:
    """Return a hash of each word that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def tokenize_and_hash(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and length of each alphanumeric token, without allocating token strings.

    Uses a polynomial hash of the characters, so all tokens are hashed at once from prefix sums.
    """
    char_hashes = _character_hash_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    ]
    boundaries = np.flatnonzero(np.diff(char_hashes != 0))
    starts, ends = boundaries[::2], boundaries[1::2]
    powers = np.cumprod(np.full(len(char_hashes), _GOLDEN_RATIO_64))
    prefix_sums = np.cumsum(char_hashes * powers)
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(int(_GOLDEN_RATIO_64), -len(char_hashes), 2**64)
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers, ends - starts


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each value."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of ``size`` hashes. Shorter input gives one shingle, and empty input none."""
    size = min(size, max(len(hashes), 1))
    count = len(hashes) - size + 1
    shingles = mix_bits(hashes[:count])
    for offset in range(1, size):
        shingles = mix_bits(shingles + hashes[offset : offset + count])
    return shingles


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


@cache
def _character_hash_table() -> np.ndarray:
    """Map each alphanumeric code point to a fixed random value, and all others to 0."""
    count = sys.maxunicode + 1
    is_alnum = np.fromiter(map(str.isalnum, map(chr, range(count))), bool, count)
    return np.random.PCG64(0).random_raw(count) * is_alnum
