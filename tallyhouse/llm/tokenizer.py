"""Text encoding with a ``tokenizers`` vocabulary and a per-worker cache of encoded words."""

import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 1 << 21
_MAX_CACHE_BYTES = 1 << 25
_MAX_CACHED_WORD_LENGTH = 48
# Latin, Greek and Cyrillic letters, which normalisation never combines with their neighbours.
_LETTERS = list(filter(str.isalpha, map(chr, range(0x500))))
_DELIMITER_BYTES = list(b".,!?;:\n")
# UTF-8 lead bytes of all non-ASCII whitespace characters, which are two or three bytes long.
_TWO_BYTE_SPACE = 0xC2
_THREE_BYTE_SPACES = [0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's  a test,\nOf 12 345 cuts.\n\n \tÉté… Größe İki слово, 你好 世界 (x) don't!\nStop; "


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, but several times faster.

    BPE never merges across pre-tokenizer boundaries, so ids can be cached per word and
    concatenated. Uncached words of plain letters are passed directly to the tokenizer's model. If
    a probe text shows that the tokenizer uses different boundaries, the encoder falls back to
    encoding whole texts. With ``literal``, special token strings are treated as ordinary text.
    """

    def __init__(self, path: str, literal: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = literal
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._model = self._tokenizer.model
        self._remembered = _word_table([], [])
        char_map = self._spellings_in_model()
        self._spellings = str.maketrans(char_map)
        self._letters = char_map.keys() - {" "}
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + "".join(f"a {token} b{token}." for token in added)
        self._cuts_hold = self._by_word([probe.encode()]) == [self._whole(probe)]

    def encode(self, text: str, end_id: int) -> np.ndarray:
        """Return the token ids of ``text``, followed by ``end_id``."""
        return next(self.encode_all([(0, text)], end_id))[1]

    def encode_all(
        self, texts: Iterable[tuple[int, str]], end_id: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Encode a stream of (id, text) pairs as ``encode`` does, in batches of a few megabytes."""
        for batch in _batches(texts):
            text_ids, data = zip(*batch)
            fallback = (self._whole(text_bytes.decode()) for text_bytes in data)
            for text_id, ids in zip(
                text_ids, self._by_word(data) if self._cuts_hold else fallback
            ):
                yield text_id, np.frombuffer(ids + _pack_ids([end_id]), ID_TYPE)

    def _by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _find_safe_boundaries(data, self._letters)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        dict_array = words.dictionary_encode()
        _, offsets, ids = (
            self._ids_of(dict_array.dictionary).take(dict_array.indices).buffers()
        )
        ends = np.frombuffer(offsets, np.int64)[
            np.searchsorted(boundaries, text_offsets)
        ].tolist()
        return [ids[start:stop].to_pybytes() for start, stop in zip(ends, ends[1:])]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct word, using the cache where possible."""
        indices = pc.index_in(self._remembered["word"], distinct_words)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        words = distinct_words.take(cache_misses)
        new_entries = _word_table(
            words, [self._word(word) for word in words.to_numpy(False)]
        )
        cached_ids = self._remembered["ids"].filter(indices.is_valid())
        # Frequent words tend to appear early, so the cache needs no eviction policy.
        if self._remembered.get_total_buffer_size() < _MAX_CACHE_BYTES:
            is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_LENGTH)
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries.filter(is_short)]
            )
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.append(cache_hits, cache_misses)))

    def _word(self, word: str) -> bytes:
        if word == " " or not self._letters.issuperset(word.removeprefix(" ")):
            return self._whole(word)
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        )

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _spellings_in_model(self) -> dict[str, str]:
        """Return the pre-tokenized forms of a leading space and letters that don't split words."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [text]
                if pre_tokenizer is None
                else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        space = "".join(pre_tokenize(" a"))[:-1]
        splits = {x: pre_tokenize(f" a{x}a") for x in _LETTERS}
        letters = {
            x: pieces[0][len(space) + 1 : -1]
            for x, pieces in splits.items()
            if len(pieces) == 1
        }
        return letters | {" ": space}


@lru_cache(maxsize=1)
def load_encoder(path: str, literal: bool = False) -> Encoder:
    """Load an encoder, cached per worker across tasks. The file must exist on every executor."""
    return Encoder(path, literal)


def _batches(texts: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, bytes]]]:
    batch, size = [], 0
    for text_id, text in texts:
        batch.append((text_id, text.encode()))
        size += len(text) + 100
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _find_safe_boundaries(data: bytes, letters: Iterable[str]) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over UTF-8 byte offsets, including the end.

    It is safe to split before a space that follows non-whitespace, after a newline surrounded by
    non-whitespace, and between one of the ``letters`` and a delimiter.
    """
    padded = np.frombuffer(b"   " + data + b" ", np.uint8)
    offsets = np.flatnonzero(
        np.isin(np.arange(256), [*b" ", *_DELIMITER_BYTES])[padded[3:-1]]
    )
    prev3, prev2, prev1, current, following = (
        padded[offsets + step] for step in range(5)
    )
    after_text = (
        (prev1 > 32) & (prev2 != _TWO_BYTE_SPACE) & ~np.isin(prev3, _THREE_BYTE_SPACES)
    )
    before_text = (following > 32) & ~np.isin(
        following, [_TWO_BYTE_SPACE, *_THREE_BYTE_SPACES]
    )
    prev_char = np.where(prev1 < 0x80, prev1, prev2.astype(np.int32) << 8 | prev1)
    after_letter = np.isin(prev_char, [int.from_bytes(x.encode()) for x in letters])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets[np.where(current == ord(" "), after_text, after_letter)]] = True
    is_boundary[offsets[(current == ord("\n")) & after_text & before_text] + 1] = True
    return is_boundary


def _word_table(words: Iterable[str], ids: list[bytes]) -> pa.Table:
    return pa.table(
        [words, ids], pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
