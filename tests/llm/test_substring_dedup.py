"""Test suffix arrays against naive sorting and substring dedup against brute-force window counts."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.suffix_array import prefix_classes, suffix_array
from tests.llm.corpora import TextGenerator, collect_by_id, documents, edge_case_texts

SYMBOL_LIST_STRATEGY = st.integers(1, 5).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=80)
)


@settings(max_examples=500, deadline=None, database=None)
@given(SYMBOL_LIST_STRATEGY, st.integers(1, 4))
def test_suffix_array_sorts_the_suffixes(symbols, repeats):
    symbols = symbols * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.uint64)).tolist() == expected


def test_prefix_classes_of_a_known_word():
    classes = prefix_classes(np.frombuffer(b"banana", np.uint8), 3).tolist()
    assert classes[1] == classes[3] and len(set(classes)) == 5


def reference_removed_spans(texts: dict, length: int) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        i: [d[s : s + length] for s in range(len(d) - length + 1)]
        for i, d in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    spans = {}
    for doc_id, doc_windows in windows.items():
        duplicate_mask = np.zeros(len(encoded[doc_id]), bool)
        for start, window in enumerate(doc_windows):
            duplicate_mask[start : start + length] |= counts[window] > 1
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(duplicate_mask)), duplicate_mask.item
            )
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(encoded[doc_id], np.uint8)[~duplicate_mask].tobytes()
        spans[doc_id] = (
            len(duplicate_mask),
            [(run[0], run[-1] + 1) for run in runs],
            kept_bytes,
        )
    return spans


@pytest.mark.parametrize(("length", "crowd"), [(200, 4096), (45, 3)])
def test_removes_exactly_the_bytes_in_duplicate_windows(spark, length, crowd):
    generator = TextGenerator(length)
    passage = generator.line(90)
    original = generator.text(lines=8)
    exact, short, split = (
        "".join(generator.random.choices("0123456789", k=length)) for _ in "abc"
    )
    texts = [
        f"{generator.line(n)} {passage[n:]} {generator.line(n)}" for n in range(12)
    ]
    texts += [
        original,
        generator.edited(original, 3),
        generator.edited(original, 9),
        generator.text(),
    ]
    texts += [f"<{exact}>", f"({exact})", f"<{short[1:]}>", f"({short[1:]})"]
    texts += [
        split[:20],
        split[20:],
        split,
        "b" * length,
        "c" * (length + 1),
        "xyz" * length,
    ]
    texts = dict(enumerate(texts)) | edge_case_texts()
    texts[100] = generator.text(lines=2, words=4900) + texts[-14][60_000:70_000]

    results = collect_by_id(
        remove_repeated_substrings(documents(spark, texts), length, crowd)
    )
    actual = {
        i: (r.n_bytes, list(map(tuple, r.spans)), r.kept_bytes)
        for i, r in results.items()
    }
    assert actual == reference_removed_spans(texts, length)
    assert (results[16].text, results[18].text) == ("<>", texts[18])


def test_empty_input_and_min_length_validation(spark):
    assert remove_repeated_substrings(documents(spark, {})).collect() == []
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_substrings(documents(spark, {}), length=10)
