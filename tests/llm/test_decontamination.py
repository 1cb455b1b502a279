"""Test the Hamming index and window search using brute force and injected benchmark items."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.decontamination import MatchConfig, find_benchmark_items
from tallyhouse.llm.hashing import tokenize_and_hash, shingle_hashes
from tallyhouse.llm.line_dedup import remove_similar_lines
from tallyhouse.llm.simhash import HammingIndex
from tests.llm.corpora import TextGenerator, collect_by_id, documents, edge_case_texts
from tests.support import make_dataframe

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 3, 10, 15])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    noise = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 18]) for n in range(300)
    ]
    queries = fingerprints ^ np.array(noise, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = [(i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius)]
    assert HammingIndex(fingerprints, radius).search(queries) == expected


def word_counts_and_simhash(words: list[str]) -> tuple[Counter, np.ndarray]:
    weights = Counter()
    hashes = np.concatenate([tokenize_and_hash(word)[0] for word in words])
    for start, shingle in enumerate(shingle_hashes(hashes, 3).tolist()):
        weights[shingle] += len("".join(words[start : start + 3]))
    bits = (
        np.array(list(weights), np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
        & 1
    )
    return weights, np.array(list(weights.values())) @ (2 * bits.astype(int) - 1) > 0


def max_similarity(text: str, item: str) -> float:
    words, item_words = (re.findall(r"\w+", s.lower()) for s in (text, item))
    (item_weights, _), max_score = word_counts_and_simhash(item_words), 0.0
    for start in range(max(len(words) - len(item_words), 0) + 1):
        weights, _ = word_counts_and_simhash(words[start : start + len(item_words)])
        max_score = max(
            max_score,
            (weights & item_weights).total() / (weights | item_weights).total(),
        )
    return max_score


def test_matches_brute_force_window_search(spark):
    generator = TextGenerator(5)
    items = dict(enumerate(generator.line(n_words) for n_words in (14, 14, 30, 45)))
    texts = {
        n: f"{generator.line(n)} {generator.edited(items[n % 4], n // 8)} {generator.line(5)}"
        for n in range(48)
    }
    texts[48] = items[3].rsplit(" ", 4)[0]
    scores = {(d, i): max_similarity(texts[d], items[i]) for d in texts for i in items}
    benchmark_df = make_dataframe(spark, items.items(), ITEM_SCHEMA)
    matches = find_benchmark_items(
        documents(spark, texts), benchmark_df, part_chars=300
    ).collect()
    assert {(row.doc_id, row.item_id): row.similarity for row in matches} == {
        pair: score for pair, score in scores.items() if score >= 0.6
    }
    assert 16 < len(matches) < 48


def test_finds_edited_items_regardless_of_hamming_distance(spark):
    # The items and edits are synthetic.
    generator = TextGenerator(8)
    items = {n: generator.line(30 + n % 20) for n in range(300)}
    texts = {
        n: f"{generator.line(3)} {generator.edited(items[n], 2 + n % 3)} end"
        for n in items
    }
    scores = {(n, n): max_similarity(texts[n], items[n]) for n in items}
    expected = {pair: score for pair, score in scores.items() if score >= 0.6}
    benchmark_df = make_dataframe(spark, items.items(), ITEM_SCHEMA)
    matches = find_benchmark_items(documents(spark, texts), benchmark_df).collect()
    assert len(matches) == len(expected)
    assert {(row.doc_id, row.item_id): row.similarity for row in matches} == expected
    assert max(row.distance for row in matches) > MatchConfig().radius
    for row in matches:
        window = re.findall(r"\w+", texts[row.doc_id])[row.first_word :][: row.n_words]
        item_words = re.findall(r"\w+", items[row.item_id])
        assert (
            row.distance
            == (
                word_counts_and_simhash(window)[1]
                != word_counts_and_simhash(item_words)[1]
            ).sum()
        )


def test_finds_injected_items_without_false_positives(spark):
    generator = TextGenerator(6)
    question = generator.line(20)
    answer = generator.line(16)
    item = f"{question}\n{answer}"
    texts = {
        1: f"{generator.line(7)} {item} {generator.line(9)}",
        2: f"{generator.text()}\n“{item.replace(' ', ',  ').title()}”",
        3: f"{generator.line(4)} {answer} {generator.line(30)}",
        4: f"{generator.line(20)} {' '.join(question.split()[:6])} {generator.line(20)}",
        5: f"{generator.text(lines=40, words=400)} {item}",
    }
    rows = [
        (9, item),
        (9, item),
        (10, None),
        (11, ""),
        (12, "the of and"),
        (None, generator.line(20)),
    ]
    docs_df = documents(spark, texts | edge_case_texts())
    matches = collect_by_id(
        find_benchmark_items(docs_df, make_dataframe(spark, rows, ITEM_SCHEMA))
    )
    assert matches.keys() == {1, 2, 3, 5}
    assert tuple(matches[1]) == (1, 9, 7, 20, 0, 1.0)
    assert matches[5].first_word == 16_000


def test_finds_remaining_short_item_lines_after_line_dedup(spark):
    generator = TextGenerator(9)
    first, long, short, last = (generator.line(n_words) for n_words in (9, 40, 10, 8))
    item = f"{first}\n{long}\n{short}\n{last}"
    injected = {2: item, 3: item, 4: first}
    texts = {
        n: f"{generator.line(20)} {text} {generator.line(20)}"
        for n, text in injected.items()
    }
    docs_df = remove_similar_lines(documents(spark, texts | {1: long}))
    assert [collect_by_id(docs_df)[n].n_removed for n in (2, 3)] == [1, 2]
    matches = collect_by_id(
        find_benchmark_items(
            docs_df, make_dataframe(spark, [(9, f"{item}\n")], ITEM_SCHEMA)
        )
    )
    assert {n: (row.n_words, row.similarity) for n, row in matches.items()} == {
        1: (40, 1.0),
        2: (27, 1.0),
        3: (17, 1.0),
    }


def test_empty_corpus_or_benchmark(spark):
    item = TextGenerator(7).line(20)
    for texts, items in (({}, [(1, item)]), ({1: item}, [])):
        docs_df = documents(spark, texts)
        benchmark_df = make_dataframe(spark, items, ITEM_SCHEMA)
        assert find_benchmark_items(docs_df, benchmark_df).isEmpty()
