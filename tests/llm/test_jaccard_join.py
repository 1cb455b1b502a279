"""Test T-occurrence search, union-find and the similarity join against brute force."""

import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.divide_skip import InvertedIndex, merge_skip
from tallyhouse.llm.jaccard_join import find_similar_groups
from tallyhouse.llm.scratch import Scratch
from tallyhouse.llm.union_find import DisjointSets
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    documents,
    edge_case_texts,
    reference_components,
)
from tests.support import make_dataframe

SET_STRATEGY = st.sets(st.integers(0, 15), min_size=1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(SET_STRATEGY, st.integers(1, 3)), max_size=8), st.integers(1, 10)
)
def test_merge_skip_finds_all_values_meeting_min_weight(weighted_sets, min_weight):
    totals = [
        (value, sum(w for values, w in weighted_sets if value in values))
        for value in range(16)
    ]
    merged = merge_skip(
        [sorted(v) for v, _ in weighted_sets], [w for _, w in weighted_sets], min_weight
    )
    assert list(merged) == [
        (value, total) for value, total in totals if total >= min_weight
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(SET_STRATEGY, st.booleans()), min_size=1),
    SET_STRATEGY,
    st.integers(1, 10),
)
def test_search_finds_all_eligible_sets_meeting_min_overlap(sets, query, min_overlap):
    index = InvertedIndex([np.array(sorted(values)) for values, _ in sets])
    matches = index.search(
        np.array(sorted(query)),
        min_overlap,
        np.array([eligible for _, eligible in sets]),
    )
    overlaps = [
        (set_id, len(values & query))
        for set_id, (values, eligible) in enumerate(sets)
        if eligible
    ]
    assert list(zip(*matches)) == [pair for pair in overlaps if pair[1] >= min_overlap]


def test_union_find_merges_chain_and_star_graphs_incrementally(spark):
    shuffled = TextGenerator(1).random.sample(range(-20, 20), 40)
    first_batch = [
        *zip(shuffled, shuffled[1:]),
        *((130, leaf) for leaf in range(100, 160)),
        (7, 7),
    ]
    second_batch = [(159, 300), (300, 301)]
    with Scratch(spark) as scratch:
        sets = DisjointSets(scratch)
        for edges in (first_batch, second_batch, []):
            sets.unite(make_dataframe(spark, edges, "a long, b long"))
        roots = dict(sets.find(spark.range(-30, 310), "id", "root").collect())
    assert roots == reference_components(range(-30, 310), first_batch + second_batch)


def shingles(text: str | None, size: int) -> set:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


@pytest.mark.parametrize(
    ("size", "threshold", "slice_sets"), [(3, "0.9", 7), (5, "0.8", 256)]
)
def test_components_and_edge_counts_match_brute_force(
    spark, size, threshold, slice_sets
):
    generator = TextGenerator(size)
    base_text = generator.line(150)
    boilerplate = generator.line(60)
    edit_chain = [generator.line(120)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    unique_words = [f"w{n}" for n in range(9 + size)]
    texts = [generator.edited(base_text, 1 + n % 4) for n in range(50)] + [
        base_text.upper()
    ] * 3
    texts += (
        [base_text] * 5
        + edit_chain
        + [f"{boilerplate} {generator.line(n)}" for n in range(1, 20)]
    )
    texts += [
        " ".join(unique_words[: len(unique_words) - n_dropped])
        for n_dropped in range(4)
    ]
    generator.random.shuffle(texts)
    texts = dict(enumerate(texts)) | edge_case_texts()
    texts[500] = generator.edited(texts[-14], 40)

    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    roots = reference_components(sets, edges)
    results = collect_by_id(
        find_similar_groups(documents(spark, texts), size, float(threshold), slice_sets)
    )
    assert {doc_id: tuple(row) for doc_id, row in results.items()} == {
        i: (i, len(sets[i]), roots[i], sum(i in edge for edge in edges)) for i in sets
    }
    assert len(edges) > 200 and results[500].component_id == -14


def test_empty_input(spark):
    assert find_similar_groups(documents(spark, {})).collect() == []
