"""Tests for the generic operators against pure Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import centrality, frequent_pairs, build_basket_items
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.dedupe import deduplicate
from tallyhouse.operators.history import merge_scd2_snapshots, join_as_of
from tallyhouse.operators.joins import join_lookup, resolve_foreign_key
from tallyhouse.operators.ranking import (
    exact_medians,
    range_partition,
    with_row_number,
    with_running_sums,
    top_n,
)
from tallyhouse.operators.upsert import upsert
from tests.support import assert_same_rows, make_dataframe, collect_rows, settings

JAN, FEB, MAR, APR = (date(2019, month, 1) for month in range(1, 5))
SNAPSHOT_SCHEMA = "id string, city string, zip string, valid_from date"


@pytest.fixture
def many_slices(spark):
    """Disable adaptive partition coalescing so that tests exercise cross-partition logic."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        ("first", [("a", 1, None, 3), (None, 4, "p", 2)]),
        ("last", [("a", 9, "z", 3), (None, 5, None, 2)]),
    ],
)
def test_deduplicate_keeps_entire_row_including_nulls(spark, keep, expected):
    rows = [
        ("a", 9, "z"),
        ("a", 1, None),
        ("a", 2, "y"),
        (None, 5, None),
        (None, 4, "p"),
    ]
    df = make_dataframe(spark, rows, "id string, row_no bigint, value string")
    assert_same_rows(deduplicate(df, ["id"], keep).collect(), expected)


def test_null_join_keys_never_match_in_lookups(spark):
    df = make_dataframe(spark, [(1, "a"), (2, "x"), (3, None)], "line int, id string")
    lookup_df = make_dataframe(
        spark, [("a", "Ash"), (None, "nobody")], "id string, name string"
    )
    expected_joined = [(1, "a", "Ash"), (2, "x", None), (3, None, None)]
    expected_resolved = [(1, "a", "Ash"), (2, None, None), (3, None, None)]
    assert_same_rows(join_lookup(df, lookup_df, "id").collect(), expected_joined)
    assert_same_rows(
        resolve_foreign_key(df, lookup_df, "id").collect(), expected_resolved
    )


def test_upsert_overwrites_with_nulls_and_preserves_fixed_columns(spark):
    schema = "id int, value string, since int"
    existing = make_dataframe(
        spark, [(1, "a", 1), (2, "b", 1), (3, None, 1), (4, "d", 1)], schema
    )
    incoming = make_dataframe(
        spark, [(2, None, 2), (3, None, 2), (4, "d", 2), (5, None, 2)], schema
    )
    assert_same_rows(
        upsert(existing, incoming, ["id"], fixed=["since"]).drop("previous").collect(),
        [
            (1, "a", 1, "kept"),
            (2, None, 1, "updated"),
            (3, None, 1, "unchanged"),
            (4, "d", 1, "unchanged"),
            (5, None, 2, "inserted"),
        ],
    )


def test_scd2_history_matches_across_full_incremental_and_replayed_loads(spark):
    rows = [
        ("returns", "ash", "1", JAN),
        ("returns", "elm", "2", FEB),
        ("returns", "ash", "3", APR),
        ("new zip", "ash", "1", JAN),
        ("new zip", "ash", "9", MAR),
        ("joins", None, "1", MAR),
        ("joins", None, "1", APR),
    ]
    expected = [
        ("returns", "ash", "1", JAN, FEB, False),
        ("returns", "elm", "2", FEB, APR, False),
        ("returns", "ash", "3", APR, None, True),
        ("new zip", "ash", "1", JAN, None, True),
        ("joins", None, "1", MAR, None, True),
    ]
    snapshots = make_dataframe(spark, rows, SNAPSHOT_SCHEMA)
    versions = None
    assert_same_rows(
        merge_scd2_snapshots(None, snapshots, "id", ["city"]).collect(), expected
    )
    for batch_dates in ([JAN], [FEB, MAR, APR], [FEB, APR]):
        batch = snapshots.filter(F.col("valid_from").isin(batch_dates))
        versions = merge_scd2_snapshots(versions, batch, "id", ["city"])
    assert_same_rows(versions.collect(), expected)


def test_scd2_same_day_change_leaves_one_current_version(spark):
    versions = None
    for city in ("ash", "elm"):
        snapshot = make_dataframe(spark, [("a", city, "1", JAN)], SNAPSHOT_SCHEMA)
        versions = merge_scd2_snapshots(versions, snapshot, "id", ["city"])
    expected = [("a", "ash", "1", JAN, JAN, False), ("a", "elm", "1", JAN, None, True)]
    assert_same_rows(versions.collect(), expected)


def test_join_as_of_returns_exactly_one_row_per_input_row(spark):
    snapshots = make_dataframe(
        spark, [("a", "ash", "1", FEB), ("a", "elm", "1", MAR)], SNAPSHOT_SCHEMA
    )
    versions = merge_scd2_snapshots(None, snapshots, "id", ["city"])
    rows = [("a", JAN), ("a", FEB), ("a", MAR), ("a", APR), ("b", FEB), (None, MAR)]
    joined_df = join_as_of(
        make_dataframe(spark, rows, "id string, day date"), versions, "id", "day"
    )
    assert_same_rows(
        joined_df.select("day", "id", "city").collect(),
        [
            (JAN, "a", "ash"),
            (FEB, "a", "ash"),
            (MAR, "a", "elm"),
            (APR, "a", "elm"),
            (FEB, None, None),
            (MAR, None, None),
        ],
    )


def test_row_numbers_and_running_sums_continue_across_partitions(spark, many_slices):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["b", None]), n, rng.randint(-3, 9))
        for n in range(300)
    ]
    df = make_dataframe(spark, rows, "kind string, id int, value int")
    order_by = [F.desc("value"), "id"]
    row_numbers = Counter()
    sums = Counter()
    expected = []
    for kind, row_id, value in sorted(rows, key=lambda row: (-row[2], row[1])):
        row_numbers[kind] += 1
        sums[kind] += value
        expected.append((kind, row_id, value, row_numbers[kind], sums[kind]))

    sums_df = with_running_sums(
        range_partition(df, order_by),
        order_by,
        ["kind"],
        place=F.lit(1),
        so_far="value",
    )
    assert sums_df.select("slice").distinct().count() > 1
    assert_same_rows(sums_df.drop("slice").collect(), expected)
    assert_same_rows(
        with_row_number(df, order_by, "place", ["kind"]).collect(),
        [r[:4] for r in expected],
    )


def test_top_n_breaks_ties_by_secondary_sort_columns(spark):
    df = make_dataframe(
        spark, [("c", 5), ("b", 5), ("a", 1), ("d", 9)], "name string, value int"
    )
    assert collect_rows(top_n(df, [F.desc("value"), "name"], 2)) == [
        (1, "d", 9),
        (2, "b", 5),
    ]


@pytest.mark.parametrize("count", [1, 2, 401])
def test_medians_are_exact(spark, many_slices, count):
    rng = random.Random(count)
    rows = [(rng.gauss(0, 50), float(n % 2), None) for n in range(count)] + [
        (None, 7.0, None)
    ]
    df = make_dataframe(spark, rows, "spread double, tied double, unknown double")
    assert exact_medians(df, df.columns) == {
        "spread": statistics.median(row[0] for row in rows[:-1]),
        "tied": statistics.median(row[1] for row in rows),
    }


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = [(f"chain{n + step:03}", f"link{n}") for n in range(120) for step in (0, 1)]
    hub = [(f"hub{n}", "shared") for n in range(300)]
    random_edges = [
        (f"loose{rng.randrange(90)}", f"tie{rng.randrange(150)}") for _ in range(110)
    ]
    edge_cases = [
        ("alone", None),
        ("apart", None),
        (None, "shared"),
        ("shared", "alone"),
        ("hub1", None),
    ]
    rows = chain + hub + random_edges + edge_cases + edge_cases
    components = {node: {node} for node, _ in rows if node}
    for link in {link for _, link in rows if link}:
        linked_nodes = [node for node, node_link in rows if node and node_link == link]
        merged = set().union(*map(components.get, linked_nodes))
        components.update(dict.fromkeys(merged, merged))

    accounts = make_dataframe(spark, rows, "account string, person string")
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(
        find_connected_components(accounts, "account", "person").collect(), expected
    )


@pytest.fixture(scope="module")
def baskets() -> list[set[str]]:
    """Generate many small baskets, a few large ones, and one containing nearly every item."""
    rng = random.Random(3)
    items = [f"item{n}" for n in range(320)]
    small = [rng.sample(items[:40], rng.randint(1, 4)) for _ in range(300)]
    large = [rng.sample(items, size) for size in (17, 17, 30, 60, 60, 150, 300)]
    return [set(basket) for basket in (*small, *large, ["unshared"])]


@pytest.fixture(scope="module")
def members(spark, baskets):
    rows = [
        (f"order{index}", item)
        for index, basket in enumerate(baskets)
        for item in basket
    ]
    rows += [*rows[:50], (None, "item1"), ("order1", None)]
    return build_basket_items(
        make_dataframe(spark, rows, "order_id string, item string"), "order_id", "item"
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_counts(members, baskets, min_baskets):
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_same_rows(frequent_pairs(members, min_baskets).collect(), expected)


def test_prunes_candidate_pairs_when_large_baskets_share_at_most_one_item(
    spark, monkeypatch
):
    # Baskets are a grid's rows, columns and diagonals: each item is in three, but no pair repeats.
    cells = [(row, column) for row in range(31) for column in range(31)]
    rows = [
        (basket, f"{row},{column}")
        for row, column in cells
        for basket in (
            f"row {row}",
            f"column {column}",
            f"diagonal {(row + column) % 31}",
        )
    ]
    basket_items = build_basket_items(
        make_dataframe(spark, rows, "b string, i string"), "b", "i"
    )
    candidate_counts = []

    def record_candidate_count(candidates):
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr("tallyhouse.operators.baskets.written", record_candidate_count)
    assert frequent_pairs(basket_items, 3).collect() == [] and candidate_counts == [0]


def test_centrality_matches_pagerank_on_cooccurrence_graph(members, baskets):
    weights = defaultdict(Counter)
    for src, dst in (pair for basket in baskets for pair in permutations(basket, 2)):
        weights[src][dst] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contribs = {
            item: scores[item] / edges.total() for item, edges in weights.items()
        }
        scores = {
            item: 0.2 / len(weights)
            + 0.8 * sum(contribs[neighbour] * n for neighbour, n in edges.items())
            for item, edges in weights.items()
        }
    expected = [(item, len(weights[item]), score) for item, score in scores.items()]
    assert_same_rows(centrality(members, iterations=7, damping=0.8).collect(), expected)
