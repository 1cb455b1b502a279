"""Tests that sketch-based reports match the exact results within their error bounds."""

from collections import Counter

import pytest
from tallyhouse.quality.profile import approx_heavy_keys
from tests.support import write_tables


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    row_counts = {"giant": 20_000, "heavy": 300, "light": 149, "NA": 5000, None: 5000}
    sellers = [*Counter(row_counts).elements(), *(f"s{n}" for n in range(29_551))]
    rows = [
        {"order_id": f"o{n}", "seller_id": seller} for n, seller in enumerate(sellers)
    ]
    actual = approx_heavy_keys(
        spark, write_tables(tmp_path, raw_order_items=rows)
    ).collect()
    assert {row[:2]: row.approx_rows for row in actual} == pytest.approx(
        {("seller_id", "giant"): 20_000, ("seller_id", "heavy"): 300},
        abs=len(rows) / 1000,
    )


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (approx_heavy_keys, 0),
    ],
)
def test_empty_tables(spark, empty, report, rows):
    assert len(report(spark, empty).collect()) == rows
