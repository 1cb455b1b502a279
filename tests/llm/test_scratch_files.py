"""Test that small intermediate tables are written as a single file, regardless of task count."""

import pytest

from tallyhouse.llm.line_dedup import find_repeated_lines
from tallyhouse.llm.scratch import Scratch
from tallyhouse.llm.union_find import DisjointSets
from tests.llm.corpora import TextGenerator, documents
from tests.support import collect_rows, settings


@pytest.fixture
def stored(monkeypatch) -> list[tuple[int, int]]:
    """Record the row count and file count of each intermediate table."""
    table_stats, write_table = [], Scratch.table

    def write_and_record_stats(scratch, df):
        table = write_table(scratch, df)
        table_stats.append((table.count(), len(table.inputFiles())))
        return table

    monkeypatch.setattr(Scratch, "table", write_and_record_stats)
    return table_stats


def test_few_edges_across_many_partitions_write_one_file_per_table(spark, stored):
    with Scratch(spark) as scratch:
        sets = DisjointSets(scratch)
        sets.unite(spark.range(0, 64, 2, 16).selectExpr("id", "id + 1"))
        sets.unite(spark.range(1, 64, 4, 16).selectExpr("id", "id + 2"))
        roots = dict(collect_rows(sets.find(spark.range(64), "id", "root")))
    assert roots == {node: node - node % 4 for node in range(64)}
    assert {n_files for _, n_files in stored} == {1}


def test_many_edges_write_multiple_files_per_table(spark, stored):
    with Scratch(spark) as scratch:
        sets = DisjointSets(scratch)
        sets.unite(spark.range(0, 600_000, 2).selectExpr("id", "id + 1"))
        assert (
            sets.find(spark.range(600_000), "id", "root")
            .filter("root != id - id % 2")
            .isEmpty()
        )
    assert min(n_files for n_rows, n_files in stored if n_rows) > 1


def test_line_dedup_with_few_near_duplicates_writes_one_file_per_small_table(
    spark, stored
):
    generator = TextGenerator(13)
    texts = {doc_id: generator.line(30) for doc_id in range(8000)}
    texts |= {-1 - doc_id: f"{texts[doc_id]}!" for doc_id in range(12)}
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    ):
        duplicate_lines = dict(
            collect_rows(find_repeated_lines(documents(spark, texts)))
        )
    assert duplicate_lines == {doc_id: [0] for doc_id in range(12)}
    assert {n_files for n_rows, n_files in stored if n_rows < 1000} == {1}
