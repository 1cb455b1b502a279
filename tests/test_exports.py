"""Reading CSV exports. All text is made up for the tests, much of it to trip up a parser."""

import csv
import gzip
import random
from pathlib import Path

import pytest

from tallyhouse.sources.exports import (
    ExportError,
    csv_source,
    is_rejected,
    read_export,
    write_export,
)
from tallyhouse.sources.schemas import EXPORT_COLUMNS
from tests.support import assert_same_rows, collect_rows, settings, make_source

TABLE = "raw_category_names"
HEADER = EXPORT_COLUMNS[TABLE]
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def make_edge_case_rows(
    fragments: list[str], count: int = 600
) -> list[tuple[str, str]]:
    rng = random.Random(0)
    values = [
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(2 * count)
    ]
    return list(zip(values[:count], values[count:], strict=True))


SINGLE_LINE_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    "\t",
    " ",
    "\r",
    "#",
    "'",
    "\0",
    "007",
    "é",
    "🙂",
    "\ufeff",
]
MULTILINE_FRAGMENTS = [*SINGLE_LINE_FRAGMENTS, "\n", "\r\n", "\u2028"]


def write_csv(path: Path, rows, header=HEADER, line_end="\n", encoding="utf-8") -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


def collect_in_file_order(df) -> list[tuple]:
    return collect_rows(df.orderBy("row_no").select(*HEADER))


def test_export_round_trip_is_lossless(spark, tmp_path):
    rows = [*make_edge_case_rows(MULTILINE_FRAGMENTS), ("long" * 50_000, None)]
    source = make_source(
        spark, **{TABLE: [dict(zip(HEADER, row, strict=True)) for row in rows]}
    )
    write_export(source(TABLE).repartition(3), f"{tmp_path}/{TABLE}.csv", TABLE)
    assert collect_in_file_order(csv_source(spark, str(tmp_path))(TABLE)) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("pieces", "one_line"),
    [
        (SINGLE_LINE_FRAGMENTS, True),
        (SINGLE_LINE_FRAGMENTS, False),
        (MULTILINE_FRAGMENTS, False),
    ],
)
def test_rows_and_row_numbers_are_independent_of_file_splits(
    spark, tmp_path, pieces, one_line, line_end
):
    rows = [
        row
        for row in make_edge_case_rows(pieces)
        if not (one_line and row[0].startswith("\ufeff"))
    ]
    path = write_csv(tmp_path / "names.csv", rows, line_end=line_end)
    expected = [(row_no, *row, None) for row_no, row in enumerate(rows, start=1)]
    with settings(spark, SMALL_SPLIT_SETTINGS):
        df = read_export(spark, path, TABLE, one_line)
        assert_same_rows(df.select("row_no", *HEADER, "flaw").collect(), expected)


def test_file_is_splittable_only_in_one_line_mode(spark, tmp_path):
    rows = [(row_no, "a,b", 'c"d') for row_no in range(1000)]
    header = ("row_no", *HEADER)
    path = write_csv(tmp_path / "plain.csv", rows, header)
    with settings(spark, SMALL_SPLIT_SETTINGS):
        assert read_export(spark, path, TABLE, one_line=True).rdd.getNumPartitions() > 1
        assert read_export(spark, path, TABLE).rdd.getNumPartitions() == 1


@pytest.mark.parametrize("filler", [0, 150_000])
def test_malformed_records_parse_identically_in_small_and_large_files(
    spark, tmp_path, filler
):
    malformed = (
        '12" pan,"two\nlines"\n \n3" nail,5" bolt\n"a,b"\n"a,""b",c,"d\ne"\r\nlast,one'
    )
    (tmp_path / "names.csv").write_text(
        ",".join(HEADER) + "\n" + "plain,row\n" * filler + malformed
    )
    with settings(spark, SMALL_SPLIT_SETTINGS):
        df = read_export(spark, str(tmp_path / "names.csv"), TABLE).filter(
            f"row_no > {filler}"
        )
    assert collect_rows(df.orderBy("row_no").select(*HEADER, "flaw")) == [
        ('12" pan', "two\nlines", None),
        (" ", None, "short"),
        ('3" nail', '5" bolt', None),
        ("a,b", None, "short"),
        ('a,"b', "c", "overlong"),
        ("last", "one", None),
    ]
    assert (
        df.filter("flaw = 'overlong'").first().record_text.strip() == '"a,""b",c,"d\ne"'
    )


def test_rows_across_files_are_numbered_in_filename_order(spark, tmp_path):
    write_csv(
        tmp_path / "all names" / "b 2.csv",
        [("c", "3"), ("d", "4")] * 20,
        line_end="\r\n",
    )
    write_csv(tmp_path / "all names" / "a 1.csv", [("a", "1"), ("b", "2")])
    df = read_export(spark, str(tmp_path / "all names"), TABLE)
    assert collect_in_file_order(df) == [
        ("a", "1"),
        ("b", "2"),
        *[("c", "3"), ("d", "4")] * 20,
    ]
    assert sorted(row.record_no for row in df.collect()) == list(range(1, 43))


def test_columns_are_matched_by_name_after_byte_order_mark(spark, tmp_path):
    write_csv(
        tmp_path / "names.csv", [("tents", "zelte")], HEADER[::-1], encoding="utf-8-sig"
    )
    source = csv_source(spark, str(tmp_path), {TABLE: "names.csv"})
    assert collect_in_file_order(source(TABLE)) == [("zelte", "tents")]


def test_quoted_and_unquoted_missing_values_are_null_in_gzip_file(spark, tmp_path):
    path = tmp_path / "names.csv.gz"
    path.write_bytes(
        gzip.compress(f'{",".join(HEADER)}\nNA,"NA"\n,""\n NA,x\n'.encode())
    )
    expected = [(None, None), (None, None), (" NA", "x")]
    assert collect_in_file_order(read_export(spark, str(path), TABLE)) == expected


@pytest.mark.parametrize(
    ("header", "problem"),
    [
        ((*HEADER, "colour"), "unknown"),
        (HEADER[:1], "absent"),
        ((*HEADER, HEADER[0]), "repeated"),
    ],
)
def test_rejects_header_that_does_not_match_schema(spark, tmp_path, header, problem):
    with pytest.raises(ExportError, match=problem):
        read_export(spark, write_csv(tmp_path / "names.csv", [], header), TABLE)


def test_rejects_multi_file_export_with_one_invalid_header(spark, tmp_path):
    write_csv(tmp_path / "names" / "a.csv", [("a", "1")] * 50)
    write_csv(tmp_path / "names" / "b.csv", [("b", "2")], (HEADER[0], "colour"))
    with pytest.raises(Exception, match="b.csv"):
        read_export(spark, str(tmp_path / "names"), TABLE).collect()


def test_rejects_corrupt_records_instead_of_shifting_columns(spark, tmp_path):
    rows = [
        (1, "a", "1"),
        (2, "b", "2", "3"),
        (3, "c"),
        ("four", "d", "4"),
        ("five", "e"),
    ]
    df = read_export(
        spark, write_csv(tmp_path / "names.csv", rows, ("row_no", *HEADER)), TABLE
    )
    assert collect_rows(df.select("flaw", is_rejected())) == [
        (None, False),
        ("overlong", True),
        ("short", False),
        ("unreadable", True),
        ("unreadable", True),
    ]


def test_rejects_short_record_missing_export_date(spark, tmp_path):
    header = ("row_no", *EXPORT_COLUMNS["raw_customers"], "export_date")
    path = write_csv(tmp_path / "past.csv", [(1, "c", "p", "100", "ash", "AV")], header)
    assert read_export(spark, path, "past_customers").first().flaw == "unreadable"


def test_missing_export_error_includes_table_name(spark, tmp_path):
    with pytest.raises(ExportError, match="No export of raw_orders"):
        csv_source(spark, str(tmp_path))("raw_orders")
