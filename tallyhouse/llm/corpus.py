"""Input table loading and the document preprocessing shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored in ``folder`` as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, preserving all columns.

    Among duplicates, the row whose text sorts last is kept. The ids are checked first to avoid
    shuffling the texts when there are no duplicates.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select(F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row")))
    return rows.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, with one row per non-null id."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return deduplicate_by_doc_id(docs).select(
        doc_id, sanitize_text("text").alias("text")
    )


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))
