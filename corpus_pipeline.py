"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. Rows with a
null ``doc_id`` are dropped, the rest are deduplicated by it, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import deduplicate_by_doc_id, read_table
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.jaccard_join import find_similar_groups
from tallyhouse.llm.line_dedup import find_repeated_lines, remove_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import PACKING_END_ID, PACKING_VOCABULARY, SEQUENCE_TOKENS
from tallyhouse.llm.resampling import classify_quality
from tallyhouse.llm.scratch import Scratch, broadcast_if_small, materialize_result
from tallyhouse.llm.tokenizer import vocabulary_file


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by importance resampling: low-quality, toxic, null or blank."""
    classified = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, classified.filter("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed when the text changes. Documents with no removed lines pass through
    unchanged, even if their text is null.
    """
    rows = deduplicate_by_doc_id(docs).select("doc_id", F.struct("*").alias("row"))
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in docs.columns:
        n_chars = F.length("rest").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = F.col("removed_lines").isNull()
    return (
        rows.join(find_repeated_lines(docs), "doc_id", "left")
        .withColumn("rest", remove_lines(F.col("row.text"), F.col("removed_lines")))
        .filter(is_unchanged | F.col("rest").rlike(r"\S"))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Clusters use a Jaccard threshold of 0.8 on five-word shingles. Documents with no words never
    match and are kept.
    """
    clusters = find_similar_groups(docs, shingle_words=5, threshold=0.8)
    return _exclude_rejected(docs, clusters.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return _exclude_rejected(
        docs, find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a training sequence."""
    vocabulary = vocabulary_file(PACKING_VOCABULARY)
    return pack_documents(docs, vocabulary, PACKING_END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_result(packing_stage(spark, docs, sf_dir))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(materialize_result(rejected.select("doc_id")))
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
