"""Queries that run each operator with production settings on a folder of Parquet tables.

Most results contain counts and checksums instead of text and token ids, so they are small enough
to store and compare across runs.
"""

from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import arrow_shards, chat, packing, quality_rules
from tallyhouse.llm.corpus import read_table, sanitize_text, select_texts
from tallyhouse.llm.decontamination import find_benchmark_items
from tallyhouse.llm.jaccard_join import find_similar_groups
from tallyhouse.llm.line_dedup import remove_similar_lines
from tallyhouse.llm.resampling import classify_quality
from tallyhouse.llm.scratch import broadcast_if_small, materialize_result
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.tasks import Rows, map_rows
from tallyhouse.llm.tokenizer import vocabulary_file
from tallyhouse.session import new_scratch_path

SHARD_VOCABULARY = "byte_bpe_50k.json"
SHARD_END_ID = 0
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
_MAX_COLLECTED_BYTES = 1_000_000

# DuckDB reference implementation of the metrics and base policy result in ``rule_verdicts``.
BASE_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document against the high-quality examples and flag those that are sampled."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return classify_quality(docs, labels)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and an output digest."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and degree at 90% similarity of three-word shingles."""
    return find_similar_groups(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    docs = read_table(spark, folder, "documents")
    matches = find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return (
        select_texts(docs)
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
            F.zeroifnull("similarity").alias("similarity"),
        )
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    return remove_similar_lines(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to Arrow shards and read back each one's location, length and checksum."""
    shards_path = new_scratch_path(spark, "shards")
    vocabulary = vocabulary_file(SHARD_VOCABULARY)
    docs = read_table(spark, folder, "documents")
    arrow_shards.write_shards(docs, shards_path, vocabulary, SHARD_END_ID)
    return _with_checksum(arrow_shards.read_documents(spark, shards_path))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece with its checksum and its slot in a 4,096-token sequence."""
    docs = read_table(spark, folder, "documents")
    vocabulary = vocabulary_file(PACKING_VOCABULARY)
    pieces = packing.split_into_pieces(
        docs, vocabulary, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return packing.assign_slots(_with_checksum(pieces), SEQUENCE_TOKENS)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics and its base and current policy results."""
    return quality_rules.apply_policy(_build_quality_metrics(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.policy_failure_bits(quality_rules.BASE_POLICY) != 0).alias(
            "base_failed"
        ),
        "kept",
        "failure_bits",
        "policy",
    )


def rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and words removed solely by each quality rule, per policy."""
    return quality_rules.compute_ablations(_build_quality_metrics(spark, folder))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Spark's SHA-256 needs its whole input in one row, so conversations larger than a megabyte are
    hashed incrementally instead. Both paths produce the same digests.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    n_bytes = (
        F.octet_length(sanitize_text("role"))
        + F.octet_length(sanitize_text("text"))
        + 2
    )
    sizes = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(n_bytes).alias("n_bytes")
    )
    long_ids = materialize_result(
        sizes.filter(F.col("n_bytes") > _MAX_COLLECTED_BYTES).select("long_id")
    )
    if long_ids.isEmpty():
        return _collect_and_digest(_round_trip_conversations(turns))
    long_ids, is_long = broadcast_if_small(long_ids), F.expr("conv_id <=> long_id")
    short_parts, long_parts = (
        _round_trip_conversations(turns.join(long_ids, is_long, how))
        for how in ("anti", "semi")
    )
    return _collect_and_digest(short_parts).unionByName(_stream_and_digest(long_parts))


def _round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Return each formatted part's parsed turns (``said``), loss text (``trained``) and counts."""
    formatted = F.col("formatted")
    parts = chat.format_conversations(turns).withColumn(
        "turns", chat.parse_turns(formatted)
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join(serialized_turns, "").alias("said"),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("trained"),
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("formatted_chars"),
        "n_blocks",
    )


def _collect_and_digest(parts: DataFrame) -> DataFrame:
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "said", "trained"))).alias(
            "parts"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "formatted_chars", "n_blocks")
        ),
    )
    loss_text = F.array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_blocks",
    )


def _stream_and_digest(parts: DataFrame) -> DataFrame:
    schema = (
        f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, turns_sha256 string, "
        "loss_sha256 string, loss_chars long, n_turns long, formatted_chars long, n_blocks long"
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(sorted_parts, _digest_parts, schema)


def _digest_parts(parts: Rows) -> Rows:
    for conv_id, conv_parts in groupby(parts, key=lambda part: part[0]):
        turns_hash, loss_hash, totals = sha256(), sha256(), [0, 0, 0, 0]
        for _, _, turns_text, loss_text, *counts in conv_parts:
            turns_hash.update(turns_text.encode())
            loss_hash.update(loss_text.encode())
            totals = [total + n for total, n in zip(totals, (len(loss_text), *counts))]
        yield conv_id, turns_hash.hexdigest(), loss_hash.hexdigest(), *totals


def _build_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return quality_rules.write_quality_metrics(docs, new_scratch_path(spark, "ledger"))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
