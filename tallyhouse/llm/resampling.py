"""Importance resampling to select documents that match a target distribution.

Implements Xie et al., "Data selection for language models via importance resampling" (2023): two
bag-of-n-grams models over hashed features, and Gumbel top-k sampling on their likelihood ratio.
"""

import re
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sanitize_text, select_texts
from tallyhouse.llm.hashing import shingle_hashes, hash_words
from tallyhouse.llm.scratch import materialize_result
from tallyhouse.llm.tasks import Rows, map_rows
from tallyhouse.llm.toxic_words import ToxicWordModel, fit_toxic_words
from tallyhouse.operators.ranking import with_row_number

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_REPEAT_MARK = 1
_EXAMPLE_NGRAMS = 256


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000, seed: int = 0
) -> DataFrame:
    """Resample ``docs``, targeting documents whose ``quality`` in ``labels`` is 1 rather than 0.

    Returns the columns of ``resample`` for every document. The sample size is the estimated number
    of high-quality documents: those whose log weight exceeds the midpoint of the positive and
    negative examples' medians. If either class is missing, it is the number of non-null weights.
    If ``labels`` has a ``toxic`` column, documents worded like those labelled 1 are never sampled.

    At most ``max_examples`` labels are used, selected by a hash of ``doc_id``; the raw model and
    the sample cover every document. Null labels are ignored, and duplicates resolve to the worst
    label.
    """
    texts = select_texts(docs)
    examples = F.broadcast(
        materialize_result(_select_labelled_examples(labels, max_examples))
    )
    labelled = texts.join(examples, "doc_id")
    target = labelled.filter("good AND toxic IS NOT TRUE")
    weights = materialize_result(
        importance_weights(texts, target, toxic_words=fit_toxic_words(labelled))
    )

    scored = weights.filter(F.col("log_weight").isNotNull())
    by_label = (
        scored.join(examples, "doc_id").filter("good IS NOT NULL").groupBy("good")
    )
    medians = dict(by_label.agg(F.median("log_weight")).collect())
    if len(medians) == 2 and medians[True] > medians[False]:
        scored = scored.filter(
            F.col("log_weight") > (medians[True] + medians[False]) / 2
        )
    return resample(weights, scored.count(), seed)


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    n_buckets: int = 10_000,
    toxic_words: ToxicWordModel | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_ngrams``, ``log_weight`` (log target/raw likelihood) and ``toxic``.

    Features are case-sensitive unigrams and bigrams hashed into ``n_buckets``. A token that repeats
    the previous one is replaced with a sentinel, so keyword stuffing is detected for any word. The
    raw model is fitted on all of ``docs``. The target model is fitted on the ``text`` column of
    ``target`` and smoothed towards the raw model, so an empty target makes all weights equal.

    The method assumes fixed-length examples, so each document's mean log ratio is scaled to 256
    n-grams. The weight is null for documents with no tokens and for those flagged by
    ``toxic_words``, since toxic text is outside the target regardless of its quality.
    """
    texts = select_texts(docs)
    raw_counts = _bucket_counts(texts, n_buckets) + 1
    raw_model = raw_counts / raw_counts.sum()
    smoothed_counts = _bucket_counts(target, n_buckets) + n_buckets * raw_model
    log_ratios = np.log(smoothed_counts / smoothed_counts.sum() / raw_model)
    models = docs.sparkSession.sparkContext.broadcast((log_ratios, toxic_words))
    schema = "doc_id long, n_ngrams long, log_weight double, toxic boolean"
    return map_rows(texts, partial(_score_documents, models=models), schema)


def resample(weights: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample ``sample_size`` documents without replacement, in proportion to their weights.

    Adds ``sample_key`` (``log_weight`` plus Gumbel noise), its one-based ``rank``, and ``kept``. The
    noise depends only on ``doc_id`` and ``seed``, so task retries are deterministic. Ties go to
    the smaller id, and documents with a null weight are never kept.
    """
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12)
    noise = -F.log(-F.log((random_bits + 0.5) / 2.0**52))
    keyed = weights.withColumn("sample_key", F.col("log_weight") + noise)
    ranked = with_row_number(keyed, [F.desc_nulls_last("sample_key"), "doc_id"], "rank")
    is_sampled = (F.col("rank") <= sample_size) & F.col("sample_key").isNotNull()
    return ranked.withColumn("kept", is_sampled)


def _select_labelled_examples(labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``doc_id``, ``good`` and ``toxic`` for labelled documents. One label may be null."""
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None).cast("int")
    doc_labels = labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("good"), (F.max(toxic) > 0).alias("toxic")
    )
    valid_labels = doc_labels.filter(
        "doc_id IS NOT NULL AND nvl(good, toxic) IS NOT NULL"
    )
    return valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)


def _hash_ngram_features(text: str, n_buckets: int) -> np.ndarray:
    tokens = hash_words(_TOKEN_PATTERN.findall(text))
    tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_MARK
    ngrams = np.concatenate([tokens, shingle_hashes(tokens, 2)[: len(tokens) - 1]])
    return (ngrams % np.uint64(n_buckets)).astype(np.intp)


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Each task emits one count per bucket regardless of input size."""

    def count_partition(texts: Rows) -> Rows:
        counts = np.zeros(n_buckets, np.int64)
        for (text,) in texts:
            np.add.at(counts, _hash_ngram_features(text, n_buckets), 1)
        yield (counts,)

    partial_counts = map_rows(
        docs.select(sanitize_text("text").alias("text")),
        count_partition,
        "counts array<long>",
    )
    totals = np.zeros(n_buckets)
    for bucket, total in (
        partial_counts.select(F.posexplode("counts"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        totals[bucket] = total
    return totals


def _score_documents(texts: Rows, models: Broadcast) -> Rows:
    log_ratios, toxic_words = models.value
    for doc_id, text in texts:
        ratios = log_ratios[_hash_ngram_features(text, len(log_ratios))]
        is_toxic = toxic_words is not None and toxic_words.condemn(text)
        log_weight = (
            _EXAMPLE_NGRAMS * ratios.mean() if len(ratios) and not is_toxic else None
        )
        yield doc_id, len(ratios), log_weight, is_toxic
