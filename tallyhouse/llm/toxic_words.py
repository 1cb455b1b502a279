"""The quality classifier's second likelihood ratio: toxic versus benign unigram models.

A few insults barely affect the mean over all n-grams of a well-written document. The two models
therefore differ only on hashed words significantly associated with toxicity, and pool the rest.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sanitize_text
from tallyhouse.llm.hashing import tokenize_and_hash, mix_bits
from tallyhouse.llm.scratch import Scratch
from tallyhouse.llm.tasks import Rows, map_rows

_NUM_BUCKETS = 1 << 20
_CONTEXT_BITS = 64
# About one word in 100,000 reaches this G statistic by chance.
_SIGNIFICANCE_THRESHOLD = 20
_MIN_RATE_RATIO = 10
_PSEUDOCOUNT = 0.5
_CONFIDENCE_THRESHOLD = 0.95
_WORD_COUNTS_SCHEMA = (
    "toxic boolean, n_texts long, n_words long, "
    "bucket array<int>, holders array<int>, contexts array<long>"
)


class ToxicWordModel(NamedTuple):
    """Log-likelihood ratios per hashed word, and the prior log odds that a text is toxic."""

    log_ratios: np.ndarray
    prior: float

    def condemn(self, text: str) -> bool:
        """Return whether ``text`` is classified as toxic with more than 95% probability.

        At least two toxic words must match, since a single match could be a hash collision.
        """
        ratios = self.log_ratios[_hash_to_buckets(text)]
        log_odds = self.prior + ratios.sum(dtype=float)
        return bool(
            (ratios > 0).sum() > 1
            and log_odds > np.log(_CONFIDENCE_THRESHOLD / (1 - _CONFIDENCE_THRESHOLD))
        )


def fit_toxic_words(examples: DataFrame) -> ToxicWordModel | None:
    """Fit a model on columns ``text`` and ``toxic``, or return None if either class has no words.

    Rows with a null label are ignored. A word counts once per text, and its toxic count is capped
    at its number of distinct preceding words, so duplicates of a toxic text don't mark all of its
    words as toxic.
    """
    texts = examples.filter("toxic IS NOT NULL").select(
        sanitize_text("text").alias("text"), "toxic"
    )
    with Scratch(examples.sparkSession) as scratch:
        counts = scratch.table(
            map_rows(texts, _count_words_by_label, _WORD_COUNTS_SCHEMA)
        )
        totals = sorted(counts.groupBy("toxic").sum("n_texts", "n_words").collect())
        if len(totals) < 2:
            return None
        (_, n_benign_texts, n_benign_words), (_, n_toxic_texts, n_toxic_words) = totals
        significant = _significant_bucket_rates(
            counts, n_toxic_words, n_benign_words
        ).collect()
    buckets, toxic_rates, benign_rates = np.array(significant).reshape(-1, 3).T
    # Other words are slightly rarer in toxic text, by the probability mass that toxic words take.
    log_ratios = np.full(_NUM_BUCKETS, (benign_rates - toxic_rates).sum(), np.float32)
    log_ratios[buckets.astype(np.intp)] = np.log(toxic_rates / benign_rates)
    return ToxicWordModel(log_ratios, np.log(n_toxic_texts / n_benign_texts))


def _hash_to_buckets(text: str) -> np.ndarray:
    word_hashes, _ = tokenize_and_hash(text.lower())
    return (mix_bits(word_hashes) % np.uint64(_NUM_BUCKETS)).astype(np.intp)


def _count_words_by_label(texts: Rows) -> Rows:
    """Yield a row per label with each word's document frequency and bitmap of preceding words."""
    doc_freqs = np.zeros((2, _NUM_BUCKETS), np.int32)
    contexts = np.zeros(_NUM_BUCKETS, np.int64)
    totals = np.zeros((2, 2), np.int64)
    for text, is_toxic in texts:
        if len(buckets := _hash_to_buckets(text)):
            doc_freqs[int(is_toxic), buckets] += 1
            totals[int(is_toxic)] += 1, len(buckets)
            if is_toxic:
                contexts[buckets] |= 1 << np.roll(buckets, 1) % _CONTEXT_BITS
    for label in np.flatnonzero(totals[:, 0]):
        seen = np.flatnonzero(doc_freqs[label]).astype(np.int32)
        yield bool(label), *totals[label].tolist(), seen, doc_freqs[
            label, seen
        ], contexts[seen]


def _significant_bucket_rates(
    counts: DataFrame, n_toxic_words: int, n_benign_words: int
) -> DataFrame:
    """Return both rates for buckets significantly and substantially more frequent in toxic text."""
    entries = counts.select(
        "toxic", F.inline(F.arrays_zip("bucket", "holders", "contexts"))
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.expr("sum(if(toxic, holders, 0)) AS in_toxic"),
        F.expr("sum(if(toxic, 0, holders)) AS in_harmless"),
        F.bit_count(F.bit_or("contexts")).alias("bits"),
    )
    # Estimate distinct contexts by linear counting. A full bitmap gives null, so no cap applies.
    n_contexts = -_CONTEXT_BITS * F.log1p(-F.col("bits") / _CONTEXT_BITS)
    toxic_count = F.least("in_toxic", n_contexts)
    benign_count = F.col("in_harmless")
    pooled_rate = (toxic_count + benign_count) / (n_toxic_words + n_benign_words)
    g_statistic = 2 * sum(
        F.zeroifnull(count * F.log(count / total / pooled_rate))
        for count, total in (
            (toxic_count, n_toxic_words),
            (benign_count, n_benign_words),
        )
    )
    toxic_rate = toxic_count / n_toxic_words
    benign_rate = (benign_count + _PSEUDOCOUNT) / n_benign_words
    is_significant = (g_statistic >= _SIGNIFICANCE_THRESHOLD) & (
        toxic_rate >= _MIN_RATE_RATIO * benign_rate
    )
    return bucket_stats.filter(is_significant).select("bucket", toxic_rate, benign_rate)
