"""Heuristic quality rules, evaluated once and stored as a table of metrics and failure bits.

Scanning the text is the only expensive step. A policy is a bitmask over the stored failure bits, so
applying a new policy version or running rule ablations never rescans the text.
"""

import re
import string
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.tasks import Rows, map_rows

# Failure condition for each rule. Append only: a rule's position is its bit index in stored tables.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_words > 20 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "too_few_letters": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "abusive": "n_blocked_words >= 2 AND 1000 * n_blocked_words >= n_words",
}

# Common English insults, intended as a starting point for a custom blocklist.
DEFAULT_BLOCKLIST = frozenset(
    "cretin dimwit dumb idiot imbecile jerk loser moron pathetic scum stupid worthless".split()
)

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: str
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return rule_bitmask(self.rules)


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
WEB_POLICY = Policy(
    "v2", (*BASE_POLICY.rules, "too_many_symbols", "repeated_lines", "odd_word_length")
)
CURRENT_POLICY = Policy(
    "v3", (*WEB_POLICY.rules, "too_few_letters", "shouting", "abusive")
)


class QualityMetrics(NamedTuple):
    """Per-document inputs to the rules. Words are split on ASCII whitespace, lines on line feeds.

    Blank lines are ignored, and a duplicate line is one that equals an earlier line.
    ``n_repeat_words`` counts words covered by a repeated trigram, including its first occurrence.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    dup_line_words: int
    n_letterless_words: int
    n_upper_words: int
    n_blocked_words: int


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    bits = {name: 1 << index for index, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def write_quality_metrics(
    docs: DataFrame, path: str, blocklist: Collection[str] = DEFAULT_BLOCKLIST
) -> DataFrame:
    """Write and return each document's ``doc_id``, ``QualityMetrics`` and ``failure_bits``.

    ``path`` must not exist. Null or empty text has all-zero metrics and fails ``too_few_words``.
    Rows with the same ``doc_id`` are treated as one document. Empty input produces an empty table.
    """
    blocked = frozenset(word.encode().lower() for word in blocklist)
    schema = ", ".join(f"{name} long" for name in ("doc_id", *QualityMetrics._fields))
    metrics = map_rows(
        select_texts(docs), partial(_measure_documents, blocked=blocked), schema
    )
    bits = sum(
        F.when(F.expr(condition), rule_bitmask([name])).otherwise(0)
        for name, condition in RULES.items()
    )
    metrics.withColumn("failure_bits", bits.cast("long")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def policy_failure_bits(policy: Policy) -> Column:
    """Return ``failure_bits`` masked to the rules in ``policy``."""
    return F.col("failure_bits").bitwiseAND(policy.mask)


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``policy`` version, the names of its ``failed_rules``, and a ``kept`` flag."""
    failed_rules = [
        F.when(policy_failure_bits(policy).bitwiseAND(rule_bitmask([name])) != 0, name)
        for name in RULES
    ]
    return metrics.withColumns(
        {
            "policy": F.lit(policy.version),
            "failed_rules": F.array_compact(F.array(*failed_rules)),
            "kept": policy_failure_bits(policy) == 0,
        }
    )


def compute_ablations(
    metrics: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, WEB_POLICY, CURRENT_POLICY),
) -> DataFrame:
    """Compute leave-one-out statistics for each ``rule`` in each ``policy``.

    Returns ``n_kept`` (documents passing the policy), ``n_failed`` (documents failing the rule),
    ``n_regained`` and ``words_regained`` (documents and words recovered by dropping only that
    rule), and ``implied_bits`` (the policy's other rules that always fail when this one does).
    Empty input returns no rows.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule_bitmask([rule])).alias("bit"),
            policy_failure_bits(policy).alias("failed"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        failure_counts.select("docs", "words", F.inline(F.array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(if(failed = 0, docs, 0)) AS n_kept"),
            F.expr("sum(if(failed & bit != 0, docs, 0)) AS n_failed"),
            F.expr("sum(if(failed = bit, docs, 0)) AS n_regained"),
            F.expr("sum(if(failed = bit, words, 0)) AS words_regained"),
            F.expr(
                "nvl(bit_and(if(failed & bit != 0, failed ^ bit, NULL)), 0) AS implied_bits"
            ),
        )
    )


def _measure_documents(texts: Rows, blocked: frozenset[bytes]) -> Rows:
    for doc_id, text in texts:
        yield doc_id, *_compute_metrics(text, blocked)


def _compute_metrics(text: str, blocked: frozenset[bytes]) -> QualityMetrics:
    # Use bytes so that split and strip match only ASCII whitespace, as the metrics require.
    data = text.encode()
    words = data.split()
    line_counts = Counter(line for line in data.split(b"\n") if line.strip())
    non_lowercase_words = [word.decode() for word in words if not word.islower()]
    normalized_words = data.lower().translate(_PUNCTUATION_AS_SPACE).split()
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(text) - len(data) + sum(map(len, words)),
        n_symbols=len(data) - len(data.translate(None, _SYMBOLS)),
        n_dup_lines=line_counts.total() - len(line_counts),
        n_repeat_words=_count_repeated_trigram_words(words),
        n_lines=line_counts.total(),
        dup_line_words=sum(
            (n - 1) * len(line.split()) for line, n in line_counts.items() if n > 1
        ),
        n_letterless_words=sum(
            not _LETTER_PATTERN.search(word) for word in non_lowercase_words
        ),
        n_upper_words=sum(map(str.isupper, non_lowercase_words)),
        n_blocked_words=sum(map(blocked.__contains__, normalized_words)),
    )


def _count_repeated_trigram_words(words: Sequence[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})
