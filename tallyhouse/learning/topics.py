"""Topic modelling of complaints by iterative weighted voting.

Each comment is seeded with a topic named after its rarest shared word. In each iteration, words get
a weight (``vote``) for topics where they occur more often than expected, comments are reassigned to
their highest-scoring topic, and topics with similar votes are merged. The model is a table of
topic-word weights, so neither the vocabulary size nor the number of topics is limited.

All of a comment's words contribute to its current topic's score. For other topics, a word only
contributes to its top three; otherwise a common word would cross join comments and topics.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import trimmed
from tallyhouse.market import open_market
from tallyhouse.model.cleaning import REVIEWS
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.session import written

_DEFAULT_LANGUAGES = ("english",)
_WORD_PATTERN = r"[\p{L}\p{M}]{2,}"
_TOPICS_PER_WORD = 3
_TERMS_PER_TOPIC = 8
# Words below this fraction of a topic's highest word weight are excluded from its terms.
_MIN_TERM_WEIGHT = 0.05
# Merge a topic into a larger one that gets at least this fraction of its score from its comments.
_MERGE_THRESHOLD = 0.5
_CONVERGENCE_THRESHOLD = 0.02
_MAX_ITERATIONS = 10
# Sentinel topic for comments that share no word with any other. Real words are never empty.
_FALLBACK_TOPIC = ""


def with_topics(
    documents: DataFrame, text_col: str, languages: Sequence[str] = _DEFAULT_LANGUAGES
) -> DataFrame:
    """Replace ``text_col`` with ``topic``, ``topic_comments`` (its size) and ``topic_terms``.

    Topics are numbered from 0, largest first.
    """
    indexed = documents.withColumn("comment_no", F.monotonically_increasing_id())
    comments = written(_tokenize(indexed, text_col, languages))
    n_comments = comments.count()
    assignments = written(_assign_seed_topics(comments))
    for _ in range(_MAX_ITERATIONS):
        assignments = written(_reassign_topics(assignments, n_comments))
        if (
            assignments.filter("has_moved").count()
            <= _CONVERGENCE_THRESHOLD * n_comments
        ):
            break
    labels = join_lookup(
        assignments.select("comment_no", "seed"),
        _summarize_topics(assignments, n_comments),
        "seed",
    )
    return comments.join(labels, "comment_no").drop("comment_no", "words", "seed")


def review_complaint_topics(
    spark: SparkSession, folder: str, languages: Sequence[str] = _DEFAULT_LANGUAGES
) -> DataFrame:
    """Assign a topic to each review that has a comment and a score of 2 or less."""
    comment = trimmed(
        F.concat_ws(" ", "review_comment_title", "review_comment_message")
    )
    complaints = (
        open_market(spark, folder)
        .cleaned(REVIEWS)
        .select("order_id", "review_id", "review_score", comment.alias("comment"))
        .filter("review_score <= 2 AND comment != ''")
    )
    return with_topics(complaints, "comment", languages)


def _tokenize(
    documents: DataFrame, text_col: str, languages: Sequence[str]
) -> DataFrame:
    """Replace ``text_col`` with its distinct lowercase ``words``, excluding stop words."""
    stop_word_lists = map(StopWordsRemover.loadDefaultStopWords, languages)
    stop_words = [word for words in stop_word_lists for word in words]
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0)
    )
    remover = StopWordsRemover(
        inputCol=text_col, outputCol="words", stopWords=stop_words
    )
    return remover.transform(documents.withColumn(text_col, tokens)).drop(text_col)


def _explode_words(comments: DataFrame) -> DataFrame:
    return comments.withColumn("word", F.explode("words")).drop("words")


def _assign_seed_topics(comments: DataFrame) -> DataFrame:
    """Return each comment's ``words`` and initial topic (``seed``), its rarest shared word."""
    comment_words = comments.select("comment_no", "words")
    shared_words = (
        _explode_words(comment_words).groupBy("word").count().filter("count > 1")
    )
    rarest_word = F.min(F.struct("count", "word"))["word"].alias("seed")
    seeds = (
        join_lookup(_explode_words(comment_words), shared_words, "word", "inner")
        .groupBy("comment_no")
        .agg(rarest_word)
    )
    return comment_words.join(seeds, "comment_no", "left").fillna(
        {"seed": _FALLBACK_TOPIC}
    )


def _sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("seed").agg(F.count("*").alias("size"))


def _compute_word_topic_weights(assignments: DataFrame, n_comments: int) -> DataFrame:
    """Weight word-topic pairs by squared excess over the expected count, divided by word count."""
    tokens = _explode_words(assignments)
    topic_word_counts = tokens.groupBy("seed", "word").agg(F.count("*").alias("uses"))
    word_counts = tokens.groupBy("word").agg(F.count("*").alias("all_uses"))
    excess = F.col("uses") - F.col("all_uses") * (F.col("size") / max(n_comments, 1))
    return (
        join_lookup(
            join_lookup(topic_word_counts, word_counts, "word"),
            _sizes(assignments),
            "seed",
        )
        .filter(excess >= 0)
        .select(
            "word", "seed", "size", (excess * excess / F.col("all_uses")).alias("vote")
        )
    )


def _top_n_by_weight(weights: DataFrame, partition_col: str, n: int) -> DataFrame:
    rank_window = Window.partitionBy(partition_col).orderBy(
        F.desc("vote"), "seed", "word"
    )
    return weights.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= n
    )


def _reassign_topics(assignments: DataFrame, n_comments: int) -> DataFrame:
    """Run one iteration: assign each comment its highest-scoring topic, then apply merges."""
    weights = written(_compute_word_topic_weights(assignments, n_comments))
    tokens = _explode_words(assignments)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    weight_exprs = ("word", "(size, seed) AS choice", "vote::decimal(28, 9) AS vote")
    top_topics = _top_n_by_weight(weights, "word", _TOPICS_PER_WORD).selectExpr(
        *weight_exprs
    )
    other_topic_weights = join_lookup(tokens, top_topics, "word", "inner").filter(
        "seed != choice.seed"
    )
    current_topic_weights = join_lookup(
        tokens, weights.selectExpr("seed", *weight_exprs), ["seed", "word"], "inner"
    )
    scores = written(
        current_topic_weights.unionByName(other_topic_weights)
        .groupBy("comment_no", "seed", "choice")
        .agg(F.sum("vote").alias("vote"))
    )
    best_topic = F.max(F.struct("vote", "choice"))["choice"]["seed"]
    chosen_topics = scores.groupBy("comment_no").agg(best_topic.alias("chosen"))
    reassignments = join_lookup(
        chosen_topics, _find_topic_merges(scores).toDF("chosen", "merged"), "chosen"
    )
    new_seed = F.coalesce("merged", "chosen", "seed")
    return assignments.join(reassignments, "comment_no", "left").select(
        "comment_no",
        "words",
        new_seed.alias("seed"),
        (new_seed != F.col("seed")).alias("has_moved"),
    )


def _find_topic_merges(scores: DataFrame) -> DataFrame:
    """Map topics to their merge target: the largest larger topic meeting ``_MERGE_THRESHOLD``."""
    totals = scores.groupBy("seed", "choice").agg(F.sum("vote").alias("vote"))
    self_scores = totals.filter("seed = choice.seed").toDF(
        "seed", "own_choice", "own_vote"
    )
    meets_threshold = F.col("vote") >= _MERGE_THRESHOLD * F.col("own_vote")
    candidates = (
        join_lookup(totals, self_scores, "seed", "inner")
        .filter("choice > own_choice")
        .filter(meets_threshold)
    )
    return candidates.groupBy("seed").agg(F.max("choice")["seed"])


def _summarize_topics(assignments: DataFrame, n_comments: int) -> DataFrame:
    """Return one row per topic with its number, comment count and highest-weighted terms."""
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    top_terms = _top_n_by_weight(
        _compute_word_topic_weights(assignments, n_comments), "seed", _TERMS_PER_TOPIC
    )
    min_weight = _MIN_TERM_WEIGHT * F.max("vote").over(Window.partitionBy("seed"))
    relevant_terms = top_terms.withColumn("faintest", min_weight).filter(
        "vote >= faintest"
    )
    topic_terms = relevant_terms.groupBy("seed").agg(
        F.array_join(sorted_terms, ", ").alias("topic_terms")
    )
    ranked = with_row_number(_sizes(assignments), [F.desc("size"), "seed"], "number")
    topics = ranked.selectExpr(
        "seed", "int(number - 1) AS topic", "size AS topic_comments"
    )
    return topics.join(topic_terms, "seed", "left").fillna({"topic_terms": ""})
