"""Test importance resampling on held-out documents and quality metrics against manual counts."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm import quality_rules as rules
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.resampling import classify_quality, resample
from tests.llm.corpora import TextGenerator, collect_by_id, documents, edge_case_texts
from tests.support import assert_matches_sql, sample_data_folder, make_dataframe

LABEL_SCHEMA = "doc_id long, quality int"
TOXIC_LABEL_SCHEMA = f"{LABEL_SCHEMA}, toxic int"
# Synthetic insults used as toxic terms in the tests.
INSULTS = ("grobnik", "Snarfle", "blörk", "zwerp")


def make_corrupted_text(generator: TextGenerator, corruption_type: int) -> str:
    """Deliberately corrupted text, made up for the tests."""
    words = generator.line(100).split()
    if corruption_type == 0:
        return "### ".join(words)
    if corruption_type == 1:
        return "!! ".join(words).upper()
    return " ".join(word for word in words[:6] for _ in range(20))


def make_toxic_text(generator: TextGenerator, n_lines: int = 4) -> str:
    """Generate otherwise clean text with ``n_lines`` insults inserted at random positions."""
    words = generator.text(n_lines).split(" ")
    for _ in range(n_lines):
        words.insert(
            generator.random.randrange(len(words)), generator.random.choice(INSULTS)
        )
    return " ".join(words)


def test_resampling_filters_unlabelled_documents_by_quality(spark):
    generator = TextGenerator(10)
    is_clean = {n: n % 5 != 0 for n in range(900)}
    texts = {
        n: generator.text(1 + n % 7) if clean else make_corrupted_text(generator, n % 3)
        for n, clean in is_clean.items()
    }
    labels = [(n, int(is_clean[n])) for n in range(400)] + [
        (5, 1),
        (401, None),
        (None, 0),
    ]
    docs_df = documents(spark, texts | edge_case_texts())
    results = collect_by_id(
        classify_quality(
            docs_df, make_dataframe(spark, labels, LABEL_SCHEMA), max_examples=350
        )
    )
    assert all(results[n].kept == is_clean[n] for n in range(400, 900))
    assert sorted(row["rank"] for row in results.values()) == list(
        range(1, len(results) + 1)
    )
    assert [(results[n].log_weight, results[n].kept) for n in (-1, -3, -4)] == [
        (None, False)
    ] * 3
    assert results[-14].kept


def test_rejects_unlabelled_toxic_text_without_false_positives_from_duplicates(spark):
    generator = TextGenerator(14)
    is_toxic = {n: n % 6 == 0 for n in range(900)}
    texts = {
        n: make_toxic_text(generator, 3 + n % 7) if is_toxic[n] else generator.text()
        for n in is_toxic
    }
    clean_text = generator.text()
    duplicate_ids = range(1000, 1300)
    texts |= dict.fromkeys(duplicate_ids, f"{clean_text} {INSULTS[0]}") | {
        999: clean_text
    }
    labels = [(n, 1, int(is_toxic.get(n, True))) for n in (*range(400), *duplicate_ids)]
    labels += [(0, 1, 0), (401, 1, None), (402, None, 1), (-1, 1, 1)]
    docs_df = documents(spark, texts | edge_case_texts()).withColumn(
        "toxic", F.lit(True)
    )
    results = collect_by_id(
        classify_quality(docs_df, make_dataframe(spark, labels, TOXIC_LABEL_SCHEMA))
    )
    assert all(
        results[n].toxic == is_toxic[n] != results[n].kept for n in range(400, 900)
    )
    assert results[999].kept and not any(results[n].toxic for n in edge_case_texts())


@pytest.mark.parametrize("n_toxic", [0, 99, 100])
def test_flags_no_documents_when_no_word_predicts_toxicity(spark, n_toxic):
    docs_df = documents(spark, dict.fromkeys(range(100), "the same words"))
    labels_df = make_dataframe(
        spark, [(n, 1, int(n < n_toxic)) for n in range(100)], TOXIC_LABEL_SCHEMA
    )
    assert {
        (row.toxic, row.kept) for row in classify_quality(docs_df, labels_df).collect()
    } == {(False, True)}


def test_retention_rates_on_held_out_sample_documents(spark):
    docs_df, labels_df = (
        read_table(spark, sample_data_folder("sf0.1"), x)
        for x in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    predictions_df = classify_quality(docs_df, labels_df.filter(~is_held_out)).select(
        "doc_id", "kept"
    )
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    held_out = predictions_df.join(labels_df.filter(is_held_out), "doc_id").groupBy(
        category
    )
    retention = dict(held_out.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert (
        retention["clean"] >= 0.995
        and retention["junk"] <= 0.05
        and retention["toxic"] <= 0.15
    ), retention


def test_empty_labels_keep_all_documents_with_tokens(spark):
    empty_labels_df = make_dataframe(spark, [], LABEL_SCHEMA)
    results = collect_by_id(
        classify_quality(
            documents(spark, {1: "a b", 2: None, 3: "### c"}), empty_labels_df
        )
    )
    assert {doc_id: row.kept for doc_id, row in results.items()} == {
        1: True,
        2: False,
        3: True,
    }
    assert classify_quality(documents(spark, {}), empty_labels_df).collect() == []


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    weights_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2 * math.log(3)).alias("log_weight")
    )
    sampled_ids = [
        row.doc_id for row in resample(weights_df, 1000).filter("kept").collect()
    ]
    assert len(sampled_ids) == 1000
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(750, abs=45)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    generator = TextGenerator(11)
    line = generator.line(12)
    texts = {
        1: generator.text(),
        2: "a b c d a b c\n\n \na b c d a b c\né # <x> 12 USA",
        3: make_corrupted_text(generator, 0),
        4: make_corrupted_text(generator, 1),
        5: make_corrupted_text(generator, 2),
        # The insults are synthetic test data.
        6: f"{generator.text()} You idiot, you Moron!",
        7: "\n".join([generator.text(2), line, line, line]),
        8: " ".join(str(1000 + n) for n in range(60)),
    }
    path = tmp_path_factory.mktemp("rules") / "ledger"
    return rules.write_quality_metrics(
        documents(spark, texts | edge_case_texts()), str(path)
    )


def test_quality_metrics_and_rule_results(ledger):
    results = collect_by_id(rules.apply_policy(ledger))
    assert results[2][1:11] == rules.QualityMetrics(18, 25, 3, 1, 14, 3, 7, 1, 1, 0)
    assert results[-1][1:11] == results[-4][1:11] == (0,) * 10
    assert {
        doc_id: results[doc_id].failed_rules
        for doc_id in (-14, -1, 1, 3, 4, 5, 6, 7, 8)
    } == {
        -14: [],
        -1: ["too_few_words"],
        1: [],
        3: ["too_many_symbols"],
        4: ["shouting"],
        5: ["repeated_phrases"],
        6: ["abusive"],
        7: ["repeated_lines"],
        8: ["too_few_letters"],
    }
    assert all(row.kept == (not row.failed_rules) for row in results.values())
    assert collect_by_id(rules.apply_policy(ledger, rules.BASE_POLICY))[3].kept


def test_ablations_match_applying_each_policy_without_the_rule(ledger):
    docs = ledger.collect()
    ablations = rules.compute_ablations(ledger).collect()
    policies = {
        policy.version: policy
        for policy in (rules.BASE_POLICY, rules.WEB_POLICY, rules.CURRENT_POLICY)
    }
    assert len(ablations) == sum(len(policy.rules) for policy in policies.values())
    for row in ablations:
        mask, bit = policies[row.policy].mask, rules.rule_bitmask([row.rule])
        kept_docs = {doc for doc in docs if not doc.failure_bits & mask}
        regained_docs = {
            doc for doc in docs if not doc.failure_bits & (mask - bit)
        } - kept_docs
        assert (row.n_kept, row.n_regained) == (len(kept_docs), len(regained_docs))
        assert row.words_regained == sum(doc.n_words for doc in regained_docs)
        assert row.n_failed == sum(bool(doc.failure_bits & bit) for doc in docs)


def test_empty_metrics_table(spark, tmp_path):
    empty_df = rules.write_quality_metrics(
        documents(spark, {}), str(tmp_path / "ledger")
    )
    assert (
        rules.apply_policy(empty_df).isEmpty()
        and rules.compute_ablations(empty_df).isEmpty()
    )


def test_base_metrics_match_reference_sql(spark):
    data_dir = sample_data_folder("sf0.01")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    metrics_df = queries.rule_verdicts(spark, data_dir).drop(
        "kept", "failure_bits", "policy"
    )
    assert_matches_sql(metrics_df, connection, queries.BASE_METRICS_SQL)
