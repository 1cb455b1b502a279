"""Tests that the models beat simple baselines on holdout data and have no target leakage."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from tallyhouse.learning import SCORING_START_DATE
from tallyhouse.learning.categories import infer_missing_category
from tallyhouse.learning.forecast import forecast_state_orders
from tallyhouse.learning.orders import (
    predict_delivery_days,
    predict_late_delivery,
    predict_low_review,
)
from tallyhouse.learning.recommend import (
    POPULARITY_WEIGHT,
    recommend,
    recommend_products,
)
from tallyhouse.learning.segments import customer_segments
from tallyhouse.learning.topics import review_complaint_topics, with_topics
from tallyhouse.model.cleaning import SIZE_COLUMNS
from tallyhouse.session import run_in_parallel
from tallyhouse.sqlspec import expand_query
from tests.support import (
    write_modified_tables,
    assert_same_rows,
    sample_data_folder,
    connect_duckdb,
    make_dataframe,
    write_tables,
)

ORDERS_SQL = """
    SELECT DISTINCT order_id, order_date, delivery_days, is_late, review_score <= 2 AS is_low
    FROM described_lines"""


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_data_folder("sf0.01")


def run_query(folder: str, sql: str) -> list[tuple]:
    return connect_duckdb(folder).execute(expand_query(sql)).fetchall()


def holdout_orders_sql(folder: str, cutoff: date = SCORING_START_DATE) -> str:
    """Return the holdout order IDs as a SQL list literal."""
    rows = run_query(
        folder, f"SELECT order_id FROM ({ORDERS_SQL}) WHERE order_date >= '{cutoff}'"
    )
    return str([order_id for (order_id,) in rows])


def run_model(spark, model, *folders: str) -> list[list]:
    return run_in_parallel(
        spark, lambda folder: model(spark, folder).collect(), folders
    )


def extract_predictions(rows: list) -> list[tuple]:
    return [(key, prediction) for key, _, prediction in rows]


def roc_auc(rows) -> float:
    labelled = pd.DataFrame(rows, columns=["id", "truth", "estimate"]).dropna()
    ranks = labelled.estimate.rank()[labelled.truth.astype(bool)]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(labelled) - len(ranks))


@pytest.mark.parametrize(
    ("model", "least"), [(predict_late_delivery, 0.75), (predict_low_review, 0.6)]
)
def test_risk_models_meet_minimum_auc_on_holdout_orders(spark, sample, model, least):
    assert roc_auc(model(spark, sample).collect()) >= least


@pytest.mark.parametrize(
    "model", [predict_late_delivery, predict_delivery_days, predict_low_review]
)
def test_predicts_from_single_training_order(spark, tmp_path, model):
    date_prefixes = {"past": "2019-01-0", "new": "2019-08-0"}
    orders = [
        {
            "order_id": order_id,
            "order_purchase_timestamp": f"{prefix}1",
            "order_delivered_customer_date": f"{prefix}5",
            "order_estimated_delivery_date": f"{prefix}9",
        }
        for order_id, prefix in date_prefixes.items()
    ]
    details = [
        {"order_id": order_id, "price": "1", "review_score": "5"}
        for order_id in date_prefixes
    ]
    folder = write_tables(
        tmp_path, raw_orders=orders, raw_order_items=details, raw_reviews=details
    )
    [(order_id, _, prediction)] = model(spark, folder).collect()
    assert order_id == "new"
    assert 0 <= prediction <= 8


def test_delivery_prediction_reflects_slow_deliveries_and_second_line_seller(
    spark, tmp_path
):
    def make_order(order_id: str, purchase_date: date, delivery_days: int) -> dict:
        delivery_date = purchase_date + timedelta(delivery_days)
        return {
            "order_id": order_id,
            "order_purchase_timestamp": str(purchase_date),
            "order_delivered_customer_date": str(delivery_date),
        }

    base_delivery_days = {"quick": 70, "slow": 100}
    baskets = [["quick"], ["slow"], ["quick", "quick"], ["quick", "slow"]]
    sellers_by_order = {f"past {n}": baskets[n % 4] for n in range(400)}
    orders = [
        make_order(
            order_id, date(2019, 1, 1), base_delivery_days[seller_ids[-1]] + n % 5
        )
        for n, (order_id, seller_ids) in enumerate(sellers_by_order.items())
    ]
    sellers_by_order |= {
        "all quick": ["quick", "quick"],
        "second slow": ["quick", "slow"],
    }
    orders += [
        make_order(order_id, date(2020, 1, 1), 0)
        for order_id in ("all quick", "second slow")
    ]
    items = [
        {
            "order_id": order_id,
            "order_item_id": str(line_no),
            "seller_id": seller,
            "price": "1",
        }
        for order_id, seller_ids in sellers_by_order.items()
        for line_no, seller in enumerate(seller_ids, 1)
    ]
    sellers = [{"seller_id": seller} for seller in base_delivery_days]
    folder = write_tables(
        tmp_path, raw_orders=orders, raw_order_items=items, raw_sellers=sellers
    )
    predictions = dict(
        extract_predictions(predict_delivery_days(spark, folder).collect())
    )
    assert predictions == pytest.approx({"all quick": 72, "second slow": 102}, rel=0.1)


def test_predicts_rare_category_despite_class_imbalance(spark, tmp_path):
    def make_product(product_id: int, category: str | None, size: float) -> dict:
        sizes = {f"product_{name}": str(size + product_id % 3) for name in SIZE_COLUMNS}
        return {
            "product_id": str(product_id),
            "product_category_name": category,
            **sizes,
        }

    products = [make_product(n, f"kind {n % 1500}", 10 + n % 30) for n in range(40_000)]
    products += [make_product(-n, "pianos", 90_000) for n in (1, 2, 3)] + [
        make_product(-4, None, 90_000)
    ]
    folder = write_tables(tmp_path, raw_products=products)
    predictions_df = infer_missing_category(
        spark, folder, listed_before=date(2020, 1, 1)
    )
    assert extract_predictions(predictions_df.collect()) == [("-4", "pianos")]


def test_forecast_captures_seasonality_older_than_one_year(spark, tmp_path):
    def forecast_total(name: str, order_dates: list[date]) -> float:
        defaults = {"customer_id": "c", "order_status": "delivered", "price": "1"}
        rows = [
            {"order_id": str(n), "order_purchase_timestamp": str(day), **defaults}
            for n, day in enumerate(order_dates)
        ]
        tables = {
            "raw_orders": rows,
            "raw_order_items": rows,
            "raw_customers": [defaults],
        }
        forecast_df = forecast_state_orders(
            spark, write_tables(tmp_path / name, **tables)
        )
        return sum(row.forecast_orders for row in forecast_df.collect())

    baseline_dates = [date(2016, 1, 5) + timedelta(n) for n in range(1365)]
    peak_dates = [day for day in baseline_dates if day.month == 10 and day.year < 2018]
    assert forecast_total("steady", baseline_dates) == pytest.approx(28)
    assert forecast_total("seasonal", baseline_dates + peak_dates * 40) > 30


def test_category_predictions_meet_minimum_accuracy_on_new_products(spark, sample):
    labelled = (
        infer_missing_category(spark, sample).dropna(subset="listed_category").collect()
    )
    assert (
        np.mean([row.listed_category == row.predicted_category for row in labelled])
        >= 0.4
    )


def test_predicts_category_for_every_new_product_without_target_leakage(
    spark, messy, tmp_path
):
    category_expr = "if(landed_at >= '2019-01-01', 'other', product_category_name)"
    relabel_sql = (
        f"SELECT * REPLACE ({category_expr} AS product_category_name) FROM given"
    )
    modified_folder = write_modified_tables(messy, tmp_path, raw_products=relabel_sql)
    before, after = run_model(spark, infer_missing_category, messy, modified_folder)
    assert_same_rows(extract_predictions(before), extract_predictions(after))
    assert all(row.predicted_category not in (None, "other") for row in after)


def test_segments_explain_most_of_the_variance(spark, sample):
    rows = customer_segments(spark, sample).collect()
    features = pd.DataFrame(
        (row.recency_days, np.log(row.orders), np.log1p(max(float(row.revenue), 0)))
        for row in rows
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    segments = np.array([row.segment for row in rows])
    residuals = scaled - scaled.groupby(segments).transform("mean")
    assert set(segments) == set(range(5))
    assert (residuals.to_numpy() ** 2).mean() <= 0.35


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    categories = {f"p{n:02}": f"kind{n % 3}" for n in range(90)}
    products = list(categories)
    purchases = {
        f"c{n}": set(rng.sample(products[: 10 + 2 * n], 1 + n % 25)) for n in range(40)
    }
    purchases |= {"has all": set(products), "lacks two": set(products[:-2])}
    rows = [
        (customer, product, categories[product])
        for customer, items in purchases.items()
        for product in items
    ]
    product_counts, category_counts = (
        Counter(row[index] for row in rows) for index in (1, 2)
    )

    def score(customer: str, product: str) -> float:
        affinity = sum(
            categories[other] == categories[product] for other in purchases[customer]
        )
        category_share = product_counts[product] / category_counts[categories[product]]
        return affinity * category_share + POPULARITY_WEIGHT * (
            product_counts[product] / len(rows)
        )

    expected = []
    for customer, items in purchases.items():
        ranked = sorted(
            (-score(customer, product), product) for product in set(products) - items
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(ranked[:5], start=1)
        ]
    edge_cases = [*rows[:9], (None, "p01", "kind1"), ("c1", None, None)]
    purchases_df = make_dataframe(
        spark, rows + edge_cases, "who string, what string, kind string"
    )
    assert_same_rows(recommend(purchases_df, 5).collect(), expected)


def test_similar_complaints_share_a_topic(spark, tmp_path):
    # Synthetic comments. In one, the complaint only appears after a very long preamble.
    themes = {
        "late": ["parcel", "late", "courier", "waiting", "weeks"],
        "broken": ["lid", "broken", "cracked", "glass", "pieces"],
        "refund": ["refund", "charged", "twice", "money", "bank"],
    }
    rng = random.Random(5)
    comments = {
        f"{theme} {n}": "The " + " and ".join(rng.sample(words, 3)).upper() + "!"
        for theme, words in themes.items()
        for n in range(20)
    }
    comments["broken 99"] = "and so " * 5000 + "cracked glass in pieces"
    reviews = [
        {"order_id": order_id, "review_score": "1", "review_comment_message": comment}
        for order_id, comment in comments.items()
    ]
    reviews += [
        {
            "order_id": "happy",
            "review_score": "5",
            "review_comment_message": "late but lovely",
        },
        {"order_id": "silent", "review_score": "1", "review_comment_message": " "},
    ]
    actual = review_complaint_topics(
        spark, write_tables(tmp_path, raw_reviews=reviews)
    ).collect()

    assert sorted(row.order_id for row in actual) == sorted(comments)
    assert len({(row.order_id.split()[0], row.topic) for row in actual}) == 3
    for row in actual:
        assert set(row.topic_terms.split(", ")) == set(themes[row.order_id.split()[0]])


def test_detects_rare_topics_in_large_vocabulary(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("bcdfghklmnprstvz", k=8)) for _ in range(6000)]
    themes = [vocabulary[start : start + 6] for start in range(0, len(vocabulary), 6)]
    comments = [
        (theme_id, " ".join(rng.sample(theme, 4)))
        for theme_id, theme in enumerate(themes)
        for _ in range(400 if theme_id < 3 else 12)
    ]
    actual = with_topics(
        make_dataframe(spark, comments, "theme int, text string"), "text"
    ).collect()
    assert len({(row.theme, row.topic) for row in actual}) <= 1.02 * len(themes)
    assert len({row.topic for row in actual}) >= len(themes)
    assert all(
        set(row.topic_terms.split(", ")) <= set(themes[row.theme]) for row in actual
    )


def test_detects_topic_when_each_term_appears_in_three_larger_topics(spark):
    # Synthetic comments.
    theme = ["parcel", "lid", "glass", "money", "bank", "courier"]
    other_comments = [f"{word} {word}{suffix}" for word in theme for suffix in "xyz"]
    comments = [(True, " ".join(theme))] * 10 + [
        (False, text) for text in other_comments
    ] * 12
    topics_df = with_topics(
        make_dataframe(spark, comments, "in_theme boolean, text string"), "text"
    )
    (topic,) = topics_df.where("in_theme").distinct().collect()
    assert topic.topic_comments == 10
    assert set(topic.topic_terms.split(", ")) == set(theme)


@pytest.mark.parametrize(
    "comments", [["late"], ["?!", "🙂"], 3 * ["late parcel"], ["late", "torn"]]
)
def test_assigns_topics_to_small_or_degenerate_corpus(spark, tmp_path, comments):
    reviews = [
        {"order_id": f"o{n}", "review_score": "2", "review_comment_title": comment}
        for n, comment in enumerate(comments)
    ]
    topics_df = review_complaint_topics(
        spark, write_tables(tmp_path, raw_reviews=reviews)
    )
    assert topics_df.where("topic IS NOT NULL").count() == len(comments)


@pytest.mark.parametrize(
    "model",
    [
        predict_late_delivery,
        predict_delivery_days,
        predict_low_review,
        infer_missing_category,
        customer_segments,
        forecast_state_orders,
        recommend_products,
        review_complaint_topics,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty, model):
    assert model(spark, empty).collect() == []
