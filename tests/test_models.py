"""Test that models beat simple baselines on held-out data and do not leak future data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import concat_ws, count, spark_partition_id, split, transform

from tallyhouse.catalog import discover_queries
from tallyhouse.definitions import inline_dependencies
from tallyhouse.models import recommendations
from tallyhouse.models.clusters import customer_rfm_clusters
from tallyhouse.models.complaints import review_complaint_topics
from tallyhouse.models.delivery import late_delivery_model
from tallyhouse.models.forecast import category_revenue_forecast, forecast_revenue
from tallyhouse.models.freight import Tariff, freight_cost_model, build_shipments
from tallyhouse.models.recommendations import (
    product_recommendations,
    recommend_products,
)
from tallyhouse.models.repeat_purchase import repeat_purchase_model
from tallyhouse.models.reviews import review_text_model
from tallyhouse.plans.marketplace import Marketplace
from tallyhouse.session import run_concurrently
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.shops import (
    FIRST_LOAD,
    customer,
    line,
    order,
    read_bronze,
    review,
    write_bronze,
)

MODELS = {
    name: query
    for name, query in discover_queries().items()
    if ".models." in query.__module__
}


def run_reference_sql(sql, bronze_dir):
    return run_sql(inline_dependencies(sql), bronze_dir)[1]


def area_under_roc(labels, probabilities):
    ranks = pd.Series(probabilities).rank()[np.array(labels)]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(labels) - len(ranks))


@pytest.mark.parametrize(
    ("model", "least_area", "truth"),
    [
        (
            late_delivery_model,
            0.68,
            """SELECT order_id, is_late FROM orders_upsert
            WHERE purchase_ts >= '2024-07-01' AND delivery_delay_days IS NOT NULL""",
        ),
        (
            repeat_purchase_model,
            0.8,
            """SELECT customer_id, count(*) FILTER (purchase_ts < '2024-10-01') AS past_orders,
                bool_or(purchase_ts >= '2024-10-01' AND purchase_ts < '2024-12-30')
            FROM orders_upsert WHERE customer_id IS NOT NULL GROUP BY ALL HAVING past_orders > 0""",
        ),
        (
            review_text_model,
            0.8,
            """SELECT review_id, review_score <= 2 FROM (
                SELECT DISTINCT ON (review_id) * FROM clean_reviews
                WHERE has_comment AND review_score BETWEEN 1 AND 5
                ORDER BY load_ts DESC, review_score)
            WHERE load_ts >= '2024-07-01'""",
        ),
    ],
    ids=["late delivery", "repeat purchase", "review text"],
)
def test_classifiers_meet_min_auc_and_are_calibrated(
    spark, samples, model, least_area, truth
):
    scored = collect_rows(model(spark, samples["large"]))
    assert [row[:-1] for row in scored] == sorted(
        run_reference_sql(truth, samples["large"])
    )
    *_, labels, probabilities = zip(*scored)
    assert area_under_roc(labels, probabilities) >= least_area
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_freight_model_beats_mean_baseline(spark, samples):
    sql = """SELECT order_id, product_id, seller_id, avg(freight_value)
        FROM fact_order_items JOIN orders_upsert USING (order_id)
        WHERE purchase_ts {} '2024-07-01' AND product_id IS NOT NULL AND seller_id IS NOT NULL
        GROUP BY ALL"""
    train_rows, test_rows = (
        run_reference_sql(sql.format(op), samples["large"]) for op in ("<", ">=")
    )
    predictions = freight_cost_model(spark, samples["large"]).collect()
    assert_same_rows([row[:-1] for row in predictions], test_rows)
    train_mean = np.mean([row[-1] for row in train_rows if row[-1] is not None])
    actual, predicted = np.array(
        [row[-2:] for row in predictions if row.actual_freight is not None]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - train_mean).mean()


def test_tariff_fit_recovers_known_coefficients(spark):
    schema = "lane string, billable_kg double, actual_freight double"
    fees = {"near": 5, "far": 20}
    train_rows = [
        (lane, kg, fees[lane] + 2 * kg) for lane in fees for kg in (1.0, 3.0)
    ] * 500
    tariff = Tariff.fit(
        spark.createDataFrame([*train_rows, ("near", 9.0, None)], schema)
    )
    test_rows = [("far", 10.0, None), ("near", None, None), ("unseen", 1.0, None)]
    quotes = collect_rows(tariff.quote(spark.createDataFrame(test_rows, schema)))
    assert [row[-1] for row in quotes] == pytest.approx([40, 9, 14.5], abs=0.01)


def test_freight_quotes_are_uncapped_and_fit_is_robust_to_weight_outliers(
    spark, tmp_path
):
    weights_kg = {"a": 1, "b": 3, "c": 1000, "d": 1001, "e": 1e300}
    bronze_dir = write_bronze(
        tmp_path,
        raw_orders=[order("o1")],
        raw_order_items=[
            line("o1", product_id=product_id, freight=freight)
            for product_id, freight in zip(weights_kg, ["7", "11", None, None, "9"])
        ],
        raw_products=[
            {
                "product_id": product_id,
                "product_weight_g": str(kg * 1000),
                "_load_ts": FIRST_LOAD,
            }
            for product_id, kg in weights_kg.items()
        ],
    )
    shipments_df = build_shipments(Marketplace(spark, bronze_dir))
    quotes = collect_rows(
        Tariff.fit(shipments_df).quote(shipments_df), "predicted_freight"
    )
    assert [quote for (quote,) in quotes] == pytest.approx([7, 11, 2005, 2007, 2e300])


def test_forecast_uses_full_history(spark):
    def forecast_first_day(oldest_revenue):
        start = date(2024, 9, 1)
        rows = [("a", start - timedelta(weeks=week), 100.0) for week in range(1, 100)]
        rows.append(("a", start - timedelta(weeks=100), oldest_revenue))
        daily_df = spark.createDataFrame(
            rows, "category string, day date, revenue double"
        )
        return forecast_revenue(daily_df, start, 1).first().forecast_revenue

    assert forecast_first_day(100.0) == pytest.approx(100)
    assert forecast_first_day(0.0) > 100.1


def test_forecast_beats_seasonal_naive_baseline(spark, samples):
    sql = """SELECT category_name_en, purchase_ts::DATE, sum(price)
        FROM fact_order_items JOIN orders_upsert USING (order_id)
        LEFT JOIN dim_products USING (product_id) WHERE order_status = 'delivered' GROUP BY ALL"""
    revenue = Counter(
        {row[:2]: row[2] for row in run_reference_sql(sql, samples["large"])}
    )
    rows = category_revenue_forecast(spark, samples["large"]).collect()
    last_week = {
        day.weekday(): day for day in pd.date_range("2024-08-25", "2024-08-31").date
    }
    naive = np.array(
        [revenue[category, last_week[day.weekday()]] for category, day, *_ in rows]
    )
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert actual == pytest.approx([revenue[row[:2]] for row in rows])
    assert len(rows) == 28 * len(
        {name for name, day in revenue if day and day < date(2024, 9, 1)}
    )
    assert ((actual - forecast) ** 2).sum() <= ((actual - naive) ** 2).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.35)


def test_clusters_are_compact_and_converged(spark, samples):
    sql = """SELECT customer_id, recency_days, ln(frequency), ln(monetary)
        FROM rpt_customer_segments WHERE recency_days IS NOT NULL AND monetary > 0 ORDER BY 1"""
    rfm_rows = run_reference_sql(sql, samples["medium"])
    ids, _, clusters = map(
        np.array, zip(*collect_rows(customer_rfm_clusters(spark, samples["medium"])))
    )
    assert list(ids) == [row[0] for row in rfm_rows]
    points = np.array([row[1:] for row in rfm_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[clusters == i].mean(axis=0) for i in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert (nearest == clusters).mean() >= 0.95
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_five_distinct_rfm_profiles_form_five_clusters(spark, tmp_path):
    prices = {
        f"c{i}": price for i, price in enumerate([10] * 300 + [11, 12, 500, 9000])
    }
    bronze_dir = write_bronze(
        tmp_path,
        raw_customers=[customer(customer_id, "santos") for customer_id in prices],
        raw_orders=[order(customer_id, customer_id) for customer_id in prices],
        raw_order_items=[
            line(order_id, str(price)) for order_id, price in prices.items()
        ],
    )
    cluster_sizes_df = (
        customer_rfm_clusters(spark, bronze_dir).groupBy("cluster_id").count()
    )
    assert collect_rows(cluster_sizes_df) == [(0, 300), (1, 1), (2, 1), (3, 1), (4, 1)]


def test_recommendation_hit_rate_beats_bestseller_baseline(spark, samples):
    sql = """SELECT DISTINCT purchase_ts < '2024-07-01', customer_id, product_id
        FROM fact_order_items JOIN orders_upsert USING (order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchase_ts IS NOT NULL"""
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for before_cutoff, buyer, product in run_reference_sql(sql, samples["large"]):
        (purchased if before_cutoff else holdout)[buyer].add(product)
    for buyer, _, product in product_recommendations(spark, samples["large"]).collect():
        recommended[buyer].add(product)
    assert recommended.keys() == purchased.keys()
    assert all(len(recommended[buyer] - purchased[buyer]) == 10 for buyer in purchased)

    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    returning_buyers = purchased.keys() & holdout.keys()
    hits = sum(bool(holdout[buyer] & recommended[buyer]) for buyer in returning_buyers)
    bestseller_hits = sum(
        bool(
            holdout[buyer].intersection(
                [p for p in bestsellers if p not in purchased[buyer]][:10]
            )
        )
        for buyer in returning_buyers
    )
    assert hits > bestseller_hits


def test_recommendations_avoid_partition_skew_on_hot_category(
    spark, configure, monkeypatch
):
    def build_offers_with_partition_id(top):
        def append_partition_id(offer):
            tagged_id = concat_ws("@", offer.product_id, spark_partition_id())
            return offer.withField("product_id", tagged_id)

        return transform(original_offers(top), append_partition_id).alias("offers")

    original_offers = recommendations._offers
    monkeypatch.setattr(recommendations, "_offers", build_offers_with_partition_id)
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 16}
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    purchases_df = spark.range(40_000).selectExpr(
        "string(id) AS customer_id",
        "string(id % 12) AS product_id",
        "'toys' AS category",
    )
    result_df = recommend_products(purchases_df, top=1)
    partition_sizes = [
        row[1]
        for row in collect_rows(result_df.groupBy(split("product_id", "@")[1]).count())
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    categories = {f"p{i:02d}": rng.choice(["a", "b", "", None]) for i in range(40)}
    sizes = [1] * 30 + [3] * 20 + [20, 38, 40]
    purchased = {
        f"c{i}": rng.sample(sorted(categories), size) for i, size in enumerate(sizes)
    }
    rows = [
        (buyer, item, categories[item])
        for buyer in purchased
        for item in purchased[buyer]
    ]
    buyer_counts, category_sales = (
        Counter(row[column] for row in rows) for column in (1, 2)
    )

    def get_top_products(buyer):
        category_counts = Counter(categories[item] for item in purchased[buyer])
        affinity = {
            name: category_counts[name] / category_sales[name] + 12 / len(rows)
            for name in category_sales
        }
        candidates = categories.keys() - purchased[buyer]
        return sorted(
            candidates, key=lambda p: (-affinity[categories[p]] * buyer_counts[p], p)
        )[:4]

    schema = "customer_id string, product_id string, category string"
    result_df = recommend_products(
        spark.createDataFrame(rows + rows[::3], schema), top=4
    )
    expected = [
        (buyer, *entry)
        for buyer in purchased
        for entry in enumerate(get_top_products(buyer), start=1)
    ]
    assert collect_rows(result_df) == sorted(expected)


def test_complaint_topics_are_attributed_to_sellers(spark, tmp_path):
    # Synthetic review messages.
    feedback = [("slow", 1, "A entrega demorou semanas")] * 20
    feedback += [("careless", 2, "veio com mau cheiro \U0001f621")] * 10
    feedback += [("careless", 1, "a entrega demorou; que mau cheiro")] * 9
    feedback += [(None, 1, "demorou demais")] + [
        ("fine", 5, "a entrega veio perfeita")
    ] * 30
    order_items = [
        line(f"o{i}", seller_id=seller) for i, (seller, *_) in enumerate(feedback)
    ]
    reviews = [
        review(f"r{i}", f"o{i}", *fields) for i, (_, *fields) in enumerate(feedback)
    ]
    bronze_dir = write_bronze(
        tmp_path, raw_order_items=order_items * 2, raw_reviews=reviews * 2
    )
    assert review_complaint_topics(spark, bronze_dir).collect() == [
        ("demorou semanas", "slow", 20, 30, 1.0, pytest.approx(4 / 3)),
        ("demorou semanas", "careless", 9, 30, 9 / 19, pytest.approx(12 / 19)),
        ("demorou semanas", None, 1, 30, 1.0, pytest.approx(4 / 3)),
        ("mau cheiro", "careless", 19, 19, 1.0, pytest.approx(40 / 19)),
    ]


def test_text_model_scores_full_messages_and_can_be_reloaded(spark, tmp_path):
    # Synthetic review messages.
    train_reviews = [review(f"bad{i}", "o1", 1, "péssimo") for i in range(20)]
    train_reviews += [review(f"good{i}", "o1", 5, "ótimo") for i in range(20)]
    messages = ["péssimo", "  PÉSSIMO ", "bla " * 5000 + "péssimo", "ótimo", "?"]
    test_reviews = [
        review(f"r{i}", "o1", 3, message, day=200) for i, message in enumerate(messages)
    ]
    bronze_dir = write_bronze(
        tmp_path / "bronze", raw_reviews=train_reviews + test_reviews
    )
    spark.range(1).observe(Observation(), count("*")).collect()

    scored_df = review_text_model(spark, bronze_dir, model_dir=str(tmp_path / "model"))
    lowercase, uppercase, long_text, positive, no_tokens = (
        row[-1] for row in collect_rows(scored_df)
    )
    assert lowercase == uppercase == long_text > no_tokens > positive
    assert PipelineModel.load(str(tmp_path / "model")).stages


@pytest.mark.parametrize(
    ("model", "cutoff", "table", "changes"),
    [
        (
            late_delivery_model,
            date(2024, 7, 1),
            "raw_orders",
            {
                "order_delivered_customer_date": "2026-01-01 00:00:00",
                "order_status": "lost",
            },
        ),
        (repeat_purchase_model, date(2024, 10, 1), "raw_orders", {"order_id": None}),
        (
            freight_cost_model,
            date(2024, 7, 1),
            "raw_order_items",
            {"freight_value": "999"},
        ),
        (
            category_revenue_forecast,
            date(2024, 9, 1),
            "raw_order_items",
            {"price": "999"},
        ),
    ],
    ids=["late delivery", "repeat purchase", "freight", "forecast"],
)
def test_models_do_not_leak_future_data(
    spark, samples, tmp_path, model, cutoff, table, changes
):
    def get_predictions(bronze_dir):
        scored_df = model(spark, bronze_dir)
        key_cols = [
            name for name, dtype in scored_df.dtypes if dtype in ("string", "date")
        ]
        return {
            row[:-1]: row[-1]
            for row in collect_rows(scored_df, *key_cols, scored_df.columns[-1])
        }

    sql = f"SELECT order_id FROM orders_upsert WHERE purchase_ts >= '{cutoff}'"
    future_keys = set(run_reference_sql(sql, samples["small"]))
    tables = read_bronze(samples["small"])
    for row in tables[table]:
        row.update(changes if (row["order_id"],) in future_keys else {})
    bronze_dirs = [samples["small"], write_bronze(tmp_path, **tables)]
    original, altered = run_concurrently(spark, get_predictions, bronze_dirs)
    assert original and {key: altered[key] for key in original} == pytest.approx(
        original, rel=1e-6
    )


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_edge_case_sparse_and_empty_tables(
    spark, tmp_path, awkward_dir, empty_dir, name
):
    purchase_dates = [date(2024, 6, 1), date(2024, 9, 2)]
    estimate = {"order_estimated_delivery_date": "2024-06-05 00:00:00"}
    delivery_times = [f"{day + timedelta(days=3)} 12:00:00" for day in purchase_dates]
    sparse_dir = write_bronze(
        tmp_path,
        raw_customers=[customer("c1", "santos")],
        raw_orders=[
            order(
                str(day),
                bought=day,
                order_delivered_customer_date=delivered_at,
                **estimate,
            )
            for day, delivered_at in zip(purchase_dates, delivery_times)
        ],
        raw_order_items=[line(str(day)) for day in purchase_dates],
        raw_reviews=[review("r1", None, 1, "ruim", day=200)],
    )
    edge_case_result, sparse_result, empty_result = run_concurrently(
        spark,
        lambda bronze_dir: MODELS[name](spark, bronze_dir).collect(),
        [awkward_dir, sparse_dir, empty_dir],
    )
    assert empty_result == []
    for *_, prediction in edge_case_result + sparse_result:
        assert isinstance(prediction, str) or 0 <= prediction < math.inf
