"""Test models against holdout data or reference implementations, and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from curbside.models.complaint_topics import (
    review_complaint_topics,
    compute_topic_distribution,
)
from curbside.models.delivery_time import delivery_time_model
from curbside.models.detractors import review_detractor_model
from curbside.models.fair_ratings import truck_rating_debiased
from curbside.models.maintenance_risk import maintenance_risk_model
from curbside.models.recommendations import menu_recommendations
from curbside.models.revenue_forecast import truck_revenue_forecast
from curbside.models.segments import truck_segments
from curbside.schemas import INPUT_SCHEMAS
from curbside.statements import load_statement
from tests.support import (
    assert_same_rows,
    make_df,
    sample_dir,
    query_duckdb,
    to_sorted_tuples,
)

PURCHASES_SQL = """
    SELECT customer_id, menu_item_id, order_ts >= '2025-06-01' AS is_later
    FROM order_item JOIN menu_item USING (menu_item_id)
    JOIN order_header o USING (order_id) JOIN fleet_customer c USING (customer_id)
    WHERE order_ts IS NOT NULL AND o.is_deleted IS NOT TRUE AND c.is_deleted IS NOT TRUE
"""

# Queries for the rows each model must score, excluding the score column.
HOLDOUT_QUERIES = {
    delivery_time_model: """
        SELECT delivery_id, delivery_time_min AS actual_min
        FROM delivery JOIN order_header USING (order_id) WHERE order_ts >= '2025-06-01'
    """,
    review_detractor_model: """
        SELECT review_id, rating <= 6 AS is_detractor FROM review
        WHERE is_deleted IS NOT TRUE AND trim(review_text, ' ') <> '' AND review_ts >= '2025-06-01'
    """,
    maintenance_risk_model: f"""
        WITH ops AS ({load_statement("ops_daily")})
        SELECT truck_id, ops_date, EXISTS (
            FROM ops later WHERE later.truck_id = ops.truck_id AND later.maint_cost > 500
            AND later.ops_date - ops.ops_date BETWEEN 1 AND 7
        ) AS repair_soon
        FROM ops WHERE ops_date BETWEEN '2025-05-24' AND '2025-06-22'
    """,
    truck_revenue_forecast: f"""
        WITH sales AS (SELECT *, sales_date AS day FROM ({load_statement("revenue_daily")}))
        SELECT truck_id, day, coalesce(revenue, 0) AS actual_revenue
        FROM (
            SELECT DISTINCT truck_id, DATE '2025-06-09' + unnest(range(14))::INT AS day
            FROM sales WHERE sales_date < '2025-06-09'
        ) LEFT JOIN sales USING (truck_id, day)
    """,
    truck_segments: """
        FROM (
            SELECT truck_id,
                   median(amount::DOUBLE) FILTER (event_type = 'SPEED_KMH') AS median_speed,
                   median(amount::DOUBLE) FILTER (event_type = 'IDLE_MIN') AS median_idle,
                   median(amount::DOUBLE) FILTER (event_type = 'FUEL_GALLONS') AS median_fuel,
                   median(amount::DOUBLE) FILTER (event_type = 'FRIDGE_TEMP_C') AS median_fridge
            FROM (SELECT DISTINCT * FROM telemetry_reading) JOIN truck USING (truck_id)
            GROUP BY truck_id
        ) WHERE COLUMNS(*) IS NOT NULL
    """,
}

# For each model, a table and a query that alters only the rows that must not affect training.
PERTURBED_HOLDOUTS = {
    delivery_time_model: (
        "delivery",
        """SELECT delivery.* REPLACE (
               if(order_ts >= '2025-06-01', 999, delivery_time_min) AS delivery_time_min)
           FROM delivery LEFT JOIN order_header USING (order_id)""",
    ),
    review_detractor_model: (
        "review",
        """SELECT * REPLACE (
               if(review_ts >= '2025-06-01', 1, rating) AS rating,
               if(review_ts >= '2025-06-01', ' ' || upper(review_text), review_text) AS review_text)
           FROM review""",
    ),
    maintenance_risk_model: (
        "telemetry_reading",
        """SELECT * REPLACE (if(event_ts >= '2025-06-23', 99.00, amount) AS amount)
           FROM telemetry_reading""",
    ),
    truck_revenue_forecast: (
        "order_header",
        "SELECT * REPLACE (if(order_ts >= '2025-06-09', 5.00, total) AS total) FROM order_header",
    ),
    menu_recommendations: (
        "order_header",
        "FROM order_header WHERE order_ts < '2025-06-01'",
    ),
}


@pytest.mark.parametrize("model", HOLDOUT_QUERIES)
def test_every_expected_row_has_valid_score(spark, data_dir, model):
    predictions = model(spark, data_dir).toArrow()
    assert_same_rows(
        predictions.select(predictions.column_names[:-1]),
        query_duckdb(data_dir, HOLDOUT_QUERIES[model]),
    )
    scores = np.array(predictions.columns[-1].to_pylist(), float)
    assert len(scores) and np.isfinite(scores).all() and (scores >= 0).all()


@pytest.mark.parametrize("model", PERTURBED_HOLDOUTS)
def test_holdout_data_does_not_leak_into_predictions(spark, awkward_dir, inputs, model):
    perturbed_table, perturbation_query = PERTURBED_HOLDOUTS[model]
    for table_name in INPUT_SCHEMAS:
        query = (
            perturbation_query
            if table_name == perturbed_table
            else f"FROM {table_name}"
        )
        inputs.add(table_name, query_duckdb(awkward_dir, query))
    label_columns = ("actual_min", "is_detractor", "repair_soon", "actual_revenue")
    before = to_sorted_tuples(model(spark, awkward_dir).drop(*label_columns))
    after = to_sorted_tuples(model(spark, inputs.path).drop(*label_columns))
    assert [row[:-1] for row in after] == [row[:-1] for row in before]
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], abs=1e-6
    )


def read_quality_metrics(warehouse, model_name):
    return warehouse.read(f"{model_name}_quality").first()


def test_delivery_time_model_beats_training_mean_baseline(spark, warehouse):
    predictions_pdf = (
        delivery_time_model(spark, sample_dir("sf0.1"), warehouse.root)
        .dropna()
        .toPandas()
    )
    metrics = read_quality_metrics(warehouse, "delivery_time")
    rmse = np.sqrt(
        ((predictions_pdf.predicted_min - predictions_pdf.actual_min) ** 2).mean()
    )
    assert metrics.rmse == pytest.approx(rmse)
    assert (
        rmse
        <= 0.8 * predictions_pdf.actual_min.std(ddof=0)
        <= 0.8 * metrics.baseline_rmse
    )


@pytest.mark.parametrize(
    ("model", "name", "least_area"),
    [
        (review_detractor_model, "detractors", 0.8),
        (maintenance_risk_model, "maintenance_risk", 0.7),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(
    spark, warehouse, model, name, least_area
):
    rows = to_sorted_tuples(model(spark, sample_dir("sf0.1"), warehouse.root))
    assert all(0 <= row[-1] <= 1 for row in rows)
    positive_scores, negative_scores = (
        [row[-1] for row in rows if row[-2] is label] for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= least_area
    assert read_quality_metrics(warehouse, name).auc == pytest.approx(auc)


def test_forecast_beats_seasonal_naive_baseline(spark, warehouse):
    truck_revenue_forecast(spark, sample_dir("sf0.1"), warehouse.root)
    metrics = read_quality_metrics(warehouse, "revenue_forecast")
    assert metrics.rmse <= 0.8 * metrics.baseline_rmse
    assert metrics.forecast_total == pytest.approx(
        float(metrics.actual_total), rel=0.15
    )


def test_forecast_is_exact_for_constant_weekly_pattern(spark, inputs, warehouse):
    sundays = ["2025-05-25", "2025-06-01", "2025-06-08", "2025-06-15", "2025-06-22"]
    inputs.add("truck", [{"truck_id": "a"}])
    inputs.add(
        "order_header",
        [{"truck_id": "a", "order_ts": day, "total": 70} for day in sundays],
    )
    forecast_df = truck_revenue_forecast(spark, inputs.path, warehouse.root)
    days_with_revenue = to_sorted_tuples(
        forecast_df.where("forecast_revenue > 0"), "day"
    )
    assert days_with_revenue == [(date(2025, 6, 15),), (date(2025, 6, 22),)]
    metrics = read_quality_metrics(warehouse, "revenue_forecast")
    assert (metrics.rmse, metrics.baseline_rmse) == pytest.approx((0, 0), abs=1e-9)


def load_purchase_splits(data_dir):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, item, is_holdout in to_sorted_tuples(
        query_duckdb(data_dir, PURCHASES_SQL)
    ):
        (holdout_purchases if is_holdout else train_purchases)[customer].add(item)
    return train_purchases, holdout_purchases


def collect_recommendation_lists(recommendations_df):
    recs = defaultdict(list)
    for customer, rank, item in to_sorted_tuples(recommendations_df):
        recs[customer].append(item)
        assert rank == len(recs[customer])
    return recs


def test_recommends_up_to_five_unpurchased_items_per_customer(spark, data_dir):
    train_purchases, _ = load_purchase_splits(data_dir)
    menu_items = {
        item
        for (item,) in to_sorted_tuples(
            query_duckdb(data_dir, "SELECT menu_item_id FROM menu_item")
        )
    }
    recs = collect_recommendation_lists(menu_recommendations(spark, data_dir))
    assert recs.keys() <= train_purchases.keys()
    for customer, purchased in train_purchases.items():
        unpurchased = menu_items - purchased
        assert (
            len(unpurchased & set(recs[customer]))
            == len(recs[customer])
            == min(5, len(unpurchased))
        )


def test_recommendations_beat_popularity_baseline(spark, warehouse):
    train_purchases, holdout_purchases = load_purchase_splits(sample_dir("sf0.1"))
    buyer_counts = Counter(item for items in train_purchases.values() for item in items)
    ranked_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_recs = {
        customer: [item for item in ranked_items if item not in purchased][:5]
        for customer, purchased in train_purchases.items()
    }
    model_recs = collect_recommendation_lists(
        menu_recommendations(spark, sample_dir("sf0.1"), warehouse.root)
    )
    hits, baseline_hits = (
        sum(
            not holdout_purchases[customer].isdisjoint(items)
            for customer, items in recs.items()
        )
        for recs in (model_recs, baseline_recs)
    )
    assert hits >= 1.2 * baseline_hits
    assert tuple(read_quality_metrics(warehouse, "menu_recommendations")) == (
        hits,
        baseline_hits,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, warehouse, scale):
    trucks_pdf = truck_segments(spark, sample_dir(scale), warehouse.root).toPandas()
    features = trucks_pdf.filter(like="median")
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(trucks_pdf.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == trucks_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[trucks_pdf.index, trucks_pdf.segment].sum()
        <= 0.4 * (scaled_features.values**2).sum()
    )
    segment_sizes = to_sorted_tuples(
        warehouse.read("segment_centres"), "segment", "trucks_cnt"
    )
    assert dict(segment_sizes) == Counter(trucks_pdf.segment)


def assert_ratings_match_reference(spark, data_dir):
    valid_reviews_sql = """SELECT truck_id, customer_id, rating FROM review JOIN truck USING (truck_id)
              WHERE rating BETWEEN 1 AND 10 AND is_deleted IS NOT TRUE"""
    reviews_pdf = query_duckdb(data_dir, valid_reviews_sql).to_pandas()
    global_mean = reviews_pdf.rating.mean()
    customer_bias = 0
    for _ in range(10):
        truck_residuals = (reviews_pdf.rating - global_mean - customer_bias).groupby(
            reviews_pdf.truck_id
        )
        truck_effect = truck_residuals.sum() / (truck_residuals.size() + 5)
        customer_residuals = (
            reviews_pdf.rating - global_mean - reviews_pdf.truck_id.map(truck_effect)
        ).groupby(reviews_pdf.customer_id)
        customer_bias = reviews_pdf.customer_id.map(
            customer_residuals.sum() / (customer_residuals.size() + 5)
        ).fillna(0)
    expected = reviews_pdf.groupby("truck_id").rating.agg(
        reviews_cnt="size", raw_rating="mean"
    )
    expected = expected.assign(adjusted_rating=global_mean + truck_effect).reset_index()
    assert_same_rows(truck_rating_debiased(spark, data_dir), pa.table(expected))


def test_debiased_ratings_match_reference(spark, data_dir):
    assert_ratings_match_reference(spark, data_dir)


def test_debiased_ratings_match_reference_with_salted_keys(
    spark, awkward_dir, beyond_broadcast
):
    assert_ratings_match_reference(spark, awkward_dir)


def test_topics_separate_distinct_complaints_and_exclude_contact_details(spark):
    # The complaints and their contact details are synthetic.
    complaints = {
        "kitchen": "Cold soggy fries. Write to someone@mail.example",
        "counter": "Rude crew, endless queue! 555-0100",
    }
    rows = [
        {
            "review_id": f"{truck_id}{i}",
            "truck_id": truck_id,
            "rating": 2,
            "review_text": text,
        }
        for truck_id, text in complaints.items()
        for i in range(40)
    ]
    rare_term_review = {
        "review_id": "rare",
        "truck_id": "kitchen",
        "rating": 1,
        "review_text": "Zorblat",
    }
    topics_pdf = compute_topic_distribution(
        make_df(spark, "review", [*rows, rare_term_review]), topics=3
    ).toPandas()
    dominant_topics = topics_pdf.loc[
        topics_pdf.groupby("truck_id").topic_share.idxmax()
    ].set_index("truck_id")
    assert dominant_topics.topic_no.nunique() == 2
    assert "queue" in dominant_topics.topic_terms["counter"]
    assert not topics_pdf.topic_terms.str.contains("someone|example|555|zorblat").any()


def test_counts_all_complaints_regardless_of_vocabulary_size(spark):
    synthetic_words = [
        "".join(letters) for letters in product("bcdfghjklmnpq", repeat=4)
    ][:24_000]
    rows = [
        dict(
            review_id=str(i),
            truck_id="rare",
            rating=1,
            review_text=" ".join(synthetic_words[i::600]),
        )
        for i in range(600)
    ]
    rows.append(
        dict(review_id="plain", truck_id="terse", rating=1, review_text="No. No!")
    )
    topics_df = compute_topic_distribution(make_df(spark, "review", rows), topics=2)
    assert to_sorted_tuples(topics_df.groupBy("truck_id").sum("sentences_cnt")) == [
        ("rare", 600),
        ("terse", 2),
    ]


def test_topic_shares_sum_to_one_per_truck(spark, data_dir):
    topics_pdf = review_complaint_topics(spark, data_dir).toPandas()
    assert len(topics_pdf) and np.allclose(
        topics_pdf.groupby("truck_id").topic_share.sum(), 1
    )
