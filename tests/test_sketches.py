"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from curbside.plans.insights import sketches
from curbside.settings import METRICS
from tests.support import query_duckdb, to_sorted_tuples


def test_customer_counts_are_within_eight_percent(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT days, truck_id, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([7, 30, 90]) AS days FROM order_header JOIN truck USING (truck_id))
        WHERE customer_id IS NOT NULL AND order_ts >= DATE '2025-06-30' - days
        GROUP BY days, ROLLUP (truck_id)
        """,
    )
    estimated = to_sorted_tuples(sketches.approx_unique_customers(spark, data_dir))
    for (*key, estimate), (*exact_key, exact_count) in zip(
        estimated, to_sorted_tuples(exact), strict=True
    ):
        assert key == exact_key
        assert abs(estimate - exact_count) <= max(0.08 * exact_count, 2)


def test_daily_sketch_stays_small_at_high_cardinality(spark):
    orders = spark.range(300_000).selectExpr(
        "'a' AS truck_id",
        "string(id % 200000) AS customer_id",
        "timestampadd(DAY, id DIV 150000, TIMESTAMP_NTZ '2025-06-29') AS order_ts",
    )
    daily_sketches = sketches.customer_sketches(orders)
    assert daily_sketches.agg(F.max(length("customers"))).first()[0] < 20_000
    estimates = sketches.estimate_customers_per_window(
        daily_sketches, date(2025, 6, 30), [7]
    )
    assert [row.customers_est for row in estimates.collect()] == pytest.approx(
        [200_000] * 2, 0.03
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""
        SELECT event_type, date_trunc('week', event_ts)::DATE, list(amount ORDER BY amount)
        FROM telemetry_reading
        WHERE event_ts IS NOT NULL AND amount IS NOT NULL AND event_type IN {METRICS}
        GROUP BY ALL
        """,
    )
    estimated = to_sorted_tuples(sketches.approx_reading_quantiles(spark, data_dir))
    for row, (*key, amounts) in zip(estimated, to_sorted_tuples(exact), strict=True):
        count = len(amounts)
        assert row[:3] == (*key, count)
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            assert value in amounts
            assert bisect_left(amounts, value) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, value) >= (quantile - 0.005) * count - 1


def test_finds_all_heavy_hitters_and_excludes_low_volume_senders(spark, data_dir):
    counts_sql = """
        SELECT topic, truck_id, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT, count(*)
        FROM telemetry_reading WHERE truck_id IS NOT NULL GROUP BY topic, truck_id
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(sketches.approx_heavy_senders(spark, data_dir))
    }
    for topic, truck_id, topic_row_count, row_count in to_sorted_tuples(
        query_duckdb(data_dir, counts_sql)
    ):
        if (topic, truck_id) in heavy_hitters:
            assert row_count >= 0.005 * topic_row_count
            expected_count = pytest.approx(row_count, abs=0.005 * topic_row_count)
            assert heavy_hitters.pop((topic, truck_id)) == (
                topic_row_count,
                expected_count,
            )
        else:
            assert row_count < 0.01 * topic_row_count
    assert not heavy_hitters


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = "if(id % 100 = 0, 'heavy', if(id % 250 = 1, 'light', string(id)))"
    readings = spark.range(400_000).selectExpr(
        "'feed' AS topic", f"{sender_expr} AS truck_id"
    )
    heavy_hitters = to_sorted_tuples(
        sketches.find_heavy_hitters(readings), "truck_id", "rows_est"
    )
    assert heavy_hitters == [("heavy", pytest.approx(4000, abs=2000))]
