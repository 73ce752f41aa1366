"""Example-based tests for the gold-layer daily tables, scorecard and views."""

from datetime import date

import pytest
from curbside.operators.daily import OPS_METRICS
from curbside.operators.scorecard import build_scorecard
from curbside.plans.gold.scorecard import scorecard_roll_forward
from curbside.plans.gold.serving import governance_tag_catalog
from tests.support import make_df, to_sorted_tuples

TODAY = date(2026, 1, 6)
NOON = "2026-01-06T12:00:00"


@pytest.fixture
def scorecard(spark):
    def build(orders=(), readings=(), reviews=()):
        return build_scorecard(
            make_df(spark, "order_header", orders),
            make_df(spark, "telemetry_reading", readings),
            make_df(spark, "review", reviews),
            make_df(
                spark,
                "truck",
                [{"truck_id": truck_id, "truck_name": "Twin"} for truck_id in "abcd"],
            ),
            TODAY,
        )

    return build


def order(truck_id, total, order_ts=NOON):
    return {"truck_id": truck_id, "total": total, "order_ts": order_ts}


def make_reading(truck_id, event_type, amount):
    return {
        "truck_id": truck_id,
        "event_type": event_type,
        "amount": amount,
        "event_ts": NOON,
    }


def test_missing_values_default_to_zero_or_null_per_metric(scorecard):
    scorecard_df = scorecard(
        orders=[order("a", 5), order("unknown", 5)],
        readings=[
            make_reading("b", "SPEED_KMH", 60),
            make_reading("c", "IDLE_MIN", None),
        ],
    )
    assert to_sorted_tuples(
        scorecard_df,
        "truck_id",
        "revenue",
        "avg_order_value",
        *OPS_METRICS,
        "reviews_cnt"
    ) == [
        ("a", 5, 5.0, None, None, None, None, None, None),
        ("b", 0, None, 60.0, 0, 0, None, 0, None),
        ("c", 0, None, None, None, 0, None, 0, None),
    ]


def test_publishing_is_idempotent(spark, awkward_dir, warehouse):
    first_result = to_sorted_tuples(
        governance_tag_catalog(spark, awkward_dir, warehouse.root)
    )
    assert (
        to_sorted_tuples(governance_tag_catalog(spark, awkward_dir, warehouse.root))
        == first_result
    )


def test_roll_forward_drops_expired_days(spark, awkward_dir, warehouse):
    scorecard_roll_forward(spark, awkward_dir, warehouse.root)
    assert min(to_sorted_tuples(warehouse.scorecard.read(), "day")) == (
        date(2025, 4, 4),
    )
