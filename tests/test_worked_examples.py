"""Edge-case tests for audits and reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from curbside.jobs import find_jobs
from tests.support import to_sorted_tuples

JOBS = find_jobs()
JUNE_FIRST_MILLIS = 1_748_736_000_000


@pytest.fixture
def run(spark, inputs):
    def run_job(job_name, **tables):
        for table, rows in tables.items():
            inputs.add(table, rows)
        return to_sorted_tuples(JOBS[job_name](spark, inputs.path))

    return run_job


def order(order_id, order_ts, total, **overrides):
    return {
        "order_id": order_id,
        "order_ts": order_ts,
        "total": total,
        "truck_id": "a",
    } | overrides


def make_row_at_offset(offset, partition=0, **overrides):
    return {"topic": "feed", "partition_no": partition, "offset_no": offset} | overrides


def test_revenue_reconciliation_compares_each_layer_with_upstream(run):
    orders = [
        order("too old for the scorecard", "2025-03-31T23:59:59", 1),
        order("deleted", "2025-04-01", 2, is_deleted=True),
        order("unknown truck", "2025-04-02", 3, truck_id="A"),
        order("moves", "2025-04-03", 4),
        order("untimed", None, 9),
    ]
    change = order("moves", "2025-04-04", 5, op="U", change_seq=1)
    actual = run(
        "reconcile_revenue",
        truck=[{"truck_id": "a"}],
        order_header=orders,
        order_change=[change],
    )
    assert actual == [
        (date(2025, 3, 31), 1, 1, 1, 1, 1, 1, None, None, False, False, False),
        (date(2025, 4, 1), 0, 0, 1, 2, 1, 2, 1, 2, True, False, False),
        (date(2025, 4, 2), 1, 3, 1, 3, 0, 0, 0, 0, False, True, False),
        (date(2025, 4, 3), 0, 0, 1, 4, 1, 4, 1, 4, True, False, False),
        (date(2025, 4, 4), 1, 5, 0, 0, 0, 0, 0, 0, True, False, False),
    ]


def test_event_reconciliation_counts_mismatches_once_and_is_null_safe(run):
    message_with_amount = make_row_at_offset(1, payload='{"AMOUNT": 1}')
    messages = [
        message_with_amount,
        message_with_amount,
        make_row_at_offset(2, payload="{}"),
        make_row_at_offset(64, payload="{}"),
        make_row_at_offset(1, partition=1),
    ]
    readings = [
        make_row_at_offset(1, amount=2),
        make_row_at_offset(1, amount=2),
        make_row_at_offset(2),
        make_row_at_offset(63),
        make_row_at_offset(1, partition=2),
    ]
    actual = run(
        "reconcile_events", telemetry_message=messages, telemetry_reading=readings
    )
    assert [row[1:8] for row in actual] == [
        (0, 4, 3, 4, 1, 1, 1),
        (1, 1, 1, 0, 0, 1, 0),
        (2, 0, 0, 1, 0, 0, 0),
    ]


def test_orphan_audit_matches_foreign_keys_exactly_and_includes_soft_deleted_parents(
    run,
):
    readings = [
        make_row_at_offset(1, truck_id=truck_id)
        for truck_id in ("a", "A", "A", " a", None)
    ]
    actual = run(
        "orphan_audit",
        truck=[{"truck_id": "a"}],
        telemetry_reading=readings,
        order_header=[order("o", None, 1, is_deleted=True)],
        delivery=[{"delivery_id": "d", "order_id": "o"}],
    )
    assert len(actual) == 8
    assert [row for row in actual if row[2]] == [
        ("delivery", "order_id", 1, 0, 0, 0),
        ("order_header", "customer_id", 1, 1, 0, 0),
        ("order_header", "truck_id", 1, 0, 0, 0),
        ("telemetry_reading", "truck_id", 5, 1, 3, 2),
    ]


def test_lateness_buckets_have_inclusive_upper_bounds(run):
    just_after_midnight = "2025-06-01T00:00:00.000999"
    delays_ms = [-1, 0, 300_000, 300_001, 3_600_000, 3_600_001, 86_400_000]
    readings = [
        make_row_at_offset(
            offset,
            truck_id="a",
            event_ts=just_after_midnight,
            create_time=JUNE_FIRST_MILLIS + delay_ms,
        )
        for offset, delay_ms in enumerate(delays_ms)
    ]
    assert [
        row[1:] for row in run("telemetry_lateness", telemetry_reading=readings * 2)
    ] == [
        (date(2025, 5, 31), 1, 1, 0, 0, 0, -1, 0),
        (date(2025, 6, 1), 5, 0, 2, 2, 1, 3_600_001, 0),
        (date(2025, 6, 2), 1, 0, 0, 0, 1, 86_400_000, 1),
    ]


def test_revenue_cube_distinguishes_null_values_from_subtotals(run):
    orders = [
        order(
            "1",
            "2025-06-30T23:59:59",
            10,
            tip=1,
            customer_id="c",
            payment_method="cash",
        ),
        order("2", "2025-06-01", 5, tip=0, customer_id="c"),
        order("3", None, 3, tip=2),
    ]
    cube = run("revenue_cube", order_header=orders)
    june = date(2025, 6, 1)
    assert len(cube) == 2 * (3 + 2 + 2 + 1)
    assert [row for row in cube if row[0] in (3, 6, 7)] == [
        (3, None, None, None, 1, 3, 2, 0, 3.0),
        (3, june, None, None, 2, 15, 1, 1, 7.5),
        (6, None, None, None, 2, 8, 2, 1, 4.0),
        (6, None, None, "cash", 1, 10, 1, 1, 10.0),
        (7, None, None, None, 3, 18, 3, 1, 6.0),
    ]


def test_cohort_starts_on_monday_of_first_non_deleted_order_week(run):
    orders = [
        order("1", "2025-05-20", 99, customer_id="x", is_deleted=True),
        order("2", "2025-06-08T23:59:59", 1, customer_id="x"),
        order("3", "2025-06-09", 2, customer_id="x"),
        order("4", "2025-06-15", 3, customer_id="x"),
        order("5", "2025-06-02", 4, customer_id="y"),
        order("6", "2025-06-02", 99, customer_id="unknown"),
    ]
    customers = [{"customer_id": "x"}, {"customer_id": "y"}]
    assert run(
        "customer_cohort_retention", order_header=orders, fleet_customer=customers
    ) == [
        (None, date(2025, 6, 2), 0, 2, 2, 5, 1.0),
        (None, date(2025, 6, 2), 1, 2, 1, 5, 0.5),
    ]


def test_tied_customers_get_equal_rfm_scores(run):
    orders = [
        order("1", "2025-06-30T23:59:59", 5, customer_id="x"),
        order("2", "2025-06-01", 5, customer_id="x"),
        order("3", "2025-06-29", 10, customer_id="y"),
        order("4", "2025-07-01", 99, customer_id="y"),
        order("5", "2025-06-20", 1, customer_id="z"),
    ]
    customers = [{"customer_id": customer_id} for customer_id in "xyz"]
    assert run(
        "customer_rfm_scores", order_header=orders, fleet_customer=customers
    ) == [
        ("x", 0, 2, 10, 4, 4, 2),
        ("y", 1, 1, 10, 2, 1, 2),
        ("z", 10, 1, 1, 1, 1, 1),
    ]
