"""Tests for order pricing, booking and random truck assignment."""

import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from curbside.plans.orders.assignment import assign_random_truck, assign_uniformly
from curbside.plans.orders.intake import order_intake, price_requests
from curbside.sources.appended import AppendTable
from curbside.sources.inputs import read_table, read_tables
from curbside.sources.jdbc import Database
from curbside.sources.warehouse import Warehouse
from curbside.statements import load_statement
from tests.support import make_df, sample_dir, query_duckdb, to_sorted_tuples

BOOKED_TABLES = ("order_header", "order_item", "delivery")


@pytest.mark.parametrize(
    ("quantities", "channel", "amounts"),
    [
        ({"4.50": 2, "12.00": 1}, "walkup", "21.00 1.79 1.05 23.84"),
        ({"4.50": 2, "12.00": 1}, "app", "21.00 1.79 2.10 24.89"),
        ({"10.10": 1}, "walkup", "10.10 0.86 0.51 11.47"),
    ],
)
def test_tax_and_tip_are_rounded_before_summing(spark, quantities, channel, amounts):
    menu = [{"menu_item_id": price, "base_price": price} for price in quantities]
    lines = [{"menu_item_id": price, "qty": qty} for price, qty in quantities.items()]
    request = dict(
        request_id=1, order_channel=channel, order_status="paid", order_lines=lines
    )
    priced_df = price_requests(
        make_df(spark, "order_request", [request]), make_df(spark, "menu_item", menu)
    )
    expected = (*map(Decimal, amounts.split()), None)
    assert to_sorted_tuples(priced_df, "subtotal", "tax", "tip", "total", "reason") == [
        expected
    ]


def read_booked_table(warehouse, name):
    return warehouse.spark.read.parquet(warehouse.path(f"booked/{name}"))


def test_intake_writes_order_lines_deliveries_and_rejections(
    spark, awkward_dir, warehouse
):
    headers = order_intake(spark, awkward_dir, warehouse.root)
    new_lines = read_booked_table(warehouse, "order_item").filter(
        "request_id IS NOT NULL"
    )
    subtotals = new_lines.groupBy("order_id").sum("line_total")
    assert to_sorted_tuples(subtotals) == to_sorted_tuples(
        headers, "order_id", "subtotal"
    )

    deliveries = read_booked_table(warehouse, "delivery")
    assert deliveries.count() == deliveries.select("order_id").distinct().count()
    orders_with_delivery = to_sorted_tuples(
        deliveries.filter("request_id IS NOT NULL"), "order_id"
    )
    delivery_channel_orders = to_sorted_tuples(
        headers.filter("order_channel = 'delivery'"), "order_id"
    )
    assert orders_with_delivery and set(orders_with_delivery) <= set(
        delivery_channel_orders
    )

    rejected_sql = f"SELECT request_id, reason FROM ({load_statement('order_totals')}) WHERE reason NOTNULL"
    rejected_df = warehouse.read("rejected_requests")
    assert to_sorted_tuples(rejected_df, "request_id", "reason") == to_sorted_tuples(
        query_duckdb(awkward_dir, rejected_sql)
    )


def test_rerun_after_interruption_is_idempotent(
    spark, awkward_dir, warehouse, monkeypatch
):
    original_append = AppendTable.append

    def fail_on_new_headers(table, df):
        if "lines_cnt" in df.columns:
            raise InterruptedError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", fail_on_new_headers)
        order_intake(spark, awkward_dir, warehouse.root)
    order_intake(spark, awkward_dir, warehouse.root)
    order_intake(spark, awkward_dir, warehouse.root)

    baseline = Warehouse(spark)
    order_intake(spark, awkward_dir, baseline.root)
    for name in BOOKED_TABLES:
        assert to_sorted_tuples(read_booked_table(warehouse, name)) == to_sorted_tuples(
            read_booked_table(baseline, name)
        )


def test_rerun_skips_source_copy_and_inserts_each_booking_once(
    spark, awkward_dir, warehouse, monkeypatch
):
    insert_counts = Counter()

    def fake_jdbc_write(writer, url, table, properties):
        insert_counts[table] += writer._df.count()

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    order_intake(spark, awkward_dir, warehouse.root, Database("jdbc:unused"))
    appended_columns = []
    monkeypatch.setattr(
        AppendTable, "append", lambda _, df: appended_columns.append(df.columns)
    )
    order_intake(spark, awkward_dir, warehouse.root, Database("jdbc:unused"))
    assert all("request_id" in columns for columns in appended_columns)
    for name in BOOKED_TABLES:
        assert (
            insert_counts[name]
            == read_booked_table(warehouse, name)
            .filter("request_id IS NOT NULL")
            .count()
            > 0
        )


def test_truck_assignment_is_uniform_and_independent(spark):
    data_dir = sample_dir("sf0.1")
    orders, trucks = read_tables(spark, data_dir, "order_header", "truck")
    assigned = dict(to_sorted_tuples(assign_random_truck(spark, data_dir)))
    original = dict(to_sorted_tuples(orders, "order_id", "truck_id"))
    assert assigned.keys() == original.keys()

    counts = Counter(assigned.values())
    assert sorted(counts) == [
        truck_id for (truck_id,) in to_sorted_tuples(trucks, "truck_id")
    ]
    unchanged_count = sum(
        assigned[order_id] == original[order_id] for order_id in original
    )
    mean = len(original) / len(counts)
    assert all(
        abs(count - mean) <= 6 * math.sqrt(mean)
        for count in [*counts.values(), unchanged_count]
    )


def test_assignment_depends_only_on_key_seed_and_choices(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, "order_header").select("order_id")
    trucks = read_table(spark, awkward_dir, "truck").select("truck_id")
    all_assignments = set(
        to_sorted_tuples(assign_uniformly(orders, "order_id", trucks, 1))
    )
    order_subset = orders.filter("order_id > 'o100'").repartition(3)
    assert (
        set(
            to_sorted_tuples(
                assign_uniformly(order_subset, "order_id", trucks.repartition(3), 1)
            )
        )
        < all_assignments
    )
    assert (
        set(to_sorted_tuples(assign_uniformly(orders, "order_id", trucks, 2)))
        != all_assignments
    )
    unassigned_df = assign_uniformly(orders, "order_id", trucks.limit(0), 1)
    assert to_sorted_tuples(unassigned_df, "truck_id") == [(None,)] * len(
        all_assignments
    )
