"""Validating, pricing and booking order requests."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from curbside.operators.ordered import top_n_per_group
from curbside.operators.pricing import priced_lines, with_charges
from curbside.operators.rows import filter_not_null
from curbside.schemas import INT, LONG, MONEY, OPERATIONAL_SCHEMAS, extend_schema
from curbside.session import run_concurrently, materialize
from curbside.sources.appended import AppendTable
from curbside.sources.inputs import read_table, read_tables, stream_table
from curbside.sources.jdbc import Database
from curbside.sources.warehouse import Warehouse
from curbside.streaming.running import for_each_batch

_AMOUNT_COLUMNS = ["subtotal", "tax", "tip", "total"]

# Columns that link each row of a warehouse replica to its source request; null in pre-existing rows.
_LINEAGE_COLUMNS = {
    "order_header": {"request_id": LONG, "lines_cnt": INT},
    "order_item": {"request_id": LONG, "line_no": INT},
    "delivery": {"request_id": LONG},
}


def _overflows(amount: str) -> Column:
    return col(amount).isNotNull() & col(amount).try_cast(MONEY).isNull()


def price_requests(requests: DataFrame, menu: DataFrame) -> DataFrame:
    """Add amounts, `lines_cnt` and a rejection `reason` (null if valid) to each request."""
    lines_by_request = priced_lines(requests, menu).groupBy("request_id")
    request_totals = lines_by_request.agg(
        count("*").cast("int").alias("lines_cnt"),
        F.sum("line_total").alias("subtotal"),
        count_if(col("qty") > 0).alias("counted_lines"),
        count("unit_price").alias("priced_lines"),
        bool_or(_overflows("line_total")).alias("line_overflows"),
    )
    reason = (
        when(col("order_channel").isNull(), "no_channel")
        .when(col("order_status").isNull(), "no_status")
        .when(col("lines_cnt").isNull(), "no_lines")
        .when(col("counted_lines") < col("lines_cnt"), "bad_quantity")
        .when(col("priced_lines") < col("lines_cnt"), "unpriced_item")
        .when(
            greatest("line_overflows", *map(_overflows, _AMOUNT_COLUMNS)),
            "amount_too_large",
        )
    )
    priced_df = with_charges(requests.join(request_totals, "request_id", "left"))
    return priced_df.select(
        *requests.columns, *_AMOUNT_COLUMNS, "lines_cnt", reason.alias("reason")
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep the request with the lowest ID for each order; the others are retries."""
    return top_n_per_group(requests, ["order_id"], ["request_id"], 1, "attempt").drop(
        "attempt"
    )


def build_delivery_candidates(requests: DataFrame) -> DataFrame:
    """Build a candidate delivery row from each delivery request that has a `delivery_id`."""
    delivery_requests = requests.filter(col("order_channel") == "delivery")
    return filter_not_null(
        delivery_requests.select("order_id", "request_id", "delivery_info.*"),
        "delivery_id",
    )


def stored_copy(warehouse: Warehouse, data_dir: str, name: str) -> AppendTable:
    """Load new input files into the warehouse replica of an operational table and return it."""
    schema = extend_schema(OPERATIONAL_SCHEMAS[name], **_LINEAGE_COLUMNS[name])
    replica = warehouse.append_table(f"booked/{name}", schema)
    for_each_batch(
        stream_table(warehouse.spark, data_dir, name),
        lambda batch, _: replica.insert_missing(batch, schema.names[:1]),
        warehouse.checkpoint(f"booked_{name}"),
    ).awaitTermination()
    return replica


def write_back(
    warehouse: Warehouse, name: str, replica: AppendTable, database: Database
) -> None:
    """Insert the rows booked since the last run into the operational table `name`.

    An interrupted batch is replayed, so the table's key constraint must reject duplicates.
    """
    booked_df = filter_not_null(replica.additions(), "request_id").select(
        *OPERATIONAL_SCHEMAS[name].names
    )
    for_each_batch(
        booked_df.drop("is_deleted"),
        lambda batch, _: database.append(batch, name),
        warehouse.checkpoint(f"written_back_{name}"),
    ).awaitTermination()


def book_orders(
    valid_requests: DataFrame,
    menu: DataFrame,
    headers: AppendTable,
    lines: AppendTable,
    deliveries: AppendTable,
) -> None:
    """Book the first valid request of each order that has no header yet.

    Headers are written last and act as commit markers. If a run fails before then, the retry
    selects the same orders and inserts only their missing lines and deliveries.
    """
    new_orders = materialize(
        deduplicate_requests(headers.missing(valid_requests, ["order_id"]))
    )
    run_concurrently(
        valid_requests.sparkSession,
        partial(
            lines.insert_missing,
            priced_lines(new_orders, menu),
            ["request_id", "line_no"],
        ),
        partial(
            deliveries.insert_missing,
            build_delivery_candidates(new_orders),
            ["order_id"],
        ),
    )
    headers.append(new_orders.withColumn("is_deleted", lit(False)))


def order_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Book valid requests, quarantine invalid ones, and return all headers booked so far.

    If the operational `database` is given, also write the new headers, lines and deliveries to it.
    """
    warehouse = Warehouse(spark, output_dir)
    requests, menu = read_tables(spark, data_dir, "order_request", "menu_item")
    replica_loaders = [
        partial(stored_copy, warehouse, data_dir, name) for name in _LINEAGE_COLUMNS
    ]

    def validate_requests() -> DataFrame:
        priced_df = materialize(price_requests(requests, menu))
        warehouse.store(
            "rejected_requests",
            filter_not_null(priced_df, "reason").drop(*_AMOUNT_COLUMNS, "lines_cnt"),
        )
        return priced_df.filter(col("reason").isNull())

    valid_requests, headers, lines, deliveries = run_concurrently(
        spark, validate_requests, *replica_loaders
    )
    book_orders(valid_requests, menu, headers, lines, deliveries)
    if database:
        for name, replica in zip(_LINEAGE_COLUMNS, (headers, lines, deliveries)):
            write_back(warehouse, name, replica, database)
    return filter_not_null(headers.read(), "request_id").drop(
        "is_deleted", "request_id"
    )


def admit_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the first candidate for each delivery order with no delivery row; return the table."""
    deliveries = stored_copy(Warehouse(spark, output_dir), data_dir, "delivery")
    candidates = build_delivery_candidates(read_table(spark, data_dir, "order_request"))
    deliveries.insert_missing(deduplicate_requests(candidates), ["order_id"])
    return deliveries.read().select(
        "order_id",
        "delivery_id",
        "prep_time_min",
        "delivery_time_min",
        "distance_km",
        col("request_id").isNotNull().alias("is_new"),
    )


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every requested order line with its menu item name, unit price and line total."""
    return priced_lines(*read_tables(spark, data_dir, "order_request", "menu_item"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's subtotal, tax, tip and total, or rejection reason, without booking."""
    priced_df = price_requests(
        *read_tables(spark, data_dir, "order_request", "menu_item")
    )
    is_valid = col("reason").isNull()
    amounts = [
        when(is_valid, col(name).try_cast(MONEY)).alias(name)
        for name in _AMOUNT_COLUMNS
    ]
    return priced_df.select("request_id", "order_id", *amounts, "reason")
