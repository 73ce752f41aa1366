"""Jobs that parse, validate, load and publish telemetry messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from curbside.functions.payloads import to_event_json
from curbside.operators.rows import filter_not_null
from curbside.operators.skew import lookup_join
from curbside.operators.telemetry import parse_messages, with_content, with_event_fields
from curbside.schemas import OFFSET_KEY, READING
from curbside.session import cached
from curbside.settings import METRICS
from curbside.sources.inputs import read_table, read_tables, stream_table
from curbside.sources.lines import stream_lines
from curbside.sources.merged import OffsetTable
from curbside.sources.topics import BrokerTopic
from curbside.sources.warehouse import Warehouse
from curbside.streaming.running import for_each_batch, start


def telemetry_parse(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse topic messages into distinct typed readings. If `strict`, fail on invalid amounts."""
    return parse_messages(
        read_table(spark, data_dir, "telemetry_message"), strict
    ).distinct()


def parse_with_reject_reason(messages: DataFrame, trucks: DataFrame) -> DataFrame:
    """Parse messages, adding the first rejection `reason` and the raw payload to invalid ones."""
    known_trucks = trucks.select("truck_id", lit(True).alias("is_known"))
    is_object = col("content").isNotNull() & col("payload").rlike(r"\A\s*\{")
    parsed = with_event_fields(with_content(messages)).withColumn(
        "is_object", is_object
    )
    is_metric = coalesce(col("event_type").isin(*METRICS), lit(False))
    reason = (
        when(~col("is_object"), "malformed")
        .when(col("bad_amount"), "bad_amount")
        .when(col("event_ts").isNull(), "no_time")
        .when(col("is_known").isNull(), "unknown_truck")
        .when(~is_metric, "unknown_type")
        .when(col("amount").isNull(), "no_amount")
    )
    validated = lookup_join(parsed, known_trucks, ["truck_id"], "left").withColumn(
        "reason", reason
    )
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    return validated.select(*READING.names, "reason", rejected_payload.alias("payload"))


def telemetry_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid messages as readings, quarantine the rest and return the quarantined rows."""
    warehouse = Warehouse(spark, output_dir)
    messages, trucks = read_tables(spark, data_dir, "telemetry_message", "truck")
    with cached(parse_with_reject_reason(messages, trucks)) as validated:
        accepted = validated.filter(col("reason").isNull()).select(*READING.names)
        rejected = filter_not_null(validated, "reason").select(
            *OFFSET_KEY, "reason", "payload"
        )
        warehouse.store("telemetry_accepted", accepted.distinct())
        return warehouse.store("telemetry_quarantine", rejected.distinct())


def publish_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: BrokerTopic | None = None,
) -> DataFrame:
    """Publish deduplicated readings in the trucks' JSON format and return the messages.

    Messages go to `topic` if given, or as JSON lines to the `topic` directory. Reruns send only
    new readings. Broker delivery is at-least-once: an interrupted batch is sent again.
    """
    warehouse = Warehouse(spark, output_dir)
    readings = stream_table(spark, data_dir, "telemetry_reading")

    def to_messages(df: DataFrame) -> DataFrame:
        return df.select(*OFFSET_KEY, to_event_json().alias("message"))

    outbox = OffsetTable(
        spark, warehouse.path("published_events"), to_messages(readings).schema
    )
    outbox_checkpoint = warehouse.checkpoint("outbox")
    send_checkpoint = warehouse.checkpoint("sent_events")
    query = for_each_batch(
        readings, lambda batch, _: outbox.merge(batch, to_messages), outbox_checkpoint
    )
    query.awaitTermination()
    unsent = outbox.additions().select("message")
    if topic:
        for_each_batch(
            unsent, lambda batch, _: topic.send(batch), send_checkpoint
        ).awaitTermination()
    else:
        writer = unsent.writeStream.format("text").option(
            "path", warehouse.path("topic")
        )
        start(writer, send_checkpoint).awaitTermination()
    return outbox.read()


def load_event_files(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Load new line-delimited files into the payload table and count rows per distinct payload."""
    lines = stream_lines(warehouse.spark, input_dir)
    payloads = warehouse.append_table("event_payloads", lines.schema)
    writer = lines.writeStream.format("parquet").option("path", payloads.path)
    start(writer, warehouse.checkpoint("event_payloads")).awaitTermination()
    return payloads.read().groupBy("payload").agg(count("*").alias("copies"))
