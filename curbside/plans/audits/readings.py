"""Detect stored readings that distort daily metrics: duplicates, late arrivals and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from curbside.functions.times import day_of, epoch_millis_to_date, epoch_millis
from curbside.operators.ordered import build_histogram, compute_medians
from curbside.operators.rows import filter_not_null
from curbside.operators.skew import repartition_with_salt, lookup_join
from curbside.schemas import OFFSET_KEY, EVENT_FIELDS, MONEY_TOTAL
from curbside.session import materialize
from curbside.settings import METRICS
from curbside.sources.inputs import read_table

# Freshness targets for the operations table and the scorecard, respectively.
_ON_TIME_THRESHOLD_MS = 5 * 60_000
_LATE_THRESHOLD_MS = 60 * 60_000

_SENSOR_KEY = ["truck_id", "event_type"]
_MIN_SENSOR_READINGS = 10


def find_resent_readings(readings: DataFrame) -> DataFrame:
    """Return readings stored under multiple offset keys, ignoring duplicates of the same key."""
    copy_count = count("*")
    return (
        filter_not_null(readings.distinct(), *EVENT_FIELDS)
        .groupBy(*EVENT_FIELDS)
        .agg(
            copy_count.alias("copies"),
            (col("amount") * (copy_count - 1)).cast(MONEY_TOTAL).alias("excess_amount"),
            F.min("create_time").alias("first_create_time"),
            F.max("create_time").alias("last_create_time"),
        )
        .filter(col("copies") > 1)
    )


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings resent at a new offset, which the merge keeps and aggregates double-count."""
    return find_resent_readings(read_table(spark, data_dir, "telemetry_reading"))


def summarize_lateness(readings: DataFrame) -> DataFrame:
    """Count readings by delay bucket and the past truck-days restated, per topic and send date."""
    delay = col("delay_ms")
    count_exprs = {
        "readings_cnt": count("*"),
        "ahead_cnt": count_if(delay < 0),
        "timely_cnt": count_if(delay.between(0, _ON_TIME_THRESHOLD_MS)),
        "late_cnt": count_if(
            delay.between(_ON_TIME_THRESHOLD_MS + 1, _LATE_THRESHOLD_MS)
        ),
        "very_late_cnt": count_if(delay > _LATE_THRESHOLD_MS),
    }
    is_restatement = col("truck_id").isNotNull() & (
        day_of("event_ts") < col("sent_date")
    )
    reading_delays = (
        filter_not_null(readings, "event_ts", "create_time")
        .withColumn("sent_date", epoch_millis_to_date("create_time"))
        .select(
            *OFFSET_KEY,
            "sent_date",
            (col("create_time") - epoch_millis("event_ts")).alias("delay_ms"),
            when(is_restatement, col("truck_id")).alias("restated_truck"),
            when(is_restatement, day_of("event_ts")).alias("restated_day"),
        )
        .distinct()
    )
    per_restated_day = reading_delays.groupBy(
        "topic", "sent_date", "restated_truck", "restated_day"
    ).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(delay).alias("delay_ms"),
    )
    return per_restated_day.groupBy("topic", "sent_date").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.max(delay).alias("max_delay_ms"),
        count("restated_day").alias("restated_days"),
    )


def telemetry_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report telemetry send delays against the five-minute and one-hour freshness targets."""
    return summarize_lateness(read_table(spark, data_dir, "telemetry_reading"))


def _build_sensor_histograms(readings: DataFrame, partitions: int) -> DataFrame:
    """Deduplicate readings and build a histogram of amounts for each sensor.

    Both steps share one shuffle by truck. It also colocates a sensor's rows, so its long key
    compresses well in later shuffles. Only salted trucks need a second aggregation across shards.
    """
    projected = readings.select(*OFFSET_KEY, *_SENSOR_KEY, "amount")
    deduplicated = repartition_with_salt(
        projected, ["truck_id"], "offset_no", partitions
    ).distinct()
    counts = materialize(
        build_histogram(deduplicated, [*_SENSOR_KEY, "shard"], "amount")
    )
    unsalted_counts = counts.filter(col("shard").isNull()).drop("shard")
    salted_groups = filter_not_null(counts, "shard").groupBy(*_SENSOR_KEY, "amount")
    return unsalted_counts.unionByName(
        materialize(salted_groups.agg(F.sum("frequency").alias("frequency")))
    )


def _compute_sensor_baselines(readings: DataFrame) -> DataFrame:
    """Compute each sensor's exact median and median absolute deviation (MAD).

    Sensors with too few readings or a MAD of zero are excluded.
    """
    # Use smaller partitions because each task holds both its distinct readings and their counts.
    partitions = 3 * int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    histograms = _build_sensor_histograms(readings, partitions)
    medians = compute_medians(
        histograms, _SENSOR_KEY, "amount", "median_amount", partitions
    )
    medians = materialize(
        medians.filter(col("size") >= _MIN_SENSOR_READINGS).drop("size")
    )
    group_columns = [*_SENSOR_KEY, "median_amount"]
    deviations = lookup_join(histograms, medians, _SENSOR_KEY).select(
        *group_columns,
        F.abs(col("amount") - col("median_amount")).alias("deviation"),
        "frequency",
    )
    baselines = compute_medians(
        deviations, group_columns, "deviation", "mad", partitions
    )
    return baselines.filter(col("mad") > 0).drop("size")


def find_outliers(readings: DataFrame, mad_threshold: int = 8) -> DataFrame:
    """Return readings more than `mad_threshold` MADs from their sensor's median."""
    metric_readings = filter_not_null(readings, "truck_id", "amount").filter(
        col("event_type").isin(*METRICS)
    )
    return (
        lookup_join(
            metric_readings,
            materialize(_compute_sensor_baselines(metric_readings)),
            _SENSOR_KEY,
        )
        .filter(
            F.abs(col("amount") - col("median_amount")) > col("mad") * mad_threshold
        )
        .select(*OFFSET_KEY, *EVENT_FIELDS, "median_amount", "mad")
        .withColumns(
            {name: col(name).cast("double") for name in ("median_amount", "mad")}
        )
        .distinct()
    )


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier readings per truck and metric, such as those caused by sensor faults."""
    return find_outliers(read_table(spark, data_dir, "telemetry_reading"))
