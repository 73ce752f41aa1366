"""Customer behaviour analysis and identity resolution. Results contain no personal data."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    length,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from curbside.functions.numbers import exact_sum, ratio
from curbside.functions.times import day_of, to_week_start
from curbside.operators.components import connected_components
from curbside.operators.ordered import (
    build_histogram,
    nearest_rank,
    compute_order_statistics,
)
from curbside.operators.rows import filter_not_null, filter_live_rows
from curbside.operators.skew import lookup_join
from curbside.schemas import MONEY_TOTAL
from curbside.session import materialize
from curbside.settings import AS_OF
from curbside.sources.inputs import read_table, read_tables

_NUM_SCORE_BUCKETS = 5
_MIN_PHONE_DIGITS = 7
# An email or phone number shared by more records than this is treated as a placeholder.
_MAX_RECORDS_PER_CONTACT = 20


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by source system and week of first order."""
    cohort_keys = ["source_system", "cohort_week"]
    customer_weeks = (
        filter_not_null(filter_live_rows(orders), "order_ts")
        .groupBy("customer_id", to_week_start("order_ts").alias("week"))
        .agg(F.sum("total").alias("spend"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .join(filter_live_rows(customers), "customer_id")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    weekly_activity = customer_weeks.groupBy(*cohort_keys, weeks_since).agg(
        count("*").alias("active_customers"), exact_sum("spend").alias("revenue")
    )
    # Every member is active in the first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(*cohort_keys))
    return weekly_activity.withColumn("cohort_size", cohort_size).select(
        *cohort_keys,
        "weeks_since",
        "cohort_size",
        "active_customers",
        "revenue",
        ratio(col("active_customers"), col("cohort_size")).alias("retention"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention by weekly cohort and source system."""
    return compute_cohort_retention(
        *read_tables(spark, data_dir, "order_header", "fleet_customer")
    )


def compute_rfm_scores(
    orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Score each customer's recency, frequency and spend by quintile, from 1 (worst) to 5 (best).

    Outranking k fifths of customers is equivalent to exceeding the exact k-th quintile, so twelve
    thresholds are enough to assign all scores without a global sort of customers.
    """
    rfm_metrics = materialize(
        filter_live_rows(orders)
        .filter(day_of("order_ts") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max(day_of("order_ts"))).alias("recency_days"),
            count("*").alias("orders_cnt"),
            exact_sum("total").alias("spend"),
        )
        .join(filter_live_rows(customers), "customer_id", "left_semi")
    )
    score_inputs = {
        "r_score": (-col("recency_days")).cast(MONEY_TOTAL),
        "f_score": col("orders_cnt").cast(MONEY_TOTAL),
        "m_score": col("spend"),
    }
    values = rfm_metrics.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    quintiles = {
        f"cut_{k}": nearest_rank(k, _NUM_SCORE_BUCKETS)
        for k in range(1, _NUM_SCORE_BUCKETS)
    }
    thresholds = compute_order_statistics(
        build_histogram(values, ["score"], "merit"), ["score"], "merit", quintiles
    )

    scores = dict.fromkeys(score_inputs, lit(1))
    for row in thresholds.collect():
        for quintile in quintiles:
            scores[row.score] += (score_inputs[row.score] > row[quintile]).cast("int")
    return rfm_metrics.withColumns(scores)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each customer's recency, frequency and monetary (RFM) scores for marketing."""
    return compute_rfm_scores(
        *read_tables(spark, data_dir, "order_header", "fleet_customer"), as_of
    )


def _normalize_contacts(customers: DataFrame) -> DataFrame:
    """Normalize each record's email address and phone number into match keys."""
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    digits = regexp_replace("phone", "[^0-9]", "")
    match_keys = array(
        when(email != "", concat(lit("email:"), email)),
        when(length(digits) >= _MIN_PHONE_DIGITS, concat(lit("phone:"), digits)),
    )
    return filter_not_null(
        customers.select("customer_id", explode(match_keys).alias("contact")), "contact"
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster non-deleted records by shared contacts, adding each cluster's lowest ID and size.

    Each record is linked only to the lowest customer ID per contact, which avoids all-pairs edges.
    """
    records = filter_live_rows(customers)
    contacts = _normalize_contacts(records)
    shared_contacts = materialize(
        contacts.groupBy("contact")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("neighbour"))
        .filter(col("holders").between(2, _MAX_RECORDS_PER_CONTACT))
    )
    edges = lookup_join(contacts, shared_contacts, ["contact"]).filter(
        "customer_id != neighbour"
    )
    members = materialize(
        connected_components(
            edges.select(col("customer_id").alias("node"), "neighbour")
        )
    )
    clusters = materialize(
        members.groupBy("component").agg(
            F.min("node").alias("lowest"), count("*").alias("size")
        )
    )
    linked = lookup_join(members, clusters, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return records.join(linked, "customer_id", "left").select(
        "customer_id",
        coalesce("lowest", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities across source systems by email address and phone number."""
    return build_identity_clusters(read_table(spark, data_dir, "fleet_customer"))
