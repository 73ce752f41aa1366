"""Apply a change data capture (CDC) feed to a replica.

Each replica row tracks two sequence numbers: one for the change that supplied its values and one
for the latest change of any kind. Both increase monotonically, so applying changes is idempotent
and order-independent. Deletes are soft: they set `is_deleted` and keep the row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, max_by, struct, when

from curbside.functions.times import day_of
from curbside.operators.skew import broadcast_if_small
from curbside.schemas import OPERATIONAL_SCHEMAS


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a replicated table, its change feed and its date partition column."""

    table: str
    changes: str
    key: str
    time_column: str
    day_column: str
    deletes_carry_values: bool

    @property
    def value_columns(self) -> list[str]:
        columns = OPERATIONAL_SCHEMAS[self.table].names
        return [name for name in columns if name not in (self.key, "is_deleted")]


ORDERS = ChangeFeed(
    "order_header",
    "order_change",
    "order_id",
    "order_ts",
    "order_date",
    deletes_carry_values=True,
)
REVIEWS = ChangeFeed(
    "review",
    "review_change",
    "review_id",
    "review_ts",
    "review_date",
    deletes_carry_values=False,
)


def snapshot_to_replica(snapshot: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Convert a full table snapshot to a replica with no changes applied."""
    null_seq = lit(None).cast("long")
    sequence_cols = {"last_change_seq": null_seq, "values_seq": null_seq}
    return snapshot.withColumns(
        {**sequence_cols, feed.day_column: day_of(feed.time_column)}
    )


def select_public_columns(replica: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Drop internal columns, leaving the table's columns and `last_change_seq`."""
    return replica.drop("values_seq", feed.day_column)


def compute_net_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Collapse changes to one net change per key. Hot keys are aggregated map-side."""
    is_delete = col("op") == "D"
    values_seq = when(lit(feed.deletes_carry_values) | ~is_delete, col("change_seq"))
    return changes.groupBy(feed.key).agg(
        max_by(struct(*feed.value_columns), values_seq).alias("new_values"),
        F.max(values_seq).alias("new_values_seq"),
        max_by(is_delete, "change_seq").alias("new_is_deleted"),
        F.max("change_seq").alias("new_last_change_seq"),
    )


def _is_newer_sequence(sequence_col: str) -> Column:
    incoming = col(f"new_{sequence_col}")
    current = col(sequence_col)
    return incoming.isNotNull() & (current.isNull() | (incoming > current))


def _merged_value(name: str) -> Column:
    return when(_is_newer_sequence("values_seq"), col("new_values")[name]).otherwise(
        col(name)
    )


def apply_changes(
    replica: DataFrame, net_changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Upsert net changes into the replica. Any change to an unknown key inserts a row."""
    new_is_deleted = when(_is_newer_sequence("last_change_seq"), col("new_is_deleted"))
    merged = replica.join(net_changes, feed.key, "full").select(
        feed.key,
        *(_merged_value(name).alias(name) for name in feed.value_columns),
        new_is_deleted.otherwise(col("is_deleted")).alias("is_deleted"),
        greatest("last_change_seq", "new_last_change_seq").alias("last_change_seq"),
        greatest("values_seq", "new_values_seq").alias("values_seq"),
    )
    return merged.withColumn(feed.day_column, day_of(feed.time_column))


def apply_changes_to_snapshot(
    snapshot: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Apply all changes to a full table snapshot in one batch, without a stored replica."""
    replica = apply_changes(
        snapshot_to_replica(snapshot, feed), compute_net_changes(changes, feed), feed
    )
    return select_public_columns(replica, feed)


def get_effective_changes(
    replica: DataFrame, net_changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return net changes that modify the replica, with old and new partition dates in `days`."""
    index = replica.select(
        feed.key,
        feed.time_column,
        "values_seq",
        "last_change_seq",
        lit(True).alias("is_held"),
    )
    existing = index.join(
        broadcast_if_small(net_changes.select(feed.key)), feed.key, "left_semi"
    )
    new_day = _merged_value(feed.time_column).cast("date")
    old_day = when(col("is_held"), day_of(feed.time_column)).otherwise(new_day)
    return (
        net_changes.join(existing, feed.key, "left")
        .filter(
            _is_newer_sequence("values_seq") | _is_newer_sequence("last_change_seq")
        )
        .select(*net_changes.columns, array(old_day, new_day).alias("days"))
    )
