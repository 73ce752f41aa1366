"""Maintain a table replica from its change data capture (CDC) feed.

A replica is merge-on-read: a large base table partitioned by day (`settled`) plus a small delta
table (`recent`) with the current rows for keys changed since the last compaction. A batch writes
only the delta, however many days it affects. The delta is periodically compacted into the base.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.days import collect_distinct_days, build_day_filter
from curbside.operators.changes import (
    ChangeFeed,
    apply_changes,
    snapshot_to_replica,
    get_effective_changes,
    compute_net_changes,
    select_public_columns,
)
from curbside.operators.skew import broadcast_if_small
from curbside.schemas import DATE, LONG, columns
from curbside.session import cached, create_empty_df
from curbside.sources.warehouse import Warehouse
from curbside.streaming.running import for_each_batch

# Compact roughly daily, assuming one batch per hour.
FOLD_AFTER_BATCHES = 24


class Replica:
    """A warehouse replica of an operational source table."""

    def __init__(self, warehouse: Warehouse, feed: ChangeFeed):
        self.feed = feed
        self.name = f"{feed.table}_replica"
        self.snapshot = warehouse.snapshot(feed.table)
        self.settled = warehouse.table(self.name, feed.day_column)
        self.recent = warehouse.table(f"{self.name}_recent")
        self._touched = warehouse.table(f"{self.name}_touched_days")
        self._warehouse = warehouse

    def start(self, fallback: DataFrame | None = None) -> "Replica":
        """Bootstrap a new replica from the stored snapshot, or from `fallback` if none exists."""
        if not self.settled.exists():
            snapshot = self.snapshot.version()
            source_df = (
                fallback
                if snapshot.number == 0
                else self.snapshot.read_version(snapshot)
            )
            if source_df is None:
                raise FileNotFoundError(
                    f"No snapshot has been stored at {self.snapshot.path}"
                )
            replica_df = snapshot_to_replica(source_df, self.feed)
            self.recent.declare(replica_df.schema)
            self._touched.declare(columns(day=DATE, revision=LONG))
            position = {"cut": snapshot.position, "revision": self.revision()}
            self.settled.replace(replica_df, position=position)
        return self

    def above_cut(self, changes: DataFrame) -> DataFrame:
        """Return changes after the snapshot's cutoff sequence, or all changes if it has none."""
        cutoff_seq = self.settled.version().position["cut"]
        return (
            changes
            if cutoff_seq is None
            else changes.filter(col("change_seq") > cutoff_seq)
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to `days`."""
        return select_public_columns(self._rows(days), self.feed)

    def revision(self) -> int:
        """Return the revision number, which increases with every batch that changes a row."""
        return self.recent.version().number

    def days_touched_after(self, revision: int) -> set[str]:
        """Return the day partitions with rows added, updated or removed since `revision`."""
        return collect_distinct_days(
            self._touched.read().filter(col("revision") > revision), "day"
        )

    def upsert(self, changes: DataFrame) -> None:
        """Apply a batch, skipping changes already in the snapshot. Replaying a batch is a no-op."""
        with (
            cached(
                compute_net_changes(self.above_cut(changes), self.feed)
            ) as net_changes,
            cached(
                get_effective_changes(self._rows(), net_changes, self.feed)
            ) as effective_changes,
        ):
            affected_days = effective_changes.select(explode("days").alias("day"))
            if days := collect_distinct_days(affected_days, "day"):
                # Record affected days first: a failure may cause a redundant recompute, but never a missed day.
                day_revisions = self._touched.read().union(
                    affected_days.select("*", lit(self.revision() + 1))
                )
                self._touched.replace(
                    day_revisions.groupBy("day").agg(
                        F.max("revision").alias("revision")
                    )
                )
                self.recent.replace(self._recent_after(effective_changes, days))
        if (
            self.revision() - self.settled.version().position["revision"]
            >= FOLD_AFTER_BATCHES
        ):
            self.fold()

    def fold(self) -> None:
        """Compact the delta into the base. A failure between the two writes does not affect reads."""
        position = self.settled.version().position
        revision = self.revision()
        days = self.days_touched_after(position["revision"])
        self.settled.replace(self._rows(days), days, position | {"revision": revision})
        self.recent.replace(
            create_empty_df(self.recent.spark, self.recent.read().schema)
        )

    def follow(
        self,
        changes: DataFrame,
        every: str | None = None,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Apply a stream of changes, calling `after_batch` once each batch is committed."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.upsert(batch_df)
            if after_batch:
                after_batch()

        return for_each_batch(
            changes, process_batch, self._warehouse.checkpoint(self.feed.changes), every
        )

    def publish(self) -> str:
        """Publish a view of the replica's current rows and return its fully qualified name."""
        catalog = self._warehouse.catalog
        select_list = ", ".join(self.read(days=()).columns)
        delta_name = catalog.register_version(
            f"{self.name}_recent", self.recent, self.recent.version()
        )
        base_name = catalog.register_version(
            self.name, self.settled, self.settled.version()
        )
        return catalog.publish_view(
            self.name,
            f"SELECT {select_list} FROM {base_name} ANTI JOIN {delta_name} USING ({self.feed.key})"
            f" UNION ALL SELECT {select_list} FROM {delta_name}",
        )

    def _rows(self, days: Collection[str] | None = None) -> DataFrame:
        # Pin the delta version first so that a concurrent compaction cannot hide rows.
        delta_df = self.recent.read()
        unchanged_df = self.settled.read(days).join(
            delta_df, self.feed.key, "left_anti"
        )
        changed_df = (
            delta_df
            if days is None
            else delta_df.filter(build_day_filter(self.feed.day_column, days))
        )
        return unchanged_df.unionByName(changed_df)

    def _recent_after(self, net_changes: DataFrame, days: Collection[str]) -> DataFrame:
        key = self.feed.key
        changed_keys = broadcast_if_small(net_changes.select(key))
        # Existing rows are not needed if all changes, including deletes, carry a full row image.
        existing_df = self._rows(() if self.feed.deletes_carry_values else days)
        changed_df = apply_changes(
            existing_df.join(changed_keys, key, "left_semi"), net_changes, self.feed
        )
        return (
            self.recent.read()
            .join(changed_keys, key, "left_anti")
            .unionByName(changed_df)
        )
