"""Gold-layer daily aggregate tables and the truck dimension that supplies their truck names.

Aggregates are stored without names for every truck ID, including unknown ones. Names are joined at
read time, so renaming or registering a truck does not rewrite any aggregates.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, struct, xxhash64

from curbside.operators.rows import union_by_name, with_truck_name
from curbside.schemas import TRUCK_CHANGE
from curbside.sources.catalog import Catalog
from curbside.sources.versioned import VersionedTable


@dataclass(frozen=True)
class TruckReplica:
    """Each truck's current name and latest change. Safe to share between streams in one process."""

    table: VersionedTable
    _turn = Lock()

    def copy(self, trucks: DataFrame) -> None:
        """Overwrite the replica with a full snapshot, unless it matches the previous snapshot."""
        fingerprint = (
            trucks.agg(bit_xor(xxhash64("truck_id", "truck_name"))).first()[0] or 0
        )
        change_defaults = {
            "change_kind": lit("unchanged"),
            "change_seq": lit(None).cast("long"),
        }
        with self._turn:
            if self.table.version().position != fingerprint:
                snapshot_df = trucks.withColumns(change_defaults).select(
                    *TRUCK_CHANGE.names
                )
                self.table.replace(snapshot_df, position=fingerprint)

    def upsert(self, changes: DataFrame) -> None:
        """Upsert changes, keeping each truck's highest `change_seq` regardless of arrival order."""
        latest_change = F.max(struct("change_seq", "truck_name", "change_kind")).alias(
            "newest"
        )
        with self._turn:
            trucks = (
                union_by_name([self.table.read(), changes])
                .groupBy("truck_id")
                .agg(latest_change)
            )
            merged_df = trucks.select("truck_id", "newest.*").select(
                *TRUCK_CHANGE.names
            )
            self.table.replace(merged_df, position=self.table.version().position)

    def publish(self, catalog: Catalog) -> str:
        with self._turn:
            return catalog.publish_table("truck_replica", self.table)


@dataclass(frozen=True)
class DailyTable:
    """Daily `measures` for each known truck, backed by the date-partitioned `figures` table."""

    name: str
    figures: VersionedTable
    measures: Sequence[str]
    trucks: TruckReplica

    def read(self) -> DataFrame:
        df = self.figures.read().select(
            self.figures.partition_column, "truck_id", *self.measures
        )
        return with_truck_name(df, self.trucks.table.read())

    def publish(self, catalog: Catalog) -> str:
        """Publish a view joining the current aggregates and trucks; return its qualified name."""
        columns = [
            self.figures.partition_column,
            "truck_id",
            "truck_name",
            *self.measures,
        ]
        fact_table = catalog.register_version(
            self.name, self.figures, self.figures.version()
        )
        from_clause = (
            f"{fact_table} JOIN {self.trucks.publish(catalog)} USING (truck_id)"
        )
        return catalog.publish_view(
            self.name, f"SELECT {', '.join(columns)} FROM {from_clause}"
        )
