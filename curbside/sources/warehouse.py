"""Output directory layout for each layer's tables, stream checkpoints and models."""

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.operators.daily import NPS_MEASURES, OPS_METRICS, REVENUE_MEASURES
from curbside.schemas import BRONZE, READING
from curbside.session import get_shared_dir
from curbside.sources import files
from curbside.sources.appended import AppendTable
from curbside.sources.catalog import Catalog
from curbside.sources.gold import DailyTable, TruckReplica
from curbside.sources.lake import Lake
from curbside.sources.merged import OffsetTable
from curbside.sources.versioned import VersionedTable


class Warehouse:
    """The tables stored under `root` and registered in `database`.

    Jobs given the same root resume where they left off. If `root` is omitted, the job starts
    from scratch in a new directory under the session's shared directory. The default database
    name is derived from the root, so a test run never repoints another run's views.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        root = root or f"{get_shared_dir(spark)}/curbside-{uuid.uuid4().hex}"
        self.root = files.qualify_path(spark, str(root))
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"curbside_{digest[:12]}"

        self.trucks = TruckReplica(self.table("truck_replica"))
        self.dailies = [
            DailyTable(name, self.table(name, day_column), measures, self.trucks)
            for name, day_column, measures in (
                ("revenue_daily", "sales_date", REVENUE_MEASURES),
                ("ops_daily", "ops_date", OPS_METRICS),
                ("nps_daily", "review_date", NPS_MEASURES),
            )
        ]
        self.revenue_daily, self.ops_daily, self.nps_daily = self.dailies
        self.scorecard = self.table("exec_scorecard")

    @cached_property
    def bronze(self) -> AppendTable:
        return self.append_table("telemetry_bronze", BRONZE)

    @cached_property
    def silver(self) -> OffsetTable:
        return OffsetTable(self.spark, self.path("telemetry_silver"), READING)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.path("telemetry_lake"))

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.database, self.path("catalog"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return self.path(f"checkpoints/{stream_name}")

    def table(self, name: str, day_column: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), day_column)

    def append_table(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def day_log(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema, "day")

    def snapshot(self, name: str) -> VersionedTable:
        """Return a source table's full snapshot. Its position is the last change it includes."""
        return self.table(f"snapshot/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        return self.table(name).replace(df).read()
