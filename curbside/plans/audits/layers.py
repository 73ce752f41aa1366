"""Read each layer for auditing from a warehouse, or derive it from the input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.operators.changes import ChangeFeed
from curbside.operators.daily import ops_by_day, revenue_by_day
from curbside.operators.rows import filter_known_trucks
from curbside.operators.scorecard import build_scorecard
from curbside.operators.telemetry import from_bronze, with_content
from curbside.plans.gold.scorecard import SCORECARD_INPUTS
from curbside.sources import files
from curbside.sources.inputs import read_table
from curbside.sources.warehouse import Warehouse
from curbside.streaming.replicas import Replica


class LayerReader:
    """Read the layers stored at `output_dir`, or derive them from the input tables if it is None.

    If `truck_id` is set, every layer except the raw messages is filtered to that truck.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        truck_id: str | None = None,
    ):
        if output_dir and not files.exists(spark, output_dir):
            raise FileNotFoundError(f"There is no warehouse at {output_dir}")
        self._spark = spark
        self._data_dir = data_dir
        self._truck_id = truck_id
        self._stored = Warehouse(spark, output_dir) if output_dir else None

    def of_truck(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._truck_id is None
            else df.filter(col("truck_id") == self._truck_id)
        )

    def given(self, table_name: str) -> DataFrame:
        return self.of_truck(read_table(self._spark, self._data_dir, table_name))

    def raw(self) -> DataFrame:
        """Return messages with parsed `content`, from bronze or the input message table."""
        if self._stored:
            return from_bronze(self._stored.bronze.read())
        return with_content(
            read_table(self._spark, self._data_dir, "telemetry_message")
        )

    def readings(self, layer: str = "lake") -> DataFrame:
        if layer not in ("silver", "lake"):
            raise ValueError(f"Readings lie in silver and the lake, not in {layer}")
        if self._stored:
            return self.of_truck(getattr(self._stored, layer).read())
        return self.given("telemetry_reading")

    def replica(self, feed: ChangeFeed) -> DataFrame:
        if self._stored:
            return self.of_truck(Replica(self._stored, feed).read())
        return self.given(feed.table)

    def revenue_daily(self) -> DataFrame:
        if self._stored:
            return self.of_truck(self._stored.revenue_daily.read())
        return filter_known_trucks(
            revenue_by_day(self.given("order_header")), self.given("truck")
        )

    def ops_daily(self) -> DataFrame:
        if self._stored:
            return self.of_truck(self._stored.ops_daily.read())
        return filter_known_trucks(
            ops_by_day(self.given("telemetry_reading")), self.given("truck")
        )

    def scorecard(self, as_of: date) -> DataFrame:
        if self._stored:
            return self.of_truck(self._stored.scorecard.read())
        return build_scorecard(*map(self.given, SCORECARD_INPUTS), as_of)
