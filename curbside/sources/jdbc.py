"""JDBC access to the operational database. The driver JAR must be on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import TimestampType

from curbside.functions.times import to_utc_ntz
from curbside.schemas import OPERATIONAL_SCHEMAS
from curbside.sources.inputs import require_columns


def build_key_range_predicates(key_column: str, num_partitions: int) -> list[str]:
    """Build predicates that split a table into `num_partitions` equal ranges of its UUID key.

    The first and last ranges are unbounded, so every key falls into exactly one range.
    """
    boundaries = [
        UUID(int=(index << 128) // num_partitions) for index in range(1, num_partitions)
    ]
    lower_bounds = [
        "1 = 1",
        *(f"{key_column} >= '{boundary}'" for boundary in boundaries),
    ]
    upper_bounds = [
        *(f"{key_column} < '{boundary}'" for boundary in boundaries),
        "1 = 1",
    ]
    return [f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)]


@dataclass(frozen=True)
class Database:
    """JDBC settings for the operational database. `connections` limits parallelism per table."""

    url: str
    namespace: str | None = None
    connections: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table in its replica's schema: UTC timestamps, `is_deleted` false by default."""
        schema = OPERATIONAL_SCHEMAS[name]
        df = spark.read.jdbc(
            self.url,
            self._full_name(name),
            predicates=build_key_range_predicates(schema.names[0], self.connections),
            properties={"fetchsize": "10000", **self.properties},
        )
        df = df.toDF(*(column.lower() for column in df.columns))
        tz_aware_columns = [
            column.name for column in df.schema if column.dataType == TimestampType()
        ]
        df = df.withColumns({column: to_utc_ntz(column) for column in tz_aware_columns})
        if "is_deleted" not in df.columns:
            df = df.withColumn("is_deleted", lit(False))
        require_columns(name, df.schema)
        return df.select(*schema.names)

    def append(self, df: DataFrame, name: str) -> None:
        """Insert rows into an operational table, matching columns by name."""
        writer = df.write.mode("append").option("numPartitions", self.connections)
        writer.jdbc(self.url, self._full_name(name), properties=dict(self.properties))

    def _full_name(self, name: str) -> str:
        return f"{self.namespace}.{name}" if self.namespace else name
