"""Append-only Parquet tables with insert-only merges.

Merges are idempotent: they check existing keys before appending, so a retry after a failure adds
only the missing rows. Each table supports one writer at a time.
"""

import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from curbside.functions.days import parse_partition_value
from curbside.operators.skew import fits_broadcast
from curbside.session import create_empty_df
from curbside.sources import files


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only its own files.

    By default, all writes share one staging directory and each commits everything in it,
    including the output of completed tasks from an earlier write that was killed.
    """
    attempt_id = secrets.randbelow(2**31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class AppendTable:
    """An append-only Parquet directory with a fixed schema, optionally partitioned by date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.day_column = day_column
        files.make_folder(spark, path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the given date partitions without listing the files of any other partition."""
        names = files.list_data_entries(self.spark, self.path)
        paths = [
            f"{self.path}/{name}"
            for name in names
            if parse_partition_value(name) in days
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def additions(self) -> DataFrame:
        """Read the table as a stream. Each consumer tracks its progress in its own checkpoint."""
        return (
            files.create_stream_reader(self.spark)
            .schema(self.schema)
            .parquet(self.path)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and filling missing columns with null."""
        null_columns = {
            name: lit(None) for name in self.schema.names if name not in df.columns
        }
        df = df.withColumns(null_columns).to(self.schema)
        if self.day_column:
            df = df.hint("rebalance", self.day_column)
        create_append_writer(df).partitionBy(self.day_column or []).parquet(self.path)

    def missing(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return rows whose key is not in the table. Small batches avoid shuffling stored keys."""
        if not files.list_data_entries(self.spark, self.path):
            return df
        existing_keys = self.read().select(*key_columns)
        if fits_broadcast(df.count()):
            existing_keys = existing_keys.join(
                broadcast(df.select(*key_columns)), list(key_columns), "left_semi"
            )
        return df.join(existing_keys, list(key_columns), "left_anti")

    def insert_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not in the table. Existing rows are never updated."""
        self.append(self.missing(df, key_columns))
