"""Tables that store each load in a numbered directory and are compacted periodically.

A table consists of its compacted data plus all later loads. Streams read from the loads directory.
Once a load has been compacted and consumed by every stream, it is never read again and may be
expired.

Parquet data skipping doesn't work on TIMESTAMP_NTZ, so files of readings also store `event_day`.
It is not part of the table schema, and is null only in files that were written without it.
"""

from datetime import date
from itertools import count, takewhile
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from curbside.functions.days import collect_distinct_days
from curbside.functions.times import EPOCH, day_of
from curbside.operators.offsets import count_missing_offsets
from curbside.operators.rows import union_by_name
from curbside.schemas import DATE, LONG, extend_schema
from curbside.session import create_empty_df
from curbside.sources import files
from curbside.sources.appended import create_append_writer
from curbside.sources.catalog import Catalog, Tags
from curbside.sources.versioned import VersionedTable


class CompactionDataLossError(RuntimeError):
    """Raised when compaction output is missing a (topic, partition, offset) key from its input."""


class LoadedTable:
    """A table of rows keyed by message offset. Compaction partitions them by `partition`."""

    def __init__(
        self,
        compacted: VersionedTable,
        partition: Column,
        loads_path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self.spark = compacted.spark
        self.compacted = compacted
        self.loads_path = loads_path
        self.schema = schema.toNullable()
        self.file_format = file_format
        self._partition = partition.alias(compacted.partition_column)
        self._publishing = Lock()
        files.make_folder(self.spark, loads_path)

    def read(
        self, partitions: set[str] | None = None, day: date | None = None
    ) -> DataFrame:
        """Read the table. Pruning by `partitions` or event `day` may still return other rows."""
        return union_by_name(self.parts(partitions, day))

    def parts(
        self, partitions: set[str] | None = None, day: date | None = None
    ) -> list[DataFrame]:
        """Return the DataFrames that `read` unions: the compacted data, if any, and later loads."""
        version = self.compacted.version()
        if version.position is None:
            return [self.loaded_after(0, day)]
        compacted_df = self._from_files(
            self.compacted.read_version(version, partitions), day
        )
        return [compacted_df, self.loaded_after(version.position, day)]

    def additions(self) -> DataFrame:
        """Read the loads as a stream that is unaffected by compaction."""
        reader = files.create_stream_reader(self.spark).schema(
            extend_schema(self.schema, load_id=LONG)
        )
        return reader.format(self.file_format).load(self.loads_path).drop("load_id")

    def loaded_after(self, load_id: int, day: date | None = None) -> DataFrame:
        return self._read_loads(self._loads_after(load_id), day)

    def compacted_load(self) -> int:
        """Return the ID of the last compacted load, or 0 if nothing has been compacted."""
        return self.compacted.version().position or 0

    def newest_load(self) -> int:
        """Return the ID of the latest fully written load."""
        compacted_id = self.compacted_load()
        return max(self._loads_after(compacted_id, "_SUCCESS"), default=compacted_id)

    def compact(self, drop_copies: bool = True) -> None:
        """Merge new loads into the compacted table, rewriting only the affected partitions.

        The output is committed only after it is read back and verified to contain every offset.
        """
        compacted_id = self.compacted_load()
        latest_id = self.newest_load()
        new_df = self._read_loads(range(compacted_id + 1, latest_id + 1)).select(
            "*", self._partition
        )
        self.compacted.declare(new_df.schema)
        if latest_id == compacted_id:
            return
        affected_partitions = collect_distinct_days(
            new_df, self.compacted.partition_column
        )
        input_df = (
            self.compacted.read(affected_partitions)
            .select(*new_df.columns)
            .unionByName(new_df)
        )

        def validate_offsets(written_df: DataFrame) -> None:
            if missing_count := count_missing_offsets(input_df, written_df):
                raise CompactionDataLossError(
                    f"Compaction would lose {missing_count} coordinates"
                )

        output_df = input_df.distinct() if drop_copies else input_df
        self.compacted.replace(
            self._for_files(output_df), affected_partitions, latest_id, validate_offsets
        )

    def publish(self, catalog: Catalog, name: str, tags: Tags) -> str:
        """Publish the table as a view over its compacted data, if any, and later loads."""
        select_list = ", ".join(self.schema.names)
        schema = extend_schema(self.schema, load_id=LONG)
        with self._publishing:
            version = self.compacted.version()
            load_paths = {
                str(n): self._folder(n)
                for n in self._loads_after(version.position or 0)
            }
            tables = [
                catalog.register(
                    f"{name}_loads", schema, "load_id", load_paths, self.file_format
                )
            ]
            if version.position:
                tables.append(catalog.register_version(name, self.compacted, version))
            query = " UNION ALL ".join(
                f"SELECT {select_list} FROM {table}" for table in tables
            )
            return catalog.publish_view(name, query, tags)

    def _add_to_load(self, load_id: int, df: DataFrame) -> None:
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        create_append_writer(self._for_files(typed_df)).format(self.file_format).save(
            self._folder(load_id)
        )

    def _for_files(self, df: DataFrame) -> DataFrame:
        if "event_ts" not in self.schema.names:
            return df
        return df.withColumn(
            "event_day", coalesce(day_of("event_ts"), lit(EPOCH.date()))
        )

    def _from_files(self, df: DataFrame, day: date | None) -> DataFrame:
        if day and "event_day" in df.columns:
            df = df.filter((col("event_day") == day) | col("event_day").isNull())
        return df.select(*self.schema.names)

    def _folder(self, load_id: int) -> str:
        return f"{self.loads_path}/load_id={load_id}"

    def _loads_after(self, load_id: int, marker_file: str = "") -> list[int]:
        """Return load IDs after `load_id`. IDs are contiguous, so older loads aren't listed."""

        def load_exists(candidate_id: int) -> bool:
            return files.exists(
                self.spark, f"{self._folder(candidate_id)}/{marker_file}"
            )

        return list(takewhile(load_exists, count(load_id + 1)))

    def _read_loads(
        self, load_ids: range | list[int], day: date | None = None
    ) -> DataFrame:
        if not load_ids:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(extend_schema(self.schema, event_day=DATE))
        load_paths = [self._folder(load_id) for load_id in load_ids]
        return self._from_files(reader.format(self.file_format).load(load_paths), day)
