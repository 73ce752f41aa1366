"""Versioned Parquet tables with atomic full-table and partition overwrites.

Overwriting a Parquet directory in place deletes the old data before the new data is committed.
Instead, each write goes to a new directory, and a manifest written last lists the current ones. A
failure at any point leaves the previous version readable. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.functions.days import parse_partition_value
from curbside.session import create_empty_df
from curbside.sources import files


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version: its schema, partition directories and source position."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    position: Any = None


@dataclass(frozen=True)
class VersionedTable:
    """A table at `path`, with optional Hive-style partitioning by `partition_column`.

    The partition column is usually a date. Within a partition, files are sorted by `order`.
    """

    spark: SparkSession
    path: str
    partition_column: str | None = None
    order: Sequence[str] = ()

    def version(self) -> TableVersion:
        """Return the current version. Version 0 means the table does not exist yet."""
        return self._load(self._current_number())

    def exists(self) -> bool:
        return files.exists(self.spark, self._version_file(1))

    def declare(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(TableVersion(1, schema.jsonValue()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        return self.read_version(self.version(), partitions)

    def read_version(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        selected_partitions = (
            version.folders
            if partitions is None
            else version.folders.keys() & partitions
        )
        paths = sorted(
            f"{self.path}/{version.folders[value]}" for value in selected_partitions
        )
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        position: Any = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> "VersionedTable":
        """Overwrite the table with `df`, or only `partitions`, which must cover all its rows.

        A listed partition with no rows is dropped. `position` is committed atomically with the
        data so that replayed batches can be detected. `check` validates the written data and
        can raise to abort the commit.
        """
        current = self.version()
        staged = TableVersion(
            current.number + 1, df.schema.jsonValue(), self._write(df)
        )
        if partitions is not None and (
            unexpected_partitions := staged.folders.keys() - partitions
        ):
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        if check:
            check(self.read_version(staged))
        replaced = current.folders if partitions is None else partitions
        unchanged = {
            value: folder
            for value, folder in current.folders.items()
            if value not in replaced
        }
        self._commit(
            TableVersion(
                staged.number, staged.schema, unchanged | staged.folders, position
            )
        )
        return self

    def superseded_folders(self) -> list[str]:
        """List directories used only by older versions, safe to delete once no reader needs them."""
        current = self.version()
        older_versions = map(self._load, range(1, current.number))
        older_folders = {
            folder for version in older_versions for folder in version.folders.values()
        }
        return sorted(
            f"{self.path}/{folder}"
            for folder in older_folders - {*current.folders.values()}
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new directory and return the relative path of each partition."""
        write_dir = f"write=w{uuid.uuid4().hex[:16]}"
        column = self.partition_column
        target_path = f"{self.path}/{write_dir}"
        if column is None:
            df.write.parquet(target_path)
            return {"all": write_dir}
        sorted_df = df.hint("rebalance", column).sortWithinPartitions(
            column, *self.order
        )
        sorted_df.write.partitionBy(column).parquet(target_path)
        partition_dirs = files.list_data_entries(self.spark, target_path)
        return {
            parse_partition_value(name): f"{write_dir}/{name}"
            for name in partition_dirs
        }

    def _load(self, number: int) -> TableVersion:
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _commit(self, version: TableVersion) -> None:
        manifest = json.dumps(asdict(version))
        files.write_text_atomically(
            self.spark, self._version_file(version.number), manifest
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number}.json"

    def _current_number(self) -> int:
        """Binary search for the latest version, as streams create too many to list per batch."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
