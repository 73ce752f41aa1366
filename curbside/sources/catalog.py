"""Catalog registration and governance tags for tables and views.

Every table is registered as external, so no statement here can delete data.
"""

import hashlib
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.functions.days import NULL_DATE_PARTITION
from curbside.functions.text import sql_literal
from curbside.sources import files
from curbside.sources.versioned import TableVersion, VersionedTable


@dataclass(frozen=True)
class Tags:
    """Governance tags for a table or view, stored as table properties."""

    domain: str | None = None
    layer: str | None = None
    owner_team: str | None = None
    sensitivity: str | None = None

    def properties(self) -> dict[str, str]:
        return {
            name: value for name, value in asdict(self).items() if value is not None
        }


UNTAGGED = Tags()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _format_key_value_clause(keyword: str, values: Mapping[str, str]) -> str:
    pairs = ", ".join(" = ".join(map(sql_literal, pair)) for pair in values.items())
    return f"{keyword} ({pairs})" if values else ""


class Catalog:
    """A database in the session catalog. Republishing a name points it at the new data."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self._location = location
        location_clause = f"LOCATION {sql_literal(location)}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
        )

    def full_name(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def tags(self, name: str) -> Tags:
        properties = self._properties(name)
        return Tags(**{tag.name: properties.get(tag.name) for tag in fields(Tags)})

    def publish_view(self, name: str, query: str, tags: Tags = UNTAGGED) -> str:
        view = self.full_name(name)
        properties_clause = _format_key_value_clause("TBLPROPERTIES", tags.properties())
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} {properties_clause} AS {query}")
        return view

    def publish_files(
        self, name: str, path: str, schema: StructType, tags: Tags = UNTAGGED
    ) -> str:
        """Register the files at `path` as an external table and return its qualified name."""
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        table = self.full_name(name)
        location_clause = (
            f"LOCATION {sql_literal(files.qualify_path(self.spark, path))}"
        )
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
        else:
            columns_ddl = schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {table} ({columns_ddl}) USING parquet {location_clause}"
            )
        self.tag(table, tags)
        return table

    def publish_table(
        self, name: str, source: VersionedTable, tags: Tags = UNTAGGED
    ) -> str:
        """Atomically point a view at the current version of `source`; return its qualified name."""
        version = source.version()
        select_list = ", ".join(StructType.fromJson(version.schema).names)
        table = self.register_version(name, source, version)
        return self.publish_view(name, f"SELECT {select_list} FROM {table}", tags)

    def register_version(
        self, name: str, source: VersionedTable, version: TableVersion
    ) -> str:
        paths = {
            value: f"{source.path}/{subdir}"
            for value, subdir in version.folders.items()
        }
        schema = StructType.fromJson(version.schema)
        return self.register(name, schema, source.partition_column, paths)

    def register(
        self,
        name: str,
        schema: StructType,
        partition_column: str | None,
        paths: Mapping[str, str],
        file_format: str = "parquet",
    ) -> str:
        """Register a backing table over exactly `paths` for view `name`; return its qualified name.

        Backing tables are numbered sequentially. The previous one is retained for the view's
        active readers, and older ones are dropped.
        """
        digest = hashlib.sha256(repr(sorted(paths.items())).encode()).hexdigest()[:12]
        show_tables_sql = (
            f"SHOW TABLES IN {_quote_identifier(self.database)} LIKE '{name}__*'"
        )
        candidates = (
            row.tableName for row in self.spark.sql(show_tables_sql).collect()
        )
        backing_tables = sorted(
            t for t in candidates if re.fullmatch(rf"{name}__\d{{9}}", t)
        )
        if (
            backing_tables
            and self._properties(backing_tables[-1]).get("folders") == digest
        ):
            return self.full_name(backing_tables[-1])

        next_version = (
            int(backing_tables[-1].rpartition("_")[2]) + 1 if backing_tables else 1
        )
        table = self.full_name(f"{name}__{next_version:09}")
        partition_clause = ""
        location = f"{self._location}/no_files"
        files.make_folder(self.spark, location)
        if partition_column:
            partition_clause = f"PARTITIONED BY ({partition_column})"
        elif paths:
            (location,) = paths.values()
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING {file_format} {partition_clause}"
            f" LOCATION {sql_literal(location)}"
        )
        if partition_column and paths:
            partition_specs = " ".join(
                f"PARTITION ({partition_column} = {'null' if key == NULL_DATE_PARTITION else sql_literal(key)})"
                f" LOCATION {sql_literal(path)}"
                for key, path in paths.items()
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (folders = '{digest}')")
        for stale_table in backing_tables[:-1]:
            self.spark.sql(f"DROP TABLE {self.full_name(stale_table)}")
        return table

    def tag(self, table: str, tags: Tags) -> None:
        """Set `tags` as table properties. `table` must be a qualified name."""
        if tags != UNTAGGED:
            self.spark.sql(
                f"ALTER TABLE {table} SET {_format_key_value_clause('TBLPROPERTIES', tags.properties())}"
            )

    def _properties(self, name: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(name)}").collect()
        )
