"""Helpers for building small input folders and for comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from curbside.schemas import INPUT_SCHEMAS
from curbside.sources.versioned import TableVersion


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table using the named input table's schema.

    Timestamps and decimals may be passed as strings. Omitted columns are null.
    """
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])

    def cast_value(column: str, value):
        data_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        is_timestamp_string = isinstance(value, str) and pa.types.is_timestamp(
            data_type
        )
        return datetime.fromisoformat(value) if is_timestamp_string else value

    typed_rows = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


class InputFolder:
    """A folder of initially empty input tables. Each call to `add` appends one Parquet file."""

    def __init__(self, path: Path):
        self.path = str(path)
        for table_name in INPUT_SCHEMAS:
            self.add(table_name, [])

    def add(self, table_name: str, rows: Iterable[Mapping] | pa.Table) -> None:
        table_dir = Path(self.path) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
        )
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(table, table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        )


def query_duckdb(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in an input folder and any extra tables."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table_name)
        for table_name, table in extra_tables.items():
            connection.register(table_name, table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))

    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 7) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)


def get_rewritten_partitions(before: TableVersion, after: TableVersion) -> set[str]:
    """Return the partitions that were written or emptied between two table versions."""
    return {
        partition for partition, _ in before.folders.items() ^ after.folders.items()
    }


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
