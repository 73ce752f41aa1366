"""Input table readers. Each table is a Parquet file or directory named `<table>.parquet`."""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.schemas import INPUT_SCHEMAS
from curbside.session import run_concurrently
from curbside.sources import files


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    # Fail fast: a glob with no matches would be treated as a stream that has no files yet.
    if not files.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    reader = files.create_landing_reader(spark).schema(INPUT_SCHEMAS[name])
    # File streams reject a single-file path but accept a glob that matches one.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def require_columns(name: str, actual_schema: StructType) -> None:
    """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"expected {field.dataType.simpleString()}"
        for field in INPUT_SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def validate_table_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Validate input files against their declared schemas, as missing columns would read as null.

    Tables that have no files yet are skipped.
    """

    def validate_table(name: str) -> None:
        if not read_table(spark, data_dir, name).inputFiles():
            return
        try:
            df = spark.read.option("mergeSchema", True).parquet(
                table_path(data_dir, name)
            )
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise SchemaMismatchError(
                f"{name}: its files disagree on a column's type"
            ) from error
        require_columns(name, df.schema)

    run_concurrently(spark, *(partial(validate_table, name) for name in names))
