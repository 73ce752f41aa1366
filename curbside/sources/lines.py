"""Read and write directories of UTF-8 JSON Lines files, with one event per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from curbside.sources.files import create_landing_reader


def _extract_payloads(lines: DataFrame) -> DataFrame:
    return lines.filter(trim("value") != "").select(col("value").alias("payload"))


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read lines verbatim into `payload`, skipping those that are empty or contain only spaces."""
    return _extract_payloads(spark.read.text(directory))


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Like `read_lines`, but as a stream that processes each file once."""
    return _extract_payloads(create_landing_reader(spark).text(directory))


def append_lines(df: DataFrame, column: str, directory: str) -> None:
    """Append text files to `directory`, with one line per value of `column`."""
    df.select(column).write.mode("append").text(directory)
