"""File stream readers and Hadoop FileSystem helpers for any file system that Spark supports."""

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that splits backfills into resumable batches of 1 TiB.

    It tracks one week of processed file names, which is enough if files are written in time order.
    """
    return spark.readStream.option("maxBytesPerTrigger", 2**40)


def create_landing_reader(spark: SparkSession) -> DataStreamReader:
    """Like `create_stream_reader`, for landing directories that other systems copy files into.

    Such files can have any modification time, so it tracks every processed file to skip none.
    """
    return create_stream_reader(spark).option("maxFileAge", "36500d")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source_path = _resolve(spark, path)
    if not fs.rename(source_path, _resolve(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def list_data_entries(spark: SparkSession, directory: str) -> list[str]:
    """List the names in a directory, excluding hidden and metadata entries that Spark ignores."""
    fs, hadoop_path = _resolve(spark, directory)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file by renaming a temporary file, so readers never see a partial write."""
    fs, target_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
