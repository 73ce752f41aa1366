"""The telemetry data lake: readings in an open file format, compacted by event date."""

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.times import day_of
from curbside.schemas import READING
from curbside.sources.loaded import LoadedTable
from curbside.sources.versioned import VersionedTable


class Lake(LoadedTable):
    """A telemetry table written by a single stream. Compaction never blocks appends."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        compacted = VersionedTable(spark, f"{path}/compacted", "event_date")
        super().__init__(
            compacted, day_of("event_ts"), f"{path}/loads", READING, file_format
        )

    def append(self, readings: DataFrame, batch_id: int) -> None:
        """Write a batch as load `batch_id + 1`. Replaying a batch adds only the missing rows."""
        readings = readings.select(*READING.names)
        if self._loads_after(batch_id):
            readings = readings.exceptAll(self._read_loads([batch_id + 1]))
        self._add_to_load(batch_id + 1, readings)
