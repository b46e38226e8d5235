"""Sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.sources.tables import SCHEMAS


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output table."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


def export_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet export files of ``table`` landing in ``folder``.

    ``file_glob`` selects the table's files when several exports share the
    folder; ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Processes everything available now, then stops; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replaces exactly the partitions present in ``df`` (a keyed upsert for one-row-per-key tables)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
