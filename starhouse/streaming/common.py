"""Stream sources and idempotent micro-batch sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starhouse.sources.feeds import FEED_SCHEMAS


def file_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing under ``folder`` (any depth), oldest first, as a stream of ``table`` rows."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def epoch_path(table: str, epoch: int) -> str:
    return f"{table.rstrip('/')}/epoch={epoch}"


def write_epoch(df: DataFrame, table: str, epoch: int) -> None:
    """Write one micro-batch's rows as partition ``epoch``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(epoch_path(table, epoch))


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint location.

    With ``available_now`` the query processes what has landed and stops, which
    suits scheduled runs; otherwise it keeps polling for new files.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_epochs(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All micro-batch partitions of ``table`` (an empty frame before the first batch)."""
    try:
        return spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", epoch bigint")
        raise
