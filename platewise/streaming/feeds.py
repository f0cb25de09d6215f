"""Streaming sources over landing folders, and the loop that runs a stream to the end."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landing_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1
) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream, oldest files first.

    ``files_per_trigger`` bounds how many files one micro-batch takes; with one
    file per ingest date, 1 delivers one date per micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(path)
    )


def run_to_end(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], name: str
) -> None:
    """Process everything available now, batch by batch, then stop.

    Progress is checkpointed after every micro-batch, so running again
    resumes after the last committed batch.
    """
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
