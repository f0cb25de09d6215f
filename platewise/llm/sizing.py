"""Stored tables whose size is measured before Spark decides how to read and join them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.sources.lake import checkpointed

BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 50_000
TASKS_PER_CORE = 4
PARTITIONS_PER_TASK = 8


def merged(df: DataFrame) -> DataFrame:
    """The rows of a shuffled table in fewer partitions, before they go to Python or to files.

    Each Python process and each file costs a fixed time, however few rows it gets. A
    task works through its partitions one after the other, so it needs no more memory.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, partitions // PARTITIONS_PER_TASK))


def stored(df: DataFrame) -> tuple[DataFrame, int]:
    """A checkpointed copy and its number of rows.

    Its files are read together: by one task for each core, or more if a task would
    get too many rows.
    """
    df, cores = checkpointed(merged(df)), df.sparkSession.sparkContext.defaultParallelism
    rows = df.coalesce(cores).count()
    return df.coalesce(max(cores, rows // ROWS_PER_TASK)), rows


def join_measured(large: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS, at_most: int | None = None) -> DataFrame:
    """Join ``large`` with ``small``: broadcast up to ``max_rows`` rows, else shuffled.

    Unless the caller knows that ``small`` has ``at_most`` so many rows, a stored copy is
    counted. Storing the small side puts both shuffles of a large join directly below
    it, so adaptive execution can split a hot key.
    """
    if at_most is not None and at_most <= max_rows:
        return large.join(F.broadcast(small), on, how)
    small, rows = stored(small)
    return large.join(F.broadcast(small) if rows <= max_rows else small, on, how)
