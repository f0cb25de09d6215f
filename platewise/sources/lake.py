"""Date-partitioned Parquet storage for silver and gold tables.

Every table lives under a lake root. The root comes from the session setting
``platewise.lake``; if that is unset, from ``spark.checkpoint.dir`` (the shared
folder the cluster names for reliable storage). Only a local-mode session with
neither setting gets a fresh folder of its own, remembered in the session so
later jobs of that session see the same tables.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

LAKE_SETTING = "platewise.lake"


def lake_root(spark: SparkSession) -> str:
    """The root folder of all stored tables (see the module docstring)."""
    root = spark.conf.get(LAKE_SETTING, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        root = checkpoint.rstrip("/") + "/platewise-lake"
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="platewise-lake-")
    else:
        raise RuntimeError(f"set {LAKE_SETTING} or spark.checkpoint.dir to a shared folder")
    spark.conf.set(LAKE_SETTING, root)
    return root


def lake_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([lake_root(spark), *parts])


def source_area(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A lake folder private to one source folder, so different sources never mix."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return lake_path(spark, f"source-{tag}", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the lake root if the cluster names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or lake_path(spark, "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def write_partitions(df: DataFrame, path: str, by=("dt",), dynamic: bool = True) -> None:
    """Write Parquet partitioned by ``by``.

    With ``dynamic`` only the partitions present in ``df`` are replaced; all
    others stay as they are. Rows are rebalanced on the partition columns
    first, so each partition gets few, evenly sized files even when one date
    is much larger than the rest (adaptive execution splits hot partitions).
    """
    by = list(by)
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType, extra_partitions=()) -> DataFrame:
    """Scan a stored table under its declared schema (plus extra partition columns)."""
    fields = list(schema.fields)
    full = StructType(fields + [f for f in extra_partitions])
    return spark.read.schema(full).parquet(path).select(*[f.name for f in full.fields])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


