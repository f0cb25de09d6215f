"""Catalog registration of stored tables and report views.

Tables are external Parquet tables over the lake folders, partitioned as
stored; registration is idempotent (``IF NOT EXISTS``) and partitions written
by jobs become visible through ``RECOVER PARTITIONS``. Reports are registered
as views named after the report, so ad hoc SQL can join tables and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ddl_columns(schema: StructType, partitions) -> str:
    parts = []
    for f in schema.fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString()}")
    for p in partitions:
        if p.name not in schema.fieldNames():
            parts.append(f"`{p.name}` {p.dataType.simpleString()}")
    return ", ".join(parts)


def _bare_path(path: str) -> str:
    """The path without the scheme of local files, which the catalog adds."""
    return "/" + path.removeprefix("file:").strip("/")


def register_table(
    spark: SparkSession, db: str, name: str, path: str, schema: StructType, partitions
) -> None:
    """Create ``db.name`` over ``path``, partitioned by ``partitions`` (StructFields).

    A table registered over the same path stays; one over another path is
    registered anew. Its files stay, as the tables are external.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    if spark.catalog.tableExists(f"{db}.{name}"):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").where("col_name = 'Location'").first()
        if details is None or _bare_path(details["data_type"]) != _bare_path(path):
            spark.sql(f"DROP TABLE `{db}`.`{name}`")
    cols = _ddl_columns(schema, partitions)
    by = ", ".join(f"`{p.name}`" for p in partitions)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` ({cols}) USING parquet "
        f"PARTITIONED BY ({by}) LOCATION '{path}'"
    )


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Make partitions written since registration visible, and forget those without a folder."""
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")


def remove_partitions(spark: SparkSession, table: str, by: str, dates) -> None:
    """Overwrite partitions of a registered table with nothing, so that they vanish from storage and catalog."""
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name != by)
    for date in dates:
        value = "null" if date is None else f"DATE'{date.isoformat()}'"
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{by}` = {value}) SELECT {nulls} WHERE false")
    recover_partitions(spark, table)


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Create or replace one temporary view per report."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def query_views(spark: SparkSession, sql: str) -> DataFrame:
    """Run ad hoc SQL over the registered tables and report views."""
    return spark.sql(sql)
