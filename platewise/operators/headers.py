"""Header checks for delivered CSV files.

The manifest of delivered files (one row per file, with its raw header line)
decides which batches may load: every header is normalised the way column
names are, the loyalty alias is resolved, and required names are checked.
An order-items batch (one ingest date) loads only if all of its files pass;
a bad options file is skipped on its own.

The same rules are offered for DataFrames read straight from CSV
(``normalize_columns`` and friends), where they run on ``df.columns`` on the
driver and start no Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.functions.parsing import normalize_name
from platewise.schemas import (
    ITEMS_FEED,
    LOYALTY_ALIAS,
    LOYALTY_COLUMN,
    OPTIONS_FEED,
    REQUIRED_COLUMNS,
)


class MissingColumnsError(ValueError):
    """A batch lacks required columns; the message names them."""

    def __init__(self, missing, found=None, where=""):
        self.missing = list(missing)
        self.found = list(found) if found is not None else None
        text = f"missing required columns {self.missing}"
        if where:
            text = f"{where}: {text}"
        if self.found is not None:
            text += f"; found {self.found}"
        super().__init__(text)


def _literal_array(names) -> Column:
    return F.array(*[F.lit(n) for n in names])


def _aliased(names: Column) -> Column:
    """Apply the loyalty alias, unless the file already has the full name."""
    renamed = F.transform(
        names, lambda x: F.when(x == LOYALTY_ALIAS, F.lit(LOYALTY_COLUMN)).otherwise(x)
    )
    return F.when(F.array_contains(names, LOYALTY_COLUMN), names).otherwise(renamed)


def _missing(names: Column, feed: Column) -> Column:
    aliased = _aliased(names)
    branches = None
    for feed_name, required in REQUIRED_COLUMNS.items():
        missing = F.filter(_literal_array(required), lambda r: ~F.array_contains(aliased, r))
        branches = (F.when if branches is None else branches.when)(feed == feed_name, missing)
    return branches.otherwise(F.array().cast("array<string>"))


def _duplicates(names: Column) -> Column:
    repeated = F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1)
    return F.array_sort(F.array_distinct(repeated))


def feed_header_check(files: DataFrame) -> DataFrame:
    """Check every delivered file's header and decide which batches are accepted.

    ``files`` has ``file_path, feed, ingest_dt, header``. Returns one row per file
    with ``normalized_columns`` (header order), ``missing_columns`` (required names
    absent after aliasing, in required order), ``duplicate_columns`` (ascending),
    ``file_ok`` and ``batch_accepted``: for order items all files of the same
    ingest date must be ok; for options each file stands alone.
    """
    names = F.transform(F.split(F.col("header"), ","), normalize_name)
    checked = (
        files.select("file_path", "feed", "ingest_dt", names.alias("normalized_columns"))
        .withColumn("missing_columns", _missing(F.col("normalized_columns"), F.col("feed")))
        .withColumn("duplicate_columns", _duplicates(F.col("normalized_columns")))
        .withColumn(
            "file_ok",
            (F.size("missing_columns") == 0) & (F.size("duplicate_columns") == 0),
        )
    )
    batch = Window.partitionBy("feed", "ingest_dt")
    accepted = F.when(
        F.col("feed") == ITEMS_FEED, F.bool_and("file_ok").over(batch)
    ).otherwise(F.col("file_ok"))
    return checked.withColumn("batch_accepted", accepted)


def file_rules(check: DataFrame) -> DataFrame:
    """Per file: whether it passed, whether its batch loads, and which loyalty header it has."""
    return check.select(
        "file_path",
        "feed",
        "ingest_dt",
        "file_ok",
        "batch_accepted",
        F.array_contains("normalized_columns", LOYALTY_COLUMN).alias("has_loyalty_column"),
        F.col("missing_columns"),
    )


def rejected_item_batches(check: DataFrame) -> DataFrame:
    """Item ingest dates that may not load, with every missing and duplicate name."""
    return (
        check.where((F.col("feed") == ITEMS_FEED) & ~F.col("batch_accepted"))
        .groupBy("ingest_dt")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("missing_columns")))).alias(
                "missing_columns"
            ),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("duplicate_columns")))).alias(
                "duplicate_columns"
            ),
        )
    )


# DataFrame-level header rules for feeds read straight from CSV.


def normalized(name: str) -> str:
    """One header name as a column name: trimmed, lower-cased, spaces to '_'."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by ``normalized``; fails if two names collide."""
    names = [normalized(c) for c in df.columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"columns collide after normalisation: {repeated}")
    return df.toDF(*names)


def resolve_aliases(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename alias columns to their full names; an exact full name always wins."""
    aliases = aliases if aliases is not None else {LOYALTY_ALIAS: LOYALTY_COLUMN}
    renames = {a: full for a, full in aliases.items() if a in df.columns and full not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, names, where: str = "", show_found: bool = False) -> DataFrame:
    """Fail naming every required column that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(missing, df.columns if show_found else None, where)
    return df


def fill_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks as a typed NULL."""
    extra = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(extra) if extra else df


def drop_incomplete_feed(df: DataFrame, schema: StructType, required=None) -> DataFrame:
    """Treat a feed lacking any required column as empty, keeping the typed shape."""
    required = required if required is not None else REQUIRED_COLUMNS[OPTIONS_FEED]
    if all(n in df.columns for n in required):
        return df
    empty = fill_missing_columns(df, schema).select(*[f.name for f in schema.fields])
    return empty.where(F.lit(False))
