"""Delivered CSV files read into the raw row shape (and written back out, for replays).

A feed folder holds ``<feed>/ingest_dt=YYYY-MM-DD/*.csv``. Files differ in header layout
(case, spaces, order, aliases, quoting), so fields are read by position and given their
names by each file's own header. Records end at LF or CRLF, and either may stand inside a
quoted field. Values keep their white space exactly: an empty unquoted field is NULL, a
quoted one ''. Short records end in NULLs, surplus fields are dropped and empty lines skipped.

Spark reads each file in one task, as a quoted line break can only be told from the end
of a record by all text before it. If a quoted last field ends in a carriage return,
that is taken for part of the line's end.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platewise.functions.parsing import normalize_name
from platewise.operators.headers import normalized
from platewise.sources.raw import ITEM_CSV_COLUMNS, OPTION_CSV_COLUMNS

FEED_COLUMNS = {"order_items": ITEM_CSV_COLUMNS, "order_item_options": OPTION_CSV_COLUMNS}

# Stands for a quoted empty field until it is told from a missing value.
_QUOTED_EMPTY = "\x00"


def header_names(header) -> Column:
    """The names of a header line as an array, without quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), header), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return F.transform(
        fields, lambda name: F.when(name.startswith('"'), F.replace(F.regexp_replace(name, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(name)
    )


def _located(df: DataFrame, root: str) -> DataFrame:
    """``df`` with each row's ``file_path`` below ``root``."""
    folder = root.split("://")[-1].removeprefix("file:").rstrip("/") + "/"
    return df.withColumn("file_path", F.substring_index(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), folder, -1))


def delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of a folder of delivered files: ``file_path, feed, ingest_dt, header``.

    ``header`` lists the names of the file's first line, parted by commas. Files without any
    text are not listed.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(root).where("_metadata.file_block_start = 0")
    lines = _located(lines, root).select("file_path", F.regexp_replace("value", r"\r\z", "").alias("line"), F.monotonically_increasing_id().alias("at"))
    first = lines.where("line != ''").groupBy("file_path").agg(F.min_by("line", "at").alias("line"))
    return first.select(
        "file_path",
        F.substring_index("file_path", "/", 1).alias("feed"),
        F.to_date(F.regexp_extract("file_path", r"ingest_dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("ingest_dt"),
        F.array_join(header_names(F.col("line")), ",").alias("header"),
    )


def names_differ(names: Column) -> Column:
    """True if no two names are equal after normalisation."""
    return F.size(F.array_distinct(F.transform(names, normalize_name))) == F.size(names)


def read_batch(
    spark: SparkSession, root: str, feed: str, manifest: DataFrame, ingest_dt=None
) -> DataFrame:
    """Rows of every delivered file of ``feed`` (one ingest date, or all) in the raw row shape.

    ``manifest`` lists the delivered files (``file_path, feed, ingest_dt,
    header``) with paths relative to ``root``. Returns ``ingest_dt``,
    ``file_path`` and the feed's CSV columns as text; a column a file's header
    lacks is NULL for that file's rows. Files whose header names a column twice
    are left out; the header check reports them.
    """
    files = manifest.where(F.col("feed") == feed)
    if ingest_dt is not None:
        files = files.where(F.col("ingest_dt") == F.lit(ingest_dt))
    names = header_names(F.col("header"))
    files = files.where(names_differ(names)).select("file_path", "ingest_dt", F.transform(names, normalize_name).alias("names"))
    found = files.agg(F.max(F.size("names")), F.collect_set(F.regexp_extract("file_path", r"^(.*?)/?ingest_dt=", 1))).first()
    if found[0] is None:
        return empty_batch(spark, feed)
    root = root.rstrip("/")
    folders = [f"{root}/{folder}" for folder in sorted(found[1])]
    _require_files(spark, root, folders, files)

    wanted = FEED_COLUMNS[feed]
    places = [F.array_position("names", name).cast("int").alias(f"at_{name}") for name in wanted]
    fields = [f"_{i}" for i in range(found[0])]
    schema = StructType([StructField(name, StringType(), True) for name in fields])
    reader = spark.read.schema(schema).option("header", True).option("multiLine", True).option("lineSep", "\n").option("recursiveFileLookup", True)
    reader = reader.option("escape", '"').option("emptyValue", _QUOTED_EMPTY).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    rows = _located(reader.csv(folders), root)
    empty_line = (F.col("_0") == "\r") & F.coalesce(*fields[1:], F.lit(None)).isNull()
    rows = rows.where(~F.coalesce(empty_line, F.lit(False))).select("file_path", _without_carriage_return(F.array(*fields)).alias("values"))
    rows = rows.join(files.select("file_path", "ingest_dt", *places), "file_path")
    return rows.select("ingest_dt", "file_path", *[_field(F.get("values", F.col(f"at_{name}") - 1)).alias(name) for name in wanted])


def _field(value: Column) -> Column:
    return F.when(value == _QUOTED_EMPTY, F.lit("")).otherwise(value)


def _without_carriage_return(values: Column) -> Column:
    """The fields of a record, its last one without the carriage return of a CRLF."""
    last = F.array_size(values) - F.coalesce(F.array_position(F.transform(F.reverse(values), lambda v: v.isNotNull()), True), F.lit(0))
    stripped = F.nullif(F.regexp_replace(F.get(values, last.cast("int")), r"\r\z", ""), F.lit(""))
    return F.transform(values, lambda value, i: F.when(i == last, stripped).otherwise(value))


def _require_files(spark: SparkSession, root: str, folders: list[str], files: DataFrame) -> None:
    """Fail if a listed file does not exist."""
    present = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    missing = files.join(_located(present, root).select("file_path"), "file_path", "left_anti").select("file_path").take(10)
    if missing:
        raise AnalysisException(f"delivered files are missing: {[row[0] for row in missing]}")


def empty_batch(spark: SparkSession, feed: str) -> DataFrame:
    """A typed empty frame in the raw row shape of ``feed``."""
    columns = ", ".join(f"{name} string" for name in ["file_path", *FEED_COLUMNS[feed]])
    return spark.createDataFrame([], f"ingest_dt date, {columns}")


def read_optional_batch(
    spark: SparkSession, root: str, feed: str, manifest: DataFrame, ingest_dt=None
) -> DataFrame:
    """As ``read_batch``, but a feed with no files or no folder is a typed empty frame.

    A listed file that is missing from an existing feed folder is an error.
    """
    try:
        return read_batch(spark, root, feed, manifest, ingest_dt)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return empty_batch(spark, feed)
        raise


def write_batch(rows: DataFrame, manifest: DataFrame, root: str, feed: str) -> DataFrame:
    """Write raw rows back out as headered CSV drops, each file in its original header layout.

    Layout ``i`` goes under ``<root>/layout-<i>/<feed>/ingest_dt=YYYY-MM-DD/``.
    Returns the manifest of the written files (``file_path`` relative to
    ``root``, ``feed``, ``ingest_dt``, ``header``), ready for ``read_batch``.
    """
    spark = rows.sparkSession
    root = root.rstrip("/")
    files = manifest.where(F.col("feed") == feed)
    layouts = [r["header"] for r in files.select("header").distinct().orderBy("header").collect()]
    written = []
    for i, header in enumerate(layouts):
        raw_names = header.split(",")
        chosen = rows.join(files.where(F.col("header") == header).select("file_path"), "file_path")
        base = f"{root}/layout-{i}/{feed}"
        (
            chosen.select("ingest_dt", *[F.col(normalized(n)).alias(n) for n in raw_names])
            .repartition("ingest_dt")
            .write.mode("overwrite")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .partitionBy("ingest_dt")
            .csv(base)
        )
        listed = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true")
            .load(base)
            .select("path")
        )
        written.append(
            listed.select(
                F.substring_index("path", root.split("://")[-1] + "/", -1).alias("file_path"),
                F.lit(feed).alias("feed"),
                F.to_date(F.regexp_extract("path", r"ingest_dt=([0-9-]{10})", 1)).alias("ingest_dt"),
                F.lit(header).alias("header"),
            )
        )
    out = written[0]
    for more in written[1:]:
        out = out.unionByName(more)
    return out
