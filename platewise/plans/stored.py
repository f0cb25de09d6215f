"""The order fact that reports share: built once for each state of its raw tables.

A report asks for the fact of a folder. The folder's files (paths, sizes and times of
change) and the rules that build the fact give it a name. If a fact of that name is stored,
it is read; else it is built and stored. So reports don't read raw text again, and changed
files or rules never meet an old fact.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import schemas
from platewise.functions import money, parsing
from platewise.operators import conform, headers, orders
from platewise.plans import build
from platewise.schemas import FCT_ORDER
from platewise.sources.lake import read_table, source_area
from platewise.sources.raw import FEED_FILES, ITEM_ROWS, OPTION_ROWS, table_path

_RULES = (schemas, money, parsing, conform, headers, orders, build)


def fact_state(spark: SparkSession, source_dir: str) -> str:
    """A name for what the fact is built from: the files of the raw tables and the rules."""
    paths = [table_path(source_dir, name) for name in (ITEM_ROWS, OPTION_ROWS, FEED_FILES)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    rules = "".join(inspect.getsource(module) for module in _RULES)
    return hashlib.sha256(f"{tuple(seen)}{rules}".encode()).hexdigest()[:32]


def stored_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact of a folder's raw tables, stored if it is not yet.

    A stored fact is listed only once it is complete, and its rows are never overwritten.
    """
    area = source_area(spark, source_dir, "report_facts")
    listed = f"{area}/{fact_state(spark, source_dir)}"
    try:
        rows = spark.read.schema("rows string").parquet(listed).agg(F.min("rows")).first()[0]
    except AnalysisException:
        rows = None
    if rows is None:
        rows = f"rows-{uuid.uuid4().hex}"
        fct = build.OrderTables(spark, source_dir).fct_order
        # The join has dealt out the rows already; doing so again would only move and sort them.
        fct.select(*FCT_ORDER.fieldNames()).sortWithinPartitions("order_date").write.parquet(f"{area}/{rows}")
        spark.createDataFrame([(rows,)], "rows string").coalesce(1).write.mode("append").parquet(listed)
    return read_table(spark, f"{area}/{rows}", FCT_ORDER)


class StoredTables(build.OrderTables):
    """The stages of a folder's order lineage, with the order fact read from storage."""

    @cached_property
    def fct_order(self) -> DataFrame:
        return stored_fact(self.spark, self.source_dir)

    @cached_property
    def _latest_order_date(self):
        return self.fct_order.agg(F.max("order_date")).first()[0]
