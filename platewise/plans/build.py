"""The shared lineage of every job: raw tables -> header check -> silver -> order fact.

``OrderTables`` builds each stage lazily, once, from the raw tables of one
folder. Jobs take the stage they need, so a report's plan starts at the raw
scans and Catalyst prunes columns and pushes filters all the way down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.conform import (
    conform_options,
    silver_order_items,
    silver_order_options,
    usable_option_rows,
)
from platewise.operators.headers import feed_header_check
from platewise.operators.orders import fct_order, item_totals, option_totals
from platewise.sources.raw import (
    CALENDAR_DAYS,
    FEED_FILES,
    HOLIDAY_DATES,
    ITEM_ROWS,
    OPTION_ROWS,
    QUALITY_SUITES,
    read_raw,
)


class OrderTables:
    """Lazily built stages of the order lineage over the raw tables in ``source_dir``.

    ``item_rows`` and ``option_rows`` may be given to run the same lineage on a
    subset or a derived version of the raw rows (one ingest date, rows with
    repeats removed), and ``feed_files`` on another manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        item_rows: DataFrame | None = None,
        option_rows: DataFrame | None = None,
        strict_time: bool = False,
        feed_files: DataFrame | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self._item_rows = item_rows
        self._option_rows = option_rows
        self.strict_time = strict_time
        self._feed_files = feed_files

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @cached_property
    def item_rows(self) -> DataFrame:
        return self._item_rows if self._item_rows is not None else self.raw(ITEM_ROWS)

    @cached_property
    def option_rows(self) -> DataFrame:
        return self._option_rows if self._option_rows is not None else self.raw(OPTION_ROWS)

    @cached_property
    def feed_files(self) -> DataFrame:
        return self._feed_files if self._feed_files is not None else self.raw(FEED_FILES)

    @cached_property
    def calendar_days(self) -> DataFrame:
        return self.raw(CALENDAR_DAYS)

    @cached_property
    def holiday_dates(self) -> DataFrame:
        return self.raw(HOLIDAY_DATES)

    @cached_property
    def quality_suites(self) -> DataFrame:
        return self.raw(QUALITY_SUITES)

    @cached_property
    def header_check(self) -> DataFrame:
        return feed_header_check(self.feed_files)

    @cached_property
    def silver_items(self) -> DataFrame:
        """Typed lines of accepted batches, with ``ingest_dt`` kept."""
        return silver_order_items(self.item_rows, self.header_check, strict_time=self.strict_time)

    @cached_property
    def silver_options(self) -> DataFrame:
        """Typed options of usable files, dated by their order, with ``ingest_dt`` kept."""
        return silver_order_options(self.option_rows, self.header_check, self.silver_items)

    @cached_property
    def usable_options(self) -> DataFrame:
        """Typed options of usable files, without the order date (enough for totals)."""
        return conform_options(usable_option_rows(self.option_rows, self.header_check))

    @cached_property
    def all_options(self) -> DataFrame:
        """Typed options of every file, including files lacking an option column."""
        return conform_options(self.option_rows)

    @cached_property
    def item_totals(self) -> DataFrame:
        return item_totals(self.silver_items)

    @cached_property
    def option_totals(self) -> DataFrame:
        return option_totals(self.usable_options)

    @cached_property
    def fct_order(self) -> DataFrame:
        return fct_order(self.item_totals, self.option_totals)

    def latest_order_date(self):
        """Latest non-NULL order date of the fact (computed once per instance)."""
        return self._latest_order_date

    @cached_property
    def _latest_order_date(self):
        """Latest non-NULL order date of the fact.

        Fact dates are exactly the order dates of silver lines, so the maximum
        is taken over the lines: one scan, no aggregation or join.
        """
        return self.silver_items.agg(F.max("order_date")).first()[0]
