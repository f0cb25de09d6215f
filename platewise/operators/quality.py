"""Data-quality checks compiled to one distributed aggregate.

A suite is a list of expectations (type name plus keyword arguments). Every
expectation becomes a few aggregate Columns; all of them are evaluated in a
single ``agg`` over the table, so a suite scans the table once whatever its
length. Table-level checks on column names need no scan at all. Each check
reports ``(step, expectation, column, success, observed, unexpected_count)``.

NULL rules: range checks are inclusive and skip NULLs (NaN counts as NULL);
a NULL bound is open; pair equality skips rows where both sides are NULL.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    StructField,
    StructType,
    StringType,
    IntegerType,
    BooleanType,
)

RESULT_SCHEMA = StructType(
    [
        StructField("step", IntegerType(), True),
        StructField("expectation", StringType(), True),
        StructField("column", StringType(), True),
        StructField("success", BooleanType(), True),
        StructField("observed", StringType(), True),
        StructField("unexpected_count", LongType(), True),
    ]
)

REVENUE_RULE = "revenue_net_equals_gross_plus_options"
PREFIX = "expect_"

# The expectation types this module knows, by short name (without "expect_").
COLUMNS_MATCH = "table_columns_to_match_set"
ROW_COUNT = "table_row_count_to_equal"
NOT_NULL = "column_values_to_not_be_null"
NULL_SHARE = "column_proportion_of_nulls_to_be_between"
BETWEEN = "column_values_to_be_between"
PAIR_EQUAL = "column_pair_values_to_be_equal"
KNOWN = (COLUMNS_MATCH, ROW_COUNT, NOT_NULL, NULL_SHARE, BETWEEN, PAIR_EQUAL)


class ValidationError(AssertionError):
    """Raised on request when checks fail; the message names every failed check."""


@dataclass
class Expectation:
    step: int
    expectation_type: str
    kwargs: dict = field(default_factory=dict)

    @property
    def kind(self) -> str:
        t = self.expectation_type or ""
        return t[len(PREFIX):] if t.startswith(PREFIX) else t


def _missing_value(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _text(c: Column) -> Column:
    return c.cast(StringType())


def _fmt_number(x: Column) -> Column:
    return _text(x)


class _Plan:
    """Collects aggregate expressions and, per check, how to read its result."""

    def __init__(self, df: DataFrame):
        self.df = df
        self.aggs: list[Column] = []
        self.readers = []

    def agg(self, expr: Column) -> str:
        name = f"_a{len(self.aggs)}"
        self.aggs.append(expr.alias(name))
        return name


def _compile(plan: _Plan, e: Expectation):
    """Return (column_label, reader) where reader maps the aggregate row to a result row."""
    df, kw, kind = plan.df, e.kwargs, e.kind
    columns = set(df.columns)

    if kind == COLUMNS_MATCH:
        wanted = list(kw.get("column_set") or [])
        ok = set(wanted) == columns

        def read(_row):
            return ok, json.dumps(sorted(df.columns)), None

        return None, read

    if kind == ROW_COUNT:
        n = plan.agg(F.count(F.lit(1)))
        value = kw.get("value")

        def read(row):
            return row[n] == value, str(row[n]), None

        return None, read

    if kind in (NOT_NULL, NULL_SHARE, BETWEEN):
        name = kw.get("column")
        if name not in columns:
            return name, lambda _row: (False, "column not found", None)
        nulls = plan.agg(F.count_if(_missing_value(df, name)))
        total = plan.agg(F.count(F.lit(1)))
        if kind == NOT_NULL:
            return name, lambda row: (row[nulls] == 0, str(row[nulls]), row[nulls])
        if kind == NULL_SHARE:
            lo, hi = kw.get("min_value"), kw.get("max_value")

            def read(row):
                share = row[nulls] / row[total] if row[total] else None
                ok = share is not None and (lo is None or share >= lo) and (hi is None or share <= hi)
                return ok, None if share is None else repr(float(share)), row[nulls]

            return name, read
        lo, hi = kw.get("min_value"), kw.get("max_value")
        c = F.col(name)
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (c < F.lit(lo))
        if hi is not None:
            outside = outside | (c > F.lit(hi))
        bad = plan.agg(F.count_if(~_missing_value(df, name) & outside))
        low = plan.agg(F.min(F.when(~_missing_value(df, name), c)))
        high = plan.agg(F.max(F.when(~_missing_value(df, name), c)))

        def read(row):
            observed = json.dumps([_plain(row[low]), _plain(row[high])])
            return row[bad] == 0, observed, row[bad]

        return name, read

    if kind == PAIR_EQUAL:
        a, b = kw.get("column_A"), kw.get("column_B")
        label = f"{a},{b}"
        if a not in columns or b not in columns:
            return label, lambda _row: (False, "column not found", None)
        return label, _pair(plan, F.col(a), F.col(b))

    return kw.get("column"), lambda _row: (False, f"unknown expectation {e.expectation_type}", None)


def _pair(plan: _Plan, a: Column, b: Column):
    both_null = a.isNull() & b.isNull()
    bad = plan.agg(F.count_if(~both_null & ~a.eqNullSafe(b)))

    def read(row):
        return row[bad] == 0, str(row[bad]), row[bad]

    return read


def _plain(v):
    if v is None:
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (int, float, str, bool)):
        return v
    return float(v)


def parse_suite(rows) -> list[Expectation]:
    """Expectations from (step, expectation_type, kwargs JSON) rows, ordered by step."""
    out = []
    for r in sorted(rows, key=lambda r: r["step"]):
        out.append(Expectation(int(r["step"]), r["expectation_type"], json.loads(r["kwargs"] or "{}")))
    return out


def evaluate(
    df: DataFrame,
    expectations: list[Expectation],
    revenue_rule: bool = False,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Evaluate every expectation in one aggregate over ``df``; one result row per check.

    With ``revenue_rule`` a final check (step = last + 1) compares
    ``revenue_net`` with ``revenue_gross + option_net``.
    """
    plan = _Plan(df)
    compiled = []
    for e in expectations:
        label, reader = _compile(plan, e)
        compiled.append((e.step, e.expectation_type, label, reader))
    if revenue_rule:
        step = (max((e.step for e in expectations), default=0)) + 1
        reader = _pair(plan, F.col("revenue_net"), F.col("revenue_gross") + F.col("option_net"))
        compiled.append((step, REVENUE_RULE, "revenue_net,revenue_gross+option_net", reader))
    row = df.agg(*plan.aggs).first().asDict() if plan.aggs else {}
    results = []
    for step, name, label, reader in compiled:
        ok, observed, unexpected = reader(row)
        results.append((step, name, label, bool(ok), observed, unexpected))
    failed = [f"step {r[0]} {r[1]}({r[2]})" for r in results if not r[3]]
    if raise_on_failure and failed:
        raise ValidationError("failed checks: " + "; ".join(failed))
    return df.sparkSession.createDataFrame(results, RESULT_SCHEMA)


def run_suite(
    df: DataFrame,
    suites: DataFrame,
    suite_name: str,
    revenue_rule: bool = False,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Evaluate a stored suite (rows of ``quality_suites``) against ``df``."""
    rows = (
        suites.where(F.col("suite_name") == suite_name)
        .select("step", "expectation_type", "kwargs")
        .distinct()
        .collect()
    )
    return evaluate(df, parse_suite(rows), revenue_rule, raise_on_failure)


NUMERIC_FACT_COLUMNS = ("revenue_gross", "option_net", "revenue_net", "total_items")


def profile(df: DataFrame, numeric=NUMERIC_FACT_COLUMNS) -> DataFrame:
    """Row count, NULL (or NaN) share per column, min and max of numeric columns; one scan."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(_missing_value(df, name)).alias(f"_n{i}"))
        if name in numeric:
            aggs.append(F.min(F.col(name)).cast(DoubleType()).alias(f"_lo{i}"))
            aggs.append(F.max(F.col(name)).cast(DoubleType()).alias(f"_hi{i}"))
    row = df.agg(*aggs).first().asDict()
    n = row["_rows"]
    out = []
    for i, name in enumerate(df.columns):
        share = row[f"_n{i}"] / n if n else None
        out.append((name, n, share, row.get(f"_lo{i}"), row.get(f"_hi{i}")))
    return spark.createDataFrame(
        out, "column_name string, row_count bigint, null_share double, min_value double, max_value double"
    )


def baseline_expectations(baseline_profile: list, numeric=NUMERIC_FACT_COLUMNS) -> list[Expectation]:
    """Rules derived from a baseline profile: row count, NULLs per column, numeric ranges."""
    rows = list(baseline_profile)
    exps = []
    step = 1
    count = rows[0]["row_count"] if rows else 0
    exps.append(Expectation(step, PREFIX + ROW_COUNT, {"value": count}))
    for r in rows:
        step += 1
        if not r["null_share"]:
            exps.append(Expectation(step, PREFIX + NOT_NULL, {"column": r["column_name"]}))
        else:
            exps.append(
                Expectation(
                    step,
                    PREFIX + NULL_SHARE,
                    {"column": r["column_name"], "min_value": 0, "max_value": r["null_share"]},
                )
            )
    for r in rows:
        if r["column_name"] in numeric:
            step += 1
            exps.append(
                Expectation(
                    step,
                    PREFIX + BETWEEN,
                    {"column": r["column_name"], "min_value": r["min_value"], "max_value": r["max_value"]},
                )
            )
    return exps


def validate_against_baseline(df: DataFrame, baseline: DataFrame, raise_on_failure: bool = False) -> DataFrame:
    """Check ``df`` against rules derived from ``baseline``'s profile, then the revenue rule."""
    rules = baseline_expectations(profile(baseline).collect())
    return evaluate(df, rules, revenue_rule=True, raise_on_failure=raise_on_failure)


def release_check(df: DataFrame, suites: DataFrame, suite_name: str, baseline: DataFrame, raise_on_failure: bool = False) -> DataFrame:
    """A stored suite, then rules derived from ``baseline``, then the revenue rule, in one pass over ``df``.

    ``stage`` tells which of the three a check belongs to. A failed check stops no other.
    """
    suite = parse_suite(suites.where(F.col("suite_name") == suite_name).select("step", "expectation_type", "kwargs").distinct().collect())
    rules = baseline_expectations(profile(baseline).collect())
    checks = [Expectation(i, e.expectation_type, e.kwargs) for i, e in enumerate(suite + rules, 1)]
    results = evaluate(df, checks, revenue_rule=True, raise_on_failure=raise_on_failure)
    stage = F.when(F.col("step") <= len(suite), "suite").when(F.col("step") <= len(checks), "baseline").otherwise("rule")
    return results.select("step", stage.alias("stage"), *[c for c in results.columns if c != "step"])
