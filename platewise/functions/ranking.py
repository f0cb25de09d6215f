"""Scores from 1 to n by rank within groups, for very large groups.

A row's score follows from its competition rank: ``1 + n * (rank - 1) div rows``. ``rank()`` would
sort each group in one task, and for customer scores a group is a whole snapshot day. But
a row only needs to know which of the n - 1 cut-offs of its group it exceeds. These are
selected exactly from counts of values, and joined back as one row for each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Approximate quantiles are off by at most one row in so many.
_ACCURACY = 2000


def cutoffs(df: DataFrame, group: str, value: Column, out: str, scores: int = 5) -> DataFrame:
    """Per ``group``, the array ``out`` of values that rows must exceed for each score above 1.

    Values are numbers without NULLs. This suits values with few distinct levels in a group;
    see ``narrowed`` for others.
    """
    counts = df.groupBy(group, value.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    within = Window.partitionBy(group)
    so_far = within.orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select(group, "_value", F.sum("_rows").over(so_far).alias("_upto"), F.sum("_rows").over(within).alias("_all"))
    # Score k + 1 takes at least k/n of all rows below: the value at that place must be exceeded.
    places = [F.expr(f"({k} * _all + {scores - 1}) div {scores}") for k in range(1, scores)]
    return counts.groupBy(group).agg(F.array(*[F.min(F.when(F.col("_upto") >= place, F.col("_value"))) for place in places]).alias(out))


def narrowed(df: DataFrame, group: str, value: str, scores: int = 5) -> DataFrame:
    """``df`` with few distinct values of ``value``, and the same cut-offs.

    Values near a cut-off, by approximate quantiles, stay. All others become the next
    lower of the bounds between which values stay, which changes no cut-off.
    """
    margin = 2 / _ACCURACY
    shares = [share for k in range(1, scores) for share in (k / scores - margin, k / scores + margin)]
    bounds = df.groupBy(group).agg(F.percentile_approx(value, shares, _ACCURACY).alias("_bounds"))
    ranges = [(F.col("_bounds")[i], F.col("_bounds")[i + 1]) for i in range(0, len(shares), 2)]
    kept = F.lit(False)
    for low, high in ranges:
        kept = kept | F.col(value).between(low, high)
    lower = F.greatest(F.lit(float("-inf")), *[F.when(high < F.col(value), high) for _, high in ranges])
    # One row for each group; groups are days.
    rows = df.select(group, value).join(F.broadcast(bounds), group)
    return rows.select(group, F.when(kept, F.col(value)).otherwise(lower).alias(value))


def score(value: Column, limits: str) -> Column:
    """1 and one more for each cut-off in ``limits`` that ``value`` exceeds."""
    return F.aggregate(F.col(limits), F.lit(1), lambda total, limit: total + (value > limit).cast("int"))
