"""Mix document sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.sizing import join_measured

EXPONENT = 0.7


def source_rates(docs: DataFrame, target_weights: dict[str, float] | None = None, exponent: float = EXPONENT) -> DataFrame:
    """Per source: its bytes, target share and mean number of copies of each document.

    A document counts its UTF-8 bytes plus one. ``target_weights`` maps sources to
    relative weights; a source without one gets weight 0. Without the mapping the
    weight of a source is its size to the power ``exponent``, which lifts small
    sources. The mean copy count is the target share of all bytes over the
    source's own bytes, so the mixture keeps the size of the input.
    """
    sizes = docs.groupBy(F.col("source").alias("_source")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long")).alias("_bytes")
    )
    if target_weights is None:
        weight = F.pow(F.col("_bytes").cast("double"), F.lit(float(exponent)))
    else:
        weight = F.lit(0.0)
        for source, value in target_weights.items():
            weight = F.when(F.col("_source") == source, F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("_weight", weight)
    totals = sizes.agg(F.sum("_weight").alias("_all_weight"), F.sum("_bytes").alias("_all_bytes"))
    return sizes.join(F.broadcast(totals)).select(
        "_source",
        "_bytes",
        F.try_divide("_weight", "_all_weight").alias("_share"),
        F.try_divide(F.col("_weight") * F.col("_all_bytes"), F.col("_all_weight") * F.col("_bytes")).alias("_rate"),
    )


def _poisson_steps(rate):
    """The Poisson distribution function at 0, 1, 2, ... up to where a 53-bit draw cannot reach."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    log_mass = F.transform(F.sequence(F.lit(1), last), lambda j: F.ln(rate) - F.ln(j.cast("double")))
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("below"), F.array(F.exp(-rate)).alias("steps"))

    def step(state, term):
        log = state["log"] + term
        below = state["below"] + F.exp(log)
        return F.struct(log.alias("log"), below.alias("below"), F.concat(state["steps"], F.array(below)).alias("steps"))

    return F.aggregate(log_mass, start, step, lambda state: state["steps"])


def mix_sources(
    docs: DataFrame, target_weights: dict[str, float] | None = None, exponent: float = EXPONENT, seed: int = 17
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order.

    Each document draws its copy count from a Poisson distribution whose mean is its
    source's rate (see :func:`source_rates`). The draw is a hash of the seed and
    ``doc_id`` (of the text where the id is null), so the result does not depend on
    partitioning and repeated rows draw alike. All columns are kept; ``copy`` (from 1)
    is added and replaces a column of that name. A null source is a source of its own.
    The copies are spread over partitions and ordered within them by another hash.
    An empty table gives an empty result.
    """
    rates = source_rates(docs, target_weights, exponent).where("_rate > 0")
    rates = rates.select("_source", _poisson_steps(F.col("_rate")).alias("_steps"))
    mixed = join_measured(docs, rates, F.col("source").eqNullSafe(F.col("_source")))
    identity = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) / F.lit(float(1 << 53))
    count = F.size(F.filter("_steps", lambda step: step <= draw))
    copies = F.explode(F.when(count > 0, F.sequence(F.lit(1), count)))
    kept = [c for c in docs.columns if c != "copy"]
    return (
        mixed.select(*kept, identity.alias("_identity"), copies.alias("copy"))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "_identity", "copy"))
        .repartition("_place")
        .sortWithinPartitions("_place")
        .drop("_place", "_identity")
    )
