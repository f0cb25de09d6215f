"""Shard documents with a k-d tree over their metadata, split at weighted medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from platewise.sources.lake import checkpointed

QUANTILES = 64
TIE_STEPS = 1 << 12
ROWS_PER_RUN = 1_000_000


def _dimensions() -> dict[str, Column]:
    """Coordinates from 0 to 1; the text's checksum keeps equal texts side by side."""
    near = F.col("_crc") / float(1 << 62)
    return {
        "length": F.log2(F.col("_size").cast("double")) / 64 + near,
        "language": F.crc32(F.coalesce(F.col("_lang"), F.lit("")).cast("binary")) / float(1 << 32) + near,
        "source": F.crc32(F.coalesce(F.col("_source"), F.lit("")).cast("binary")) / float(1 << 32) + near,
    }


def _by_node(values: dict[int, object], otherwise) -> Column:
    entries = [x for node, value in values.items() for x in (F.lit(node), F.lit(value))]
    return F.coalesce(F.create_map(*entries)[F.col("_node")], F.lit(otherwise)) if entries else F.lit(otherwise)


def _split(rows: DataFrame, root_width: dict[str, float]) -> tuple[DataFrame, dict[str, float]]:
    """Halve every node's bytes along its widest dimension.

    Quantile sketches find the slice of a node that holds its weighted median.
    Rows in that slice go left or right by a hash of their id, at the step that
    halves the node's bytes; this also divides a value that most rows share.
    """
    names = list(root_width) or ["length", "language", "source"]
    steps = F.array(*[F.lit(i / QUANTILES) for i in range(1, QUANTILES)])
    measured = [F.struct(F.min(n), F.max(n), F.percentile_approx(n, steps, 2_000)).alias(n) for n in names]
    nodes = rows.groupBy("_node").agg(*measured).collect()
    if not root_width and nodes:
        root_width = {n: max(nodes[0][n][1] - nodes[0][n][0], 1e-9) for n in names}
    widest = {r["_node"]: max(names, key=lambda n: (r[n][1] - r[n][0]) / root_width[n]) for r in nodes}
    place, cuts = F.lit(0.0), {}
    for name in names:
        place = F.when(_by_node(widest, "") == name, F.col(name)).otherwise(place)
    for r in nodes:
        cuts[r["_node"]] = sorted(set(r[widest[r["_node"]]][2]))
    slices = F.lit(0)
    for node, cut in cuts.items():
        found = F.size(F.filter(F.array(*map(F.lit, cut)), lambda c: c < F.col("_place")))
        slices = F.when(F.col("_node") == node, found).otherwise(slices)
    rows = rows.withColumn("_place", place).withColumn("_slice", slices)

    def halfway(table: DataFrame, key: str, start: dict[int, int], half: dict[int, float]):
        """Per node the first key at which the running bytes pass half, and the bytes before it."""
        found, running = {}, dict(start)
        for r in sorted(table.groupBy("_node", key).agg(F.sum("_size").alias("_size")).collect(), key=lambda r: r[key]):
            node = r["_node"]
            if node not in found and running.get(node, 0) + r["_size"] > half[node]:
                found[node] = r[key]
            elif node not in found:
                running[node] = running.get(node, 0) + r["_size"]
        return found, running

    total = {r["_node"]: r["_size"] for r in rows.groupBy("_node").agg(F.sum("_size").alias("_size")).collect()}
    half = {node: size / 2 for node, size in total.items()}
    middle, before = halfway(rows, "_slice", {}, half)
    tied = rows.where(F.col("_slice") == _by_node(middle, -1))
    step, _ = halfway(tied, "_tie", before, half)
    right = (F.col("_slice") > _by_node(middle, -1)) | (
        (F.col("_slice") == _by_node(middle, -1)) & (F.col("_tie") >= _by_node(step, TIE_STEPS))
    )
    return rows.withColumn("_node", F.col("_node") * 2 + right.cast("int")).drop("_place", "_slice"), root_width


def shard_documents(docs: DataFrame, levels: int = 4) -> DataFrame:
    """Assign every document to one of ``2**levels`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and
    ``slot``, a gapless number from 0 within the shard. The tree splits at weighted
    medians along the widest of length, language and source. Null texts count as
    empty, null metadata as a value of its own; repeated rows get separate slots.
    Extra columns are ignored. Each step collects at most a few hundred sums a node.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1).cast("long")).alias("_size"),
        F.crc32(text).alias("_crc"),
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "lang", "source"), 52).cast("int").alias("_tie"),
        F.lit(0).alias("_node"),
    )
    rows = checkpointed(rows.select("*", *[c.alias(n) for n, c in _dimensions().items()]).drop("_lang", "_source"))
    root_width: dict[str, float] = {}
    for _ in range(levels):
        rows, root_width = _split(rows, root_width)
        rows = checkpointed(rows)
    rows = rows.select("doc_id", "_size", "_crc", "_tie", F.col("_node").alias("shard"))
    runs = max(64, -(-rows.count() // ROWS_PER_RUN))
    rows = rows.withColumn("_run", F.xxhash64("_tie", "doc_id", "_crc") % runs)
    counts = rows.groupBy("shard", "_run").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    counts = checkpointed(counts.select("shard", "_run", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    place = Window.partitionBy("shard", "_run").orderBy("doc_id", "_crc")
    return rows.withColumn("_place", F.row_number().over(place) - 1).join(counts, ["shard", "_run"]).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_crc").alias("text_crc32"),
        "shard",
        (F.col("_first") + F.col("_place")).cast("long").alias("slot"),
    )
