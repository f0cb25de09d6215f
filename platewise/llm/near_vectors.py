"""Link near-equal embeddings with a robust-pruned graph built on overlapping clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import components
from platewise.llm.sizing import join_measured
from platewise.sources.lake import checkpointed

COSINE = 0.9
SAMPLE_ROWS = 20_000
SHARD_ROWS = 1_500
AUDIT_LINKED = 200
AUDIT_ROWS, AUDIT_ROWS_AT_ONCE = 1_000, 8_000
BLOCK_ROWS = 12_000
RECALL = 0.9
#: Clusters a vector joins and width of the beam, from the first search to the last.
SEARCHES = ((2, 32), (4, 64), (8, 128))
DEGREE, NEAREST, FAR, SPREAD = 24, 64, 32, 1.2
FIRST_STEPS = 4
_SLACK = 0.05
_AT_ONCE = 256


def _centres(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on the sample."""
    rng = np.random.default_rng(1)
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def robust_prune(distance: np.ndarray, between: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Which candidates stay: of each point's, keep the nearest, drop those much nearer to it than to the point, and repeat.

    Row i of ``distance`` holds the rising distances of point i to its candidates, ``between[i]``
    those among the candidates. Infinitely far ones are dropped.
    """
    alive, kept = np.isfinite(distance), np.zeros(distance.shape, bool)
    for i in range(distance.shape[1]):
        kept[:, i] = alive[:, i] & (kept.sum(1) < degree)
        alive &= ~kept[:, i, None] | (SPREAD * between[:, i] > distance)
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a graph: pruned neighbours of every vector, from its nearest ones and some far ones, with links both ways."""
    n, rng = len(vectors), np.random.default_rng(len(vectors))
    vectors = vectors.astype(np.float32)
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    nearest = min(NEAREST, n - 1)
    for own in np.split(np.arange(n), range(_AT_ONCE, n, _AT_ONCE)) if nearest else []:
        distance = 1 - vectors[own] @ vectors.T
        distance[np.arange(len(own)), own] = np.inf
        candidates = np.hstack([np.argpartition(distance, nearest - 1, axis=1)[:, :nearest], rng.integers(0, n, (len(own), FAR))])
        distance = np.take_along_axis(distance, candidates, 1)
        order = np.argsort(distance, axis=1, kind="stable")
        candidates, distance = np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)
        points = vectors[candidates]
        rows, columns = np.nonzero(robust_prune(distance, 1 - points @ points.transpose(0, 2, 1)))
        starts.append(own[rows])
        ends.append(candidates[rows, columns])
    start, end = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(end, kind="stable")
    place = np.arange(len(end)) - np.searchsorted(end[order], end[order])
    back = order[place < 2 * DEGREE]
    edges = np.unique(np.concatenate([start * n + end, end[back] * n + start[back]]))
    return edges // n, edges % n


def range_search(vectors: np.ndarray, graph: np.ndarray, cosine: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a vector and another within the range, at most ``width`` for each.

    Each vector starts from its own place in the graph and opens the nearest place not yet
    opened: the first ``FIRST_STEPS`` in any case, more only while they are about in range.
    Row i of ``graph`` holds the neighbours of i, filled up with i.
    """
    rough, found = vectors.astype(np.float32), []
    for own in np.split(np.arange(len(vectors)), range(_AT_ONCE, len(vectors), _AT_ONCE)):
        seen = np.zeros((len(own), len(vectors)), bool)
        beam, near = np.repeat(own[:, None], width, axis=1), np.full((len(own), width), -np.inf, np.float32)
        opened = np.zeros((len(own), width), bool)
        near[:, 0], seen[np.arange(len(own)), own] = 1, True
        active = np.arange(len(own))
        for step in range(width):
            left = np.where(opened[active], -np.inf, near[active])
            at = left.argmax(1)
            goes_on = left[np.arange(len(at)), at] >= (cosine - _SLACK if step >= FIRST_STEPS else -2)
            active, at = active[goes_on], at[goes_on]
            if not len(active):
                break
            opened[active, at] = True
            ends = graph[beam[active, at]]
            new = ~seen[active[:, None], ends]
            seen[active[:, None], ends] = True
            closeness = np.where(new, (rough[ends] @ rough[own[active], :, None])[:, :, 0], -np.inf)
            closeness = np.hstack([near[active], closeness])
            top = np.argpartition(-closeness, width - 1, axis=1)[:, :width]
            near[active] = np.take_along_axis(closeness, top, 1)
            beam[active] = np.take_along_axis(np.hstack([beam[active], ends]), top, 1)
            opened[active] = np.take_along_axis(np.hstack([opened[active], np.zeros(ends.shape, bool)]), top, 1)
        rows, columns = np.nonzero(near >= cosine - _SLACK)
        a, b = own[rows], beam[rows, columns]
        linked = (a != b) & ((vectors[a] * vectors[b]).sum(1) >= cosine)
        found.append((a[linked], b[linked]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position each position is connected to."""
    group = np.arange(n)
    while True:
        new = group.copy()
        np.minimum.at(new, a, group[b])
        np.minimum.at(new, b, group[a])
        new = new[new]
        if (new == group).all():
            return group
        group = new


def _unpack(column) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in column])


def _by_shard(batches):
    """Rows of a partition as one table for each shard in it, in the order of their ids."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        shards = np.asarray(table.column("shard"))
        order = np.lexsort((np.asarray(table.column("id")), shards))
        table, shards = table.take(pa.array(order)).combine_chunks(), shards[order]
        edges = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]]))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield table.slice(start, end - start)


def _padded(ids: np.ndarray, near: pa.ChunkedArray) -> np.ndarray:
    """A graph as one row of places for each id, from lists of ids; ids that are not here are left out."""
    lists = near.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    ends, starts = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    at = np.minimum(np.searchsorted(ids, ends), len(ids) - 1)
    here = ids[at] == ends
    at, starts = at[here], starts[here]
    place = np.arange(len(at)) - np.searchsorted(starts, starts)
    graph = np.repeat(np.arange(len(ids))[:, None], place.max(initial=0) + 1, axis=1)
    graph[starts, place] = at
    return graph


def _link(points: DataFrame, total: int, cosine: float, overlap: int, width: int) -> DataFrame:
    """``id`` and ``root``: links that connect each group of near vectors, found in the graphs of clusters."""
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("unit").toArrow().column("unit")
    centres = _centres(_unpack(sample), max(1, -(-total // SHARD_ROWS)))
    overlap = min(overlap, len(centres))

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                closeness = _unpack(batch.column("unit")) @ centres.T
                nearest = np.argpartition(-closeness, overlap - 1, axis=1)[:, :overlap]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(nearest.astype(np.int32)), pa.list_(pa.int32()))], [*batch.schema.names, "shards"])

    def build(batches):
        for table in _by_shard(batches):
            ids = np.asarray(table.column("id"))
            starts, ends = build_graph(_unpack(table.column("unit")))
            offsets = np.searchsorted(starts, np.arange(len(ids) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[ends]))], ["id", "near"])

    def search(batches):
        for table in _by_shard(batches):
            ids = np.asarray(table.column("id"))
            a, b = range_search(_unpack(table.column("unit")), _padded(ids, table.column("near")), cosine, width)
            group = _local_groups(len(ids), a, b)
            linked = np.flatnonzero(group != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[group[linked]])], ["id", "root"])

    placed = checkpointed(points.select("id", "unit").mapInArrow(assign, "id long, unit binary, shards array<int>"))
    members = placed.select("id", "unit", F.explode("shards").alias("shard"))
    near = members.repartitionById(len(centres), F.col("shard")).mapInArrow(build, "id long, near array<long>")
    near = near.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = placed.join(near, "id").select("id", "unit", "near", F.explode("shards").alias("shard"))
    return checkpointed(found.repartitionById(len(centres), F.col("shard")).mapInArrow(search, "id long, root long"))


def _merge(group: np.ndarray, i: int, found: np.ndarray) -> np.ndarray:
    """Join the trees of a point and of all vectors found near it; parents are smaller positions."""
    roots = {_root(group, int(j)) for j in {i, *np.unique(group[found]).tolist()}}
    group[list(roots)] = min(roots)
    group[found] = np.minimum(group[found], min(roots)) if len(roots) == 1 else group[found]
    return group


def _root(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        i = int(group[i])
    return i


def _flatten(group: np.ndarray) -> np.ndarray:
    while (group[group] != group).any():
        group = group[group]
    return group


def _in_block_pairs(points: DataFrame) -> DataFrame:
    """Each point of a ``group`` of so many ``blocks`` once for each pair of blocks that its own is in, the pair numbered by ``pair``."""
    block = F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int")
    members = points.select("*", block.alias("block")).select("*", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("other"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return members.select("id", "copies", "unit", "block", "group", (high.cast("long") * (high + 1) / 2 + low).cast("int").alias("pair"))


def _compare(cosine: float, connect: bool):
    """Compare the blocks of each shard: links of every point and, to ``connect`` groups, one point that it is linked to."""

    def compare(batches):
        answers = [(np.zeros(0, np.int64),) * 3]
        for table in _by_shard(batches):
            ids, copies, home = (np.asarray(table.column(c)) for c in ("id", "copies", "block"))
            vectors = _unpack(table.column("unit"))
            first = home == home.min()
            alone = first.all()
            rows, columns = np.flatnonzero(first), np.arange(len(ids)) if alone else np.flatnonzero(~first)
            counts, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for start in range(0, len(rows), 512):
                part = rows[start : start + 512]
                near = vectors[part] @ vectors[columns].T >= cosine
                near &= part[:, None] != columns
                counts[part] += near @ copies[columns]
                if not alone:
                    counts[columns] += copies[part] @ near
                for k in np.flatnonzero(near.any(1)) if connect else []:
                    group = _merge(group, int(part[k]), columns[near[k]])
            answers.append((ids, counts, ids[_flatten(group)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*answers)], ["id", "links", "root"])

    return compare


def _link_all(points: DataFrame, total: int, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Number of vectors linked to each point, and links that connect its group, from comparing every block of vectors with every other."""
    blocks = -(-total // BLOCK_ROWS)
    members = _in_block_pairs(points.select("id", "copies", "unit", F.lit(0).alias("group"), F.lit(blocks).alias("blocks")))
    members = members.withColumnRenamed("pair", "shard").repartitionById(blocks * (blocks + 1) // 2, F.col("shard"))
    found = checkpointed(members.mapInArrow(_compare(cosine, connect=True), "id long, links long, root long"))
    return found.groupBy("id").agg(F.sum("links").alias("links")), found.select("id", "root").where("id != root")


def _count_links(points: DataFrame, groups: DataFrame, cosine: float) -> DataFrame:
    """Number of vectors linked to each point that has a ``component``, from comparing the points of each component.

    Large components are compared in pairs of blocks.
    """
    large = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    members = groups.join(F.broadcast(large), "component", "left").select("id", F.col("component").alias("group"), F.coalesce("blocks", F.lit(1)).alias("blocks"))
    members = _in_block_pairs(points.select("id", "copies", "unit").join(members, "id")).withColumn("shard", F.xxhash64("group", "pair"))
    found = members.repartition("shard").mapInArrow(_compare(cosine, connect=False), "id long, links long, root long")
    return checkpointed(found.groupBy("id").agg(F.sum("links").alias("links")))


def _linked_sample(points: DataFrame, total: int, cosine: float) -> DataFrame:
    """``id`` and ``true`` number of links of random vectors that have some, by comparison with every vector.

    Vectors are drawn until ``AUDIT_LINKED`` with links are found or none is left.
    """
    spark, slices = points.sparkSession, -(-total // AUDIT_ROWS)
    drawn = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(slices))
    linked: list[tuple[int, int]] = []
    start, width = 0, 1
    while start < slices and len(linked) < AUDIT_LINKED:
        audit = points.where((drawn >= start) & (drawn < start + width)).select("id", "unit").toArrow()
        start, width = start + width, min(4 * width, AUDIT_ROWS_AT_ONCE // AUDIT_ROWS)
        if audit.num_rows:
            linked += _true_links(points, np.asarray(audit.column("id")), _unpack(audit.column("unit")), cosine)
    return spark.createDataFrame(linked, "id long, true long")


def _true_links(points: DataFrame, ids: np.ndarray, queries: np.ndarray, cosine: float) -> list[tuple[int, int]]:
    """Id and number of links of those given vectors that have any."""

    def compare(batches):
        true = np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                others, vectors, copies = np.asarray(batch.column("id")), _unpack(batch.column("unit")), np.asarray(batch.column("copies"))
                for start in range(0, len(ids), 512):
                    part = slice(start, start + 512)
                    near = queries[part] @ vectors.T >= cosine
                    near &= ids[part, None] != others
                    true[part] += near @ copies
        some = true > 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(true[some])], ["id", "true"])

    true = points.mapInArrow(compare, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    return [(r["id"], r["true"]) for r in true.collect()]


def _recall(sample: DataFrame, counts: DataFrame) -> float:
    """Share of the sample's true links that is found, or its average over the vectors if that is lower.

    The average shows what small groups miss, the share of all what large ones do. It is 1 if no vector has links.
    """
    found = F.least(F.coalesce("links", F.lit(0)), "true")
    shares = sample.join(counts, "id", "left").agg(F.avg(found / F.col("true")), F.sum(found) / F.sum("true")).first()
    return 1.0 if shares[0] is None else min(shares)


def _units(vectors: pa.ListArray) -> list[bytes | None]:
    """Each vector at length 1, as bytes; None for those without a direction."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts, units = np.cumsum(sizes) - sizes, [None] * len(sizes)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        x = values[starts[rows, None] + np.arange(size)]
        top = np.abs(x).max(1)
        usable = np.isfinite(top) & (top > 0)
        x = x[usable] / top[usable, None]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for row, one in zip(rows[usable].tolist(), x):
            units[row] = one.tobytes()
    return units


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine reaches the limit and group them by their links.

    Returns for every row vec_id, n_links (other vectors linked directly),
    component_id (smallest id reachable by links), kept (whether that is its own id) and
    recall (share of true links found, measured on a sample of vectors that have some). Vectors that are null,
    zero, or hold null or non-finite components link with nothing. Equal vectors are
    linked as one point.

    Each vector joins the graphs of its nearest clusters; cluster centres come from a
    sample of ``SAMPLE_ROWS``. Searches of these graphs find links that connect groups. Then
    the vectors of each group are compared, so that all links in it count. While recall is below
    0.9, the search runs again with more overlap and a wider beam; if the last one stays
    below, all points are compared.
    """

    def unit(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_units(batch.column(1)), pa.binary())], ["vec_id", "unit"])

    columns = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = checkpointed(columns.mapInArrow(unit, "vec_id long, unit binary"))
    points = rows.where("unit is not null and vec_id is not null").groupBy("unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    points = checkpointed(points.select(F.xxhash64("unit").alias("id"), "first", "copies", "unit"))
    total, recall = points.count(), 1.0
    counts, groups = points.select("id", F.lit(0).cast("long").alias("links")), points.select("id", F.col("id").alias("component"))
    if total:
        sample = _linked_sample(points, total, cosine)
        for overlap, width in SEARCHES:
            groups = components(_link(points, total, cosine, overlap, width))
            counts = _count_links(points, groups, cosine)
            recall = _recall(sample, counts)
            if recall >= RECALL:
                break
        else:
            (counts, links), recall = _link_all(points, total, cosine), 1.0
            groups = components(links)
    groups = points.select("id", "first").join(groups, "id")
    groups = join_measured(groups, groups.groupBy("component").agg(F.min("first").alias("lowest")), "component").select("id", "lowest")
    answer = points.join(counts, "id", "left").join(groups, "id", "left")
    answer = answer.select("unit", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("lowest", "first").alias("component"))
    n_links = F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long")
    component = F.coalesce("component", "vec_id")
    return join_measured(rows, answer, "unit", "left").select(
        "vec_id", n_links.alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"), F.lit(recall).alias("recall")
    )
