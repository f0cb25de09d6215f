"""Trie of the beginnings that conversations share, with totals of every subtree.

A node is a distinct sequence of first turns. Its totals are passed upward in the order of
time-forward processing: nodes are sorted from the deepest level up, and each one takes
what its children left for it in a priority queue and leaves its own totals for its parent.

Conversations are dealt to shards by their id. A shard holds the paths of its own
conversations; what a node adds to the totals is counted in the shard of its smallest
conversation alone. So totals within shards simply add up where several shards meet in
one node, and no shard needs a whole subtree, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.sizing import join_measured
from platewise.sources.lake import checkpointed

QUEUE_ROWS = 500_000
_READ_ROWS = 1000


class SpillingQueue:
    """A priority queue that keeps at most ``max_rows`` entries in memory.

    Beyond that, all entries are written as a sorted run to a scratch file, which
    disappears with the task, and are read back a few at a time.
    """

    def __init__(self, max_rows: int = QUEUE_ROWS):
        self.max_rows = max_rows
        self._heap: list[tuple] = []
        self._heads: list[tuple] = []
        self._runs = itertools.count()

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) > self.max_rows:
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        entries = sorted(self._heap)
        for first in range(0, len(entries), _READ_ROWS):
            pickle.dump(entries[first : first + _READ_ROWS], file)
        pickle.dump([], file)
        file.seek(0)
        self._heap = []
        self._advance(self._read(file), next(self._runs))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while entries := pickle.load(file):
                yield from entries

    def _advance(self, run: Iterator[tuple], number: int) -> None:
        entry = next(run, None)
        if entry is not None:
            heapq.heappush(self._heads, (entry, number, run))

    def take(self, place: tuple) -> Iterator[tuple]:
        """Remove and yield all entries that begin with ``place``, the least one left."""
        while self._heap and self._heap[0][: len(place)] == place:
            yield heapq.heappop(self._heap)
        while self._heads and self._heads[0][0][: len(place)] == place:
            entry, number, run = heapq.heappop(self._heads)
            self._advance(run, number)
            yield entry


def _pass_upward(queue_rows: int):
    """Totals within one shard; its rows come deepest level first, and those of a node together."""

    def totals(batches):
        queue, place, done = SpillingQueue(queue_rows), None, []

        def finish():
            children, all_leaves, all_saved = 0, leaves, saved
            for *_, child, more_leaves, more_saved in queue.take(place):
                children, all_leaves, all_saved = children + child, all_leaves + more_leaves, all_saved + more_saved
            done.append((place[1], children, all_leaves, all_saved))
            if above is not None:
                queue.push((place[0] + 1, above, counted, all_leaves, all_saved))

        for batch in batches:
            for depth, key, parent, own, leaf, size in zip(*(column.to_pylist() for column in batch.columns)):
                if place != (-depth, key):
                    if place is not None:
                        finish()
                    place, above, counted, leaves, saved = (-depth, key), parent, 0, 0, 0
                counted, leaves, saved = counted + own, leaves + leaf, saved + size
            yield _totals_batch(done)
            done.clear()
        if place is not None:
            finish()
        yield _totals_batch(done)

    return totals


def _totals_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "n_children", "n_leaves", "saved_tokens"])


def _digest_ids(batches):
    """Digest of the ids of each node; ids come in order, one node after the other."""
    last, digest = None, None
    for batch in batches:
        done = []
        for key, conv_id in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if key != last:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node on the path of each conversation, the root included.

    A node's key joins two hashes, each combined from those of its turns and their places.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).where("conv_id is not null")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    for name, fields in (("_a", ("depth", "role", "text")), ("_b", ("text", "role", "depth"))):
        rows = rows.withColumn(name, F.bit_xor(F.xxhash64(*fields)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("key", F.concat(F.hex("_a"), F.lit("."), F.hex("_b")))
    rows = rows.withColumn("parent", F.lag("key", 1, "").over(order)).withColumn("last", F.lead("key").over(order).isNull())
    rows = rows.select("conv_id", "depth", "key", "parent", F.octet_length("text").cast("long").alias("size"), "last")
    started = turns.select("conv_id", F.lit(False).alias("last")).union(conversations.select("conv_id", F.lit(True).alias("last")))
    roots = started.where("conv_id is not null").groupBy("conv_id").agg(F.min("last").alias("last"))
    return roots.selectExpr("conv_id", "0L depth", "'' key", "CAST(NULL AS STRING) parent", "0L size", "last").union(rows)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may add ids of conversations without turns. Columns: ``conv_id``, the
    smallest id of a conversation that begins so, ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` of the subtree, ``saved_tokens``, the bytes of text in the subtree
    that a cache of shared beginnings saves, and ``ends_sha256``, a digest of the ids of
    conversations that end here.

    Turns are ordered by ``turn`` (null first), then role and text. Null roles and texts are
    empty, repeated rows are turns of their own, and rows without ``conv_id`` belong to no
    conversation. Other columns are ignored.
    """
    paths = checkpointed(_paths(turns, turns.select("conv_id").limit(0) if conversations is None else conversations))
    nodes = paths.groupBy("key").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("size").alias("size"), F.min("last").alias("leaf"),
    )
    nodes = checkpointed(nodes)

    shards = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    counted = nodes.select(shard, "depth", "key", "parent", F.lit(1).alias("counted"), F.col("leaf").cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    passed = paths.select(shard, "depth", "key", "parent").distinct().selectExpr("*", "0 counted", "0L leaf", "0L saved")
    rows = counted.union(passed).repartition(shards, "shard").sortWithinPartitions(F.desc("depth"), "key").drop("shard")
    totals = rows.mapInArrow(_pass_upward(queue_rows), "key string, n_children long, n_leaves long, saved_tokens long")
    totals = totals.groupBy("key").agg(*[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")])

    ends = paths.where("last").select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    ends = ends.mapInArrow(_digest_ids, "key string, ends_sha256 string")
    parents = nodes.where("not leaf").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = join_measured(nodes.join(totals, "key").join(ends, "key", "left"), parents, "parent", "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
