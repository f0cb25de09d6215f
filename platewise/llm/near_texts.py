"""Find near-duplicate texts with ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import components
from platewise.llm.hashing import mix64, range_hashes, text_blocks, word_ranges
from platewise.llm.sizing import join_measured, merged, stored
from platewise.sources.lake import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS, BANDS, BAND_ROWS = 128, 25, 5
ID_ROWS = 2_000_000
BLOCK_TEXTS, BLOCK_BYTES, BLOCK_ITEMS = 1000, 16_000_000, 4096

_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` words in a row and how often each occurs; fewer words make one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = min(size, len(words))
    rows = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        rows = rows * _ODD + words[k : k + len(rows)]
    return np.unique(mix64(rows), return_counts=True)


def signature(items: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash: each register keeps the item that first arrives at it.

    An item arrives by a Poisson process whose rate is its share of the weights; its
    hash seeds the waiting times and the registers. Items stop once their next arrival
    is later than all registers. Two signatures agree in a register with the
    probability Jaccard similarity of the two weighted sets.
    """
    times, winners = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    rates, clock, step = weights / weights.sum(), np.zeros(len(items)), 0
    while len(items):
        ahead = max(1, 4 * registers // len(items))
        draws = mix64(items[:, None] + _ODD * np.arange(step + 1, step + ahead + 1, dtype=np.uint64))
        waits = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / rates[:, None]
        arrivals = clock[:, None] + np.cumsum(waits, axis=1)
        register = (mix64(draws) % np.uint64(registers)).astype(np.int64)
        sooner = arrivals < times[register]
        at, when, who = register[sooner], arrivals[sooner], np.broadcast_to(items[:, None], draws.shape)[sooner]
        order = np.argsort(-when, kind="stable")
        times[at[order]], winners[at[order]] = when[order], who[order]
        clock, step = arrivals[:, -1], step + ahead
        going = clock < times.max()
        items, rates, clock = items[going], rates[going], clock[going]
    return winners


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets; the plain one if all weights are equal."""
    items = np.union1d(a[0], b[0])
    x, y = np.zeros(len(items)), np.zeros(len(items))
    x[np.searchsorted(items, a[0])] = a[1] / a[1].sum()
    y[np.searchsorted(items, b[0])] = b[1] / b[1].sum()
    order = np.argsort(y / (x + y), kind="stable")
    x, y = x[order], y[order]
    both = (x > 0) & (y > 0)
    above, below = np.cumsum(x)[both], (y.sum() - np.cumsum(y))[both]
    return float((1 / (above / x[both] + below / y[both])).sum())


def likely_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Index pairs (i, j) of all sets whose similarity may reach the limit; those left out cannot.

    With shares x and y of the weights, the similarity is at most the sum of max(x, y) over
    common items, divided by that over all items. Matrix products give it for all pairs.
    """
    sets, n = left + right, len(left)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shares = np.concatenate([s["weight"] / max(1, s["weight"].sum()) for s in sets])
    top = np.array([s["weight"].max(initial=1) / max(1, s["weight"].sum()) for s in sets])
    _, items, counts = np.unique(np.concatenate([s["item"] for s in sets]), return_inverse=True, return_counts=True)
    items = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[items]
    order = np.argsort(items, kind="stable")
    rows, shares, items = rows[order], shares[order], items[order]
    common, least = np.zeros((n, len(right)), np.float32), np.zeros((n, len(right)), np.float32)
    for first in range(0, items.max(initial=-1) + 1, BLOCK_ITEMS):
        part = slice(*np.searchsorted(items, [first, first + BLOCK_ITEMS]))
        share = np.zeros((len(sets), BLOCK_ITEMS), np.float32)
        share[rows[part], items[part] - first] = shares[part]
        has = (share > 0).astype(np.float32)
        common += share[:n] @ has[n:].T + has[:n] @ share[n:].T
        least += share[:n] @ share[n:].T
    least /= np.maximum(top[:n, None], top[None, n:])
    return np.argwhere(common - least >= (similarity - 1e-3) * (2 - least))


def _word_blocks(batch: pa.RecordBatch):
    """Yield (id, word hashes, text bytes) of every text in the batch, words in lower case."""
    for ids, data, offsets in text_blocks(batch.column(0), pc.utf8_lower(batch.column(1).cast(pa.string()))):
        starts, ends, text = word_ranges(data, offsets, _SEPARATOR)
        hashes = range_hashes(data, starts, ends)
        edges = np.searchsorted(text, np.arange(len(ids) + 1))
        for i, doc_id in enumerate(ids.to_pylist()):
            yield doc_id, hashes[edges[i] : edges[i + 1]], data[offsets[i] : offsets[i + 1]]


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: id, a 128-bit hash of its words, and one hash for each band of its signature."""

    def sketch(batches):
        for batch in batches:
            ids, contents, bands = [], [], []
            for doc_id, words, data in _word_blocks(batch):
                if len(words):
                    whole = words * np.arange(1, 2 * len(words), 2, dtype=np.uint64)
                    content = (mix64(words + whole).sum(), mix64(whole).sum())
                    rows = signature(*shingles(words))[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
                    mixed = np.arange(BANDS, dtype=np.uint64)
                    for k in range(BAND_ROWS):
                        mixed = mix64(mixed * _ODD + rows[:, k])
                    bands.append(mixed.view(np.int64))
                else:
                    content = tuple(range_hashes(data, np.array([0, 0]), np.array([len(data), len(data) // 2])))
                    bands.append(np.zeros(0, np.int64))
                ids.append(doc_id)
                contents.append(np.array(content, np.uint64).tobytes())
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["id", "content", "bands"]
                )

    return docs.mapInArrow(sketch, "id long, content binary, bands array<long>")


_SET = np.dtype([("item", "<u8"), ("weight", "<u4")])


def _item_sets(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """``id`` and packed shingles (``items``) of the texts with the given ids, of which there are at most ``n_ids``."""

    def sets(batches):
        for batch in batches:
            ids, packed = [], []
            for doc_id, words, _ in _word_blocks(batch):
                items, weights = shingles(words)
                row = np.zeros(len(items), _SET)
                row["item"], row["weight"] = items, weights
                ids.append(doc_id)
                packed.append(row.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["id", "items"])

    texts = join_measured(docs.toDF("id", "text"), ids.distinct(), "id", "left_semi", ID_ROWS, at_most=n_ids)
    return checkpointed(merged(texts).mapInArrow(sets, "id long, items binary"))


def _similar(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The distinct pairs (a, b) whose texts reach the similarity, compared exactly."""
    pairs, n_pairs = stored(pairs.distinct())

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), _SET), np.frombuffer(b.as_buffer(), _SET)
                keep.append(probability_jaccard((a["item"], a["weight"]), (b["item"], b["weight"])) >= similarity - 1e-9)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    items = _item_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), 2 * n_pairs)
    both = pairs.join(items.toDF("a", "items_a"), "a").join(items.toDF("b", "items_b"), "b")
    return checkpointed(merged(both.select("a", "b", "items_a", "items_b")).mapInArrow(compare, "a long, b long"))


def _similar_between_groups(docs: DataFrame, members: DataFrame, n_members: int, similarity: float) -> DataFrame:
    """Pairs (a, b) that link different groups of a bucket, one for each text and group at most.

    ``members`` has bucket, id, group and main (the bucket's largest group). Every text
    outside the main group is compared with all of the bucket, block by block, so a
    task holds two blocks of a large bucket and no pair leaves it unless it is a link.
    """
    rows = members.join(_item_sets(docs, members.select("id"), n_members), "id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.length("items")) / BLOCK_BYTES)).cast("int")
    rows = join_measured(rows, rows.groupBy("bucket").agg(F.greatest(blocks, F.lit(1)).alias("blocks")), "bucket")
    own, every = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.expr("sequence(0, blocks - 1)")
    columns = ["bucket", "id", "group", "items"]
    one = rows.where("group != main").select(*columns, F.lit(True).alias("one"), own.alias("i"), F.explode(every).alias("j"))
    other = rows.select(*columns, F.lit(False).alias("one"), F.explode(every).alias("i"), own.alias("j"))

    def link(block: pa.Table) -> pa.Table:
        ids, groups = block["id"].to_numpy(), block["group"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), _SET) for x in block["items"]]
        is_one = block["one"].to_numpy()
        left, right, found = np.flatnonzero(is_one), np.flatnonzero(~is_one), {}
        if len(left) and len(right):
            for i, j in likely_pairs([sets[k] for k in left], [sets[k] for k in right], similarity):
                i, j = left[i], right[j]
                if groups[i] != groups[j] and (i, groups[j]) not in found:
                    a, b = sets[i], sets[j]
                    if probability_jaccard((a["item"], a["weight"]), (b["item"], b["weight"])) >= similarity - 1e-9:
                        found[i, groups[j]] = ids[j]
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array(list(found.values()), pa.int64())})

    return checkpointed(merged(one.union(other).groupBy("bucket", "i", "j").applyInArrow(link, "a long, b long")))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose five-word shingles reach the similarity, directly or through others.

    Returns one row for each ``doc_id``: ``class_id`` (smallest id of its group) and
    ``kept`` (true for that one). Texts are compared by words in any case, without
    punctuation. Texts without words are grouped if they are equal; null counts as
    empty. Rows that share an id are one document. Rows with a null id are left out.

    Equal texts are grouped first, and one of each goes on. Texts that meet in a band
    are compared with the smallest id there. Where a band still holds texts of several
    groups, those outside its largest group are compared with all others, in blocks;
    so no link is lost and no large group is paired with itself. Texts at the similarity limit share a band with probability 0.9999.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    rows = checkpointed(_sketches(docs))
    first = checkpointed(merged(rows.groupBy("content").agg(F.min(F.struct("id", "bands")).alias("first"), F.count("*").alias("n"))))
    repeated = first.where("n > 1").select("content", F.col("first.id").alias("b"))
    links = join_measured(rows.select("id", "content"), repeated, "content").select(F.col("id").alias("a"), "b").where("a != b")

    buckets = first.select("first.id", F.explode("first.bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1")
    members, _ = stored(join_measured(buckets, shared.select("bucket", "pivot"), "bucket"))
    near = _similar(docs, members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")), similarity)
    groups = components(near)
    members = join_measured(members.where("id != pivot").select("bucket", "id"), groups, "id", "left", ID_ROWS)
    members = members.select("bucket", "id", F.coalesce("component", "id").alias("group"))
    parts = members.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.max(F.struct("n", "group")).alias("main"), F.count("*").alias("groups"))
    members, n_members = stored(join_measured(members, mixed.where("groups > 1").select("bucket", F.col("main.group").alias("main")), "bucket"))
    if n_members:
        near = groups.union(_similar_between_groups(docs, members, n_members, similarity))
    groups = components(links.union(near))
    ids = rows.select(F.col("id").alias("doc_id")).distinct()
    class_id = F.coalesce("component", "doc_id")
    return ids.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept")
    )
