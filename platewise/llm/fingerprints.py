"""Document fingerprints from content-defined chunks, and how much two documents share."""

from __future__ import annotations

import hashlib
from base64 import b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.hashing import mix64, range_hashes

MIN_CHUNK, NORMAL_CHUNK, MAX_CHUNK = 8, 24, 96
_STRICT, _LOOSE = np.uint32(0x3F << 26), np.uint32(0x7 << 29)
_GEAR = (mix64(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_ITEM = np.dtype([("digest", ">u8"), ("bytes", ">u4")])


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash (h = 2h + value of the byte) after each byte; 32 bits, so 32 bytes of memory."""
    h = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        shifted = h[:-reach] << np.uint32(reach)
        h = h.copy()
        h[reach:] += shifted
    return h


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of content-defined chunks of 8 to 96 bytes.

    A chunk ends where the gear hash has six zero bits, and after 24 bytes where it
    has three, which keeps lengths near the normal one. Boundaries depend on
    nearby bytes only, so an edit moves only the chunks around it.
    """
    h = _gear_hashes(data)
    loose = np.flatnonzero((h & _LOOSE) == 0)
    strict = ((h[loose] & _STRICT) == 0).tolist()
    ends, start = [], 0
    for at, firm in zip((loose + 1).tolist(), strict):
        while at - start > MAX_CHUNK:
            start += MAX_CHUNK
            ends.append(start)
        length = at - start
        if length >= NORMAL_CHUNK or (firm and length >= MIN_CHUNK):
            start = at
            ends.append(at)
    while len(data) - start > MAX_CHUNK:
        start += MAX_CHUNK
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    return np.array(ends, dtype=np.int64)


def fingerprint(text: str) -> np.ndarray:
    """Distinct chunk digests in order, each with the bytes that its chunks cover."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return np.zeros(0, _ITEM)
    ends = chunk_ends(data)
    starts = np.concatenate(([0], ends[:-1]))
    digests, which = np.unique(range_hashes(data, starts, ends), return_inverse=True)
    out = np.zeros(len(digests), _ITEM)
    out["digest"], out["bytes"] = digests, np.bincount(which, ends - starts)
    return out


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Shared bytes over the bytes of the shorter document: 1 if one holds the other, 0 if nothing is shared."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, i, j = np.intersect1d(a["digest"], b["digest"], assume_unique=True, return_indices=True)
    shared = np.minimum(a["bytes"][i], b["bytes"][j]).sum()
    return float(shared / min(a["bytes"].sum(), b["bytes"].sum()))


def encode_fingerprint(print_: np.ndarray) -> str:
    return b64encode(print_.tobytes()).decode()


def with_next_rows(docs: DataFrame) -> DataFrame:
    """Rows in runs by ascending ``doc_id``, each run followed by the first row of the next run.

    Adds ``_run`` and ``_guest`` (true for the borrowed row). The last run borrows the
    first row of all. Each partition holds whole runs in order, so a task that streams
    it sees every document with its successor, and the text is shuffled once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    quantiles = [i / parts for i in range(1, parts)]
    cuts = sorted(set(docs.approxQuantile("doc_id", quantiles, 0.1 / parts)))
    run = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<long>"), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    run = F.when(F.col("doc_id").isNull(), 0).otherwise(run)
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    firsts = docs.groupBy(run.alias("run")).agg(F.min(order).alias("first")).orderBy("run").collect()
    runs, heads = [r["run"] for r in firsts], [r["first"] for r in firsts]
    if not runs:
        return docs.select("doc_id", "text", F.lit(0).alias("_run"), F.lit(False).alias("_guest"))

    def looked_up(values: list[int]):
        return F.map_from_arrays(F.array(*map(F.lit, runs)), F.array(*map(F.lit, values)).cast("array<long>"))[F.col("_home")]

    lender = F.when(order == looked_up(heads), looked_up(runs[-1:] + runs[:-1]).cast("int"))
    own = F.struct(F.col("_home").alias("run"), F.lit(False).alias("guest"))
    lent = F.when(lender.isNotNull(), F.struct(lender.alias("run"), F.lit(True).alias("guest")))
    places = F.array_compact(F.array(own, lent))
    return (
        docs.withColumn("_home", run)
        .withColumn("_at", F.explode(places))
        .select("doc_id", "text", F.col("_at.run").alias("_run"), F.col("_at.guest").alias("_guest"))
        .repartition(parts, "_run")
        .sortWithinPartitions("_run", "_guest", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    )


_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text and an edited version of it, and compare.

    The edited version ends in the start of the next document by ``doc_id`` instead
    of its own last quarter; the last document is followed by the first. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (containment, 0 to 1). Null texts count as empty; two empty texts are
    alike, an empty and another text share nothing. Rows with equal ids stand in
    order of their texts' hashes; null ids come first. Extra columns are ignored.
    """

    def compare(batches):
        before, rows = None, []
        for batch in batches:
            for doc_id, text, run, guest in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                if before and before[2] == run:
                    rows.append(_compare(before[0], before[1], before[3], text, print_ := fingerprint(text)))
                    before = None if guest else (doc_id, text, run, print_)
                elif not guest:
                    before = (doc_id, text, run, fingerprint(text))
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_pylist(rows, _RESULT)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, _RESULT)

    rows = with_next_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    return rows.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _compare(doc_id: int, text: str, own: np.ndarray, next_text: str, next_print: np.ndarray) -> dict:
    replaced = len(text) // 4
    edited = text[: len(text) - replaced] + next_text[:replaced]
    edited_print = fingerprint(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": encode_fingerprint(own),
        "edited_fingerprint": encode_fingerprint(edited_print),
        "near_edited": containment(own, edited_print),
        "near_next": containment(own, next_print),
    }
