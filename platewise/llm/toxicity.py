"""Grade toxicity with a cumulative-link ordinal regression over words and word stems."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
REJECT_FROM = 0.5
GRADES = 3

_WORD = re.compile(r"\w+")
_STEMS = (4, 5)
_EVIDENCE = 16.0
_CACHE_WORDS = 500_000


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a lower-case word and of its stems, which related word forms share."""
    return tuple({crc32(word.encode()), *(crc32(f"{word[:n]}~".encode()) for n in _STEMS if len(word) >= n)})


@dataclass(frozen=True)
class SeverityModel:
    """P(grade > k) = sigmoid(sum of weights - threshold k); one weight a feature for all thresholds."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade, from 0 to the number of thresholds."""
        return sum(1 / (1 + np.exp(np.clip(t - scores, -50, 50))) for t in self.thresholds)


def _evidence(present: Counter, present_toxic: Counter, rows: int, toxic: int) -> list[int]:
    """Features whose presence goes with toxic texts beyond chance, by the likelihood ratio."""
    rate, kept = toxic / rows, []
    for feature, n in present_toxic.items():
        k, total = n, present[feature]
        share = k / total
        gain = k * np.log(share / rate) + ((total - k) * np.log((1 - share) / (1 - rate)) if k < total else 0.0)
        if share > rate and 2 * gain >= _EVIDENCE:
            kept.append(feature)
    return kept


def fit_severity(texts: list[np.ndarray], grades: np.ndarray, steps: int = 400, ridge: float = 0.02) -> SeverityModel:
    """Fit the model to feature sets and grades 0, 1, 2, ... by gradient descent.

    Without any toxic text, or with nothing else, the model gives every text grade 0.
    """
    toxic = grades > 0
    levels = int(grades.max(initial=0))
    if not toxic.any() or toxic.all():
        return SeverityModel({}, (50.0,))
    present = Counter(f for t in texts for f in t.tolist())
    present_toxic = Counter(f for t, bad in zip(texts, toxic) if bad for f in t.tolist())
    features = {f: i for i, f in enumerate(sorted(_evidence(present, present_toxic, len(texts), int(toxic.sum()))))}
    hits = [(row, features[f]) for row, t in enumerate(texts) for f in t.tolist() if f in features]
    row, column = np.array(hits, dtype=np.int64).reshape(-1, 2).T
    weights, thresholds = np.zeros(len(features)), np.linspace(1, 3, levels)
    above = grades[:, None] > np.arange(levels)
    moments = [np.zeros(len(features) + levels), np.zeros(len(features) + levels)]
    for step in range(1, steps + 1):
        scores = np.bincount(row, weights[column], len(texts))
        error = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50))) - above
        slope = np.concatenate(
            [np.bincount(column, error.sum(1)[row], len(features)) / len(texts) + ridge * weights / len(texts), -error.mean(0)]
        )
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, thresholds = weights - move[: len(features)], np.sort(thresholds - move[len(features) :])
    return SeverityModel(dict(zip(features, weights.tolist())), tuple(thresholds.tolist()))


def _text_features(text: str) -> np.ndarray:
    words = set(_WORD.findall(text.lower()))
    return np.fromiter({f for w in words for f in word_features(w)}, np.int64)


def grade_labels(texts: list[np.ndarray], toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Severity grades from yes/no labels: 0 for clean, and toxic texts by how many toxic terms they hold.

    Toxic terms are the features that go with toxic labels beyond chance; toxic texts
    are parted into equal groups by their number.
    """
    if not toxic.any() or toxic.all():
        return toxic.astype(np.int64)
    present = Counter(f for t in texts for f in t.tolist())
    marks = Counter(f for t, bad in zip(texts, toxic) if bad for f in t.tolist())
    terms = set(_evidence(present, marks, len(texts), int(toxic.sum())))
    counts = np.array([sum(f in terms for f in t.tolist()) for t in texts])
    cuts = np.quantile(counts[toxic], np.arange(1, grades) / grades)
    _, severity = np.unique(np.searchsorted(np.unique(cuts), counts[toxic], "left"), return_inverse=True)
    out = np.zeros(len(texts), dtype=np.int64)
    out[toxic] = severity + 1
    return out


def train_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0/1); rows with a null in either are left out.
    """
    sample = (
        labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "toxic")
        .limit(sample_rows)
    )

    def features(batches):
        for batch in batches:
            rows = [_text_features(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.int64()))], ["toxic", "features"])

    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("toxic", "text")
    table = known.mapInArrow(features, "toxic int, features array<long>").toArrow()
    texts = [np.asarray(x.values) for x in table.column("features").combine_chunks()]
    toxic = np.asarray(table.column("toxic"), dtype=np.int64) > 0
    return fit_severity(texts, grade_labels(texts, toxic))


def score_toxicity(docs: DataFrame, model: SeverityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """All columns of ``docs`` plus ``severity`` (expected grade) and ``toxic`` (severity reaches the limit).

    Columns of these two names are replaced. Null and empty texts hold no toxic
    terms. One row comes back for each row given.
    """
    given = docs.drop("severity", "toxic")
    known = model.weights

    def score(batches):
        seen: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                found = set()
                for word in set(_WORD.findall((text or "").lower())):
                    hit = seen.get(word)
                    if hit is None:
                        if len(seen) >= _CACHE_WORDS:
                            seen.clear()
                        hit = seen[word] = tuple(f for f in word_features(word) if f in known)
                    if hit:
                        found.update(hit)
                scores.append(sum(known[f] for f in sorted(found)))
            severity = model.expected(np.array(scores, dtype=float))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(severity), pa.array(severity >= reject_from)], [*batch.schema.names, "severity", "toxic"]
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema), "severity double", "toxic boolean"])
    return given.mapInArrow(score, schema)
