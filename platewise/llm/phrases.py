"""Mining of phrases whose words occur together far more often than chance.

Phrases have 2 to 5 words, lie within a piece of text between punctuation marks, and
are counted for each language. A phrase can only be frequent if each of its parts is,
so candidates are narrowed in passes over the text:

1. Single words are counted.
2. Adjacent words that are both frequent are tallied as pairs, by hashes of ``PAIR_BITS`` bits.
3. Phrases are tallied where every adjacent pair in them is frequent by those hashes.
4. The phrases whose tallies reach the limit form double-array tries. Every text
   position enters a trie at once and goes one word deeper at each level; the
   accepting states reached are counted, and these counts summed over all tasks.

Words and phrases are hashes up to the fourth pass. What is sent to every task
has a fixed size: filters of ``FILTER_BITS`` bits, which let through some infrequent
phrases but lose none, and one trie of about ``TRIE_PHRASES`` phrases at a time. More
phrases mean more tries, and one more pass over the text for each.

Null texts are empty, a null language is ``und``, and other columns are ignored. Repeated
rows count each time. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.hashing import BYTE_VALUES, CASELESS_BYTE_VALUES, mix64, range_hashes, text_blocks, word_ranges
from platewise.sources.lake import checkpointed

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
FILTER_BITS = 27
PAIR_BITS = 40
TRIE_PHRASES = 200_000

_SEGMENT_BITS = 20
_SEGMENT_STATES = 1 << 14
_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_SEPARATES = _ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


# Words of a block of texts.


class Words:
    """All words of a block of texts: byte ranges, hashes, and whether each is followed by a word of its piece."""

    def __init__(self, rows: np.ndarray, langs: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.starts, self.ends, texts = word_ranges(data, offsets, _SEPARATES)
        self.rows = rows[texts]
        lang_bytes = langs.cast(pa.large_string())
        lang_ends = np.frombuffer(lang_bytes.buffers()[1], np.int64)[lang_bytes.offset :][: len(langs) + 1]
        lang_data = lang_bytes.buffers()[2]
        lang_data = np.frombuffer(lang_data, np.uint8) if lang_data is not None and lang_data.size else np.zeros(0, np.uint8)
        lang_keys = range_hashes(lang_data, lang_ends[:-1], lang_ends[1:], BYTE_VALUES)
        # The language is scrambled once more, as a word may be spelled like its own language or another one.
        self.keys = range_hashes(data, self.starts, self.ends, CASELESS_BYTE_VALUES) ^ mix64(~lang_keys)[self.rows]
        marks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data], dtype=np.int32)])
        self.linked = (texts[1:] == texts[:-1]) & (marks[self.starts[1:]] == marks[self.ends[:-1]])

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at these places, A-Z in lower case."""
        starts, sizes = self.starts[at], self.ends[at] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[self.data[taken]]))


def _blocks(batches) -> Iterator[tuple[Words, pa.Array]]:
    for batch in batches:
        for rows, data, offsets in text_blocks(pa.array(np.arange(batch.num_rows)), batch["text"]):
            yield Words(rows.to_numpy(), batch["lang"], data, offsets), batch["lang"]


def _append(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash of each phrase with one more word."""
    return ((phrases << np.uint64(7)) | (phrases >> np.uint64(57))) ^ words


def _appended(phrase: Column, word: Column) -> Column:
    """The same as ``_append``, for columns."""
    return F.shiftleft(phrase, 7).bitwiseOR(F.shiftrightunsigned(phrase, 57)).bitwiseXOR(word)


# Passes 1 to 3: tallies.


def _tally_words(batches):
    for words, langs in _blocks(batches):
        _, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [langs.take(pa.array(words.rows[first])), words.spelled(first).cast(pa.string()), pa.array(counts)], ["lang", "phrase", "n"]
        )


def _hash_words(batches):
    """The same rows with the hash of their only word."""
    for batch in batches:
        keys = [words.keys.view(np.int64) for words, _ in _blocks([batch.rename_columns(["lang", "text", "n"])])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))], ["lang", "phrase", "n", "key"])


def _tally_batch(phrases: np.ndarray, parents: np.ndarray, words: np.ndarray, size: int) -> pa.RecordBatch:
    _, first, counts = np.unique(phrases, return_index=True, return_counts=True)
    columns = [pa.array(parents[first].view(np.int64)), pa.array(words[first].view(np.int64)), pa.array(np.full(len(first), size, np.int32)), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, ["parent", "word", "size", "n"])


def _contains(segments: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (segments[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _tally_pairs(frequent):
    def tally(batches):
        for words, _ in _blocks(batches):
            known = _contains(frequent.value, words.keys)
            at = np.flatnonzero(words.linked & known[:-1] & known[1:])
            pairs = _append(words.keys[at], words.keys[at + 1]) & np.uint64((1 << PAIR_BITS) - 1)
            pairs, counts = np.unique(pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["key", "n"])

    return tally


def _tally_phrases(frequent_pairs, max_words: int):
    def tally(batches):
        for words, _ in _blocks(batches):
            keys = words.keys
            phrases = _append(keys[:-1], keys[1:])
            pairs = words.linked & _contains(frequent_pairs.value, phrases)
            at = np.flatnonzero(pairs)
            phrases = phrases[at]
            yield _tally_batch(phrases, keys[at], keys[at + 1], 2)
            for size in range(3, max_words + 1):
                inside = at + size - 2 < len(pairs)
                at, phrases = at[inside], phrases[inside]
                goes_on = pairs[at + size - 2]
                at, phrases = at[goes_on], phrases[goes_on]
                last = keys[at + size - 1]
                longer = _append(phrases, last)
                yield _tally_batch(longer, phrases, last, size)
                phrases = longer

    return tally


def _filter(keys: DataFrame):
    """A broadcast bit array of fixed size in which the bit of every key is set."""

    def segment(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << _SEGMENT_BITS, bool)
        bits[rows["at"].to_numpy()] = True
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    places = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    places = keys.select(F.shiftright(places, _SEGMENT_BITS).alias("segment"), places.bitwiseAND(F.lit((1 << _SEGMENT_BITS) - 1)).alias("at")).distinct()
    filled = np.zeros((1 << (FILTER_BITS - _SEGMENT_BITS), 1 << (_SEGMENT_BITS - 3)), np.uint8)
    for row in places.groupBy("segment").applyInPandas(segment, "segment long, bits binary").collect():
        filled[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(filled.ravel())


# Pass 4: tries.


class Trie:
    """A double-array trie over word numbers.

    The state after word ``w`` in state ``s`` is ``base[s] + w``, if ``check`` there is
    ``s + 1``. A first word is its own state, marked by 0.
    """

    def __init__(self, paths: np.ndarray, keys: np.ndarray):
        """``paths`` holds one phrase a row as word hashes, ``keys`` its hash; all its beginnings are rows too, or single words."""
        sizes = (paths != 0).sum(axis=1)
        self.words = np.unique(paths[paths != 0])
        numbers = np.searchsorted(self.words, paths).astype(np.int64)
        self.base = np.zeros(len(self.words), np.int32)
        self.check = np.full(len(self.words), -1, np.int32)
        self.keys = np.zeros(len(self.words), np.uint64)
        states = {(number,): number for number in np.unique(numbers[:, 0]).tolist()}
        self.check[list(states.values())] = 0
        self._next = len(self.words)
        for size in range(2, paths.shape[1] + 1):
            level = np.flatnonzero(sizes == size)
            if not len(level):
                break
            level = level[np.lexsort(numbers[level, :size].T[::-1])]
            parents, children = numbers[level, : size - 1], numbers[level, size - 1]
            edges = np.flatnonzero(np.concatenate([[True], (parents[1:] != parents[:-1]).any(axis=1), [True]]))
            groups = sorted(zip(edges[:-1].tolist(), edges[1:].tolist()), key=lambda g: g[0] - g[1])
            deeper = {}
            for first, last in groups:
                state = states[tuple(parents[first].tolist())]
                places = self._place(children[first:last]) + children[first:last]
                self.base[state] = places[0] - children[first]
                self.check[places] = state + 1
                self.keys[places] = keys[level[first:last]]
                deeper.update(((*parents[first].tolist(), child), place) for child, place in zip(children[first:last].tolist(), places.tolist()))
            states = deeper

    def _place(self, children: np.ndarray) -> int:
        """The next base at which the slots of all children are free."""
        while True:
            self._grow(self._next + 64 + int(children[-1]) + 1)
            free = (self.check[(self._next + np.arange(64))[:, None] + children] == -1).all(axis=1)
            if free.any():
                self._next += int(np.argmax(free))
                return self._next
            self._next += 64

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])
            self.keys = np.concatenate([self.keys, np.zeros(more, np.uint64)])

    def count(self, keys: np.ndarray, linked: np.ndarray, max_words: int) -> np.ndarray:
        """How often each state is reached from any place in a run of words."""
        numbers = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = self.words[numbers] == keys
        at = np.flatnonzero(known & (self.check[numbers] == 0))
        states, counts = numbers[at], np.zeros(len(self.check), np.int64)
        for size in range(1, max_words):
            goes_on = at + size < len(keys)
            at, states = at[goes_on], states[goes_on]
            goes_on = linked[at + size - 1] & known[at + size]
            at, states = at[goes_on], states[goes_on]
            following = np.minimum(self.base[states] + numbers[at + size], len(self.check) - 1)
            accepted = self.check[following] == states + 1
            at, states = at[accepted], following[accepted]
            counts += np.bincount(states, minlength=len(counts))
        return counts


def _count_in_trie(trie, max_words: int):
    def count(batches):
        total = np.zeros(len(trie.value.check), np.int64)
        for words, _ in _blocks(batches):
            total += trie.value.count(words.keys, words.linked, max_words)
        if total.any():
            segments = [total[first : first + _SEGMENT_STATES].tobytes() for first in range(0, len(total), _SEGMENT_STATES)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(segments))), pa.array(segments)], ["segment", "counts"])

    return count


def _sum_states(trie):
    """Sum the counts that tasks made of each segment of states; those of a segment follow each other."""

    def summed(segment: int, total: np.ndarray) -> pa.RecordBatch:
        found = np.flatnonzero(total)
        keys = trie.value.keys[segment * _SEGMENT_STATES + found]
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(total[found])], ["key", "a"])

    def add(batches):
        last, total = None, None
        for batch in batches:
            for segment, counts in zip(batch["segment"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), np.int64)
                if segment == last:
                    total += counts
                    continue
                if last is not None:
                    yield summed(last, total)
                last, total = segment, counts.copy()
        if last is not None:
            yield summed(last, total)

    return add


def _phrase_counts(docs: DataFrame, candidates: DataFrame, max_words: int) -> DataFrame | None:
    """``key`` and ``a``, the number of occurrences, of every candidate."""
    tries = -(-candidates.count() // TRIE_PHRASES)
    counts = []
    for number in range(tries):
        members = candidates.where(F.pmod(F.xxhash64(F.col("words")[0]), F.lit(tries)) == number).select("key", "words").toArrow()
        if not members.num_rows:
            continue
        paths = np.zeros((members.num_rows, max_words), np.uint64)
        lists = members["words"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        paths[np.arange(max_words) < sizes[:, None]] = lists.flatten().to_numpy().view(np.uint64)
        trie = docs.sparkSession.sparkContext.broadcast(Trie(paths, members["key"].to_numpy().view(np.uint64)))
        segments = docs.mapInArrow(_count_in_trie(trie, max_words), "segment long, counts binary")
        counts.append(segments.repartition("segment").sortWithinPartitions("segment").mapInArrow(_sum_states(trie), "key long, a long"))
    return reduce(DataFrame.union, counts) if counts else None


# Scores.


def _spelled(words: DataFrame, tallied: DataFrame, max_words: int) -> DataFrame:
    """Language, text and word hashes of the tallied phrases, each put together from a shorter one and a word."""
    one = words.select("lang", "phrase", "key", F.array("key").alias("words"))
    last = words.select(F.col("key").alias("word"), F.col("phrase").alias("_last"))
    levels = [one]
    for size in range(2, max_words + 1):
        links = tallied.where(F.col("size") == size).select("parent", "word", F.col("key").alias("_key"))
        text = F.concat_ws(" ", "phrase", "_last").alias("phrase")
        joined = levels[-1].join(links, F.col("key") == F.col("parent")).join(last, "word")
        levels.append(joined.select("lang", text, F.col("_key").alias("key"), F.concat("words", F.array("word")).alias("words")))
    return reduce(DataFrame.union, levels[1:])


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest score of each phrase over all places to cut it."""
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.array_join(F.slice(words, 1, F.col("k")), " "))
    cuts = cuts.withColumn("tail", F.array_join(F.slice(words, F.col("k") + 1, F.size("words")), " "))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(totals, "lang")
    score = F.expr("(CAST(a AS DECIMAL(38, 0)) * 1000 * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(best).select("lang", "phrase", "a", "n", "best.l", "best.r", "best.score")


def _not_contained(phrases: DataFrame) -> DataFrame:
    """Phrases that also occur outside of every longer phrase.

    If a phrase always lies inside some longer one, it does inside one with a single word more.
    """
    words = F.split("phrase", " ")
    parts = F.array(F.array_join(F.slice(words, 2, F.size("words")), " "), F.array_join(F.slice(words, 1, F.size("words") - 1), " "))
    longer = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(parts).alias("phrase")).distinct()
    return phrases.join(longer, ["lang", "phrase", "a"], "left_anti")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, max_words: int = MAX_WORDS) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text``, ``lang``) by how much their parts attract each other.

    A phrase with ``a >= min_count`` occurrences, cut in two parts that occur ``l`` and ``r``
    times among ``n`` words, scores ``floor(1000 * a * n / (l * r))``; its lowest-scoring
    cut counts. Phrases that only occur inside a longer one are left out. Ties go to the
    more frequent phrase, then by its text.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = docs.mapInArrow(_tally_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    # Rare words only count toward the total of their language.
    words = words.select("lang", F.when(F.col("n") >= min_count, F.col("phrase")).alias("phrase"), "n")
    words = checkpointed(words.groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = checkpointed(words.where("phrase is not null").mapInArrow(_hash_words, "lang string, phrase string, n long, key long"))

    pairs = docs.mapInArrow(_tally_pairs(_filter(words)), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    tallied = docs.mapInArrow(_tally_phrases(_filter(pairs.where(F.col("n") >= min_count)), max_words), "parent long, word long, size int, n long")
    tallied = tallied.groupBy("parent", "word", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    tallied = checkpointed(tallied.select("size", "parent", "word", _appended(F.col("parent"), F.col("word")).alias("key")))
    candidates = checkpointed(_spelled(words, tallied, max_words))
    counted = _phrase_counts(docs, candidates, max_words)
    if counted is None:
        return candidates.selectExpr("lang", "0L rank", "phrase", "0L a", "0L l", "0L r", "0L n", "0L score").where("false")
    phrases = checkpointed(candidates.join(counted, "key").where(F.col("a") >= min_count).select("lang", "phrase", "words", "a"))
    counts = words.select("lang", "phrase", "n").union(phrases.select("lang", "phrase", "a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _scored(_not_contained(phrases), counts, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
