"""Score texts with a smoothed trigram model held in compact tries, one a shard of the vocabulary.

Texts are read in blocks. Each block asks the shard of a word once for each different
run of that word and the two before it, and sends along how often the run occurs in
training texts. The shard adds up these counts, packs them into a trie, looks up every
run that was asked for and answers in the same order. Back at the block, the answers
are laid over the tokens in reading order. So no task or machine holds the whole model,
a frequent run is sent once a block, and the rows and bytes that move grow with the
texts, not with the number of shards. Dirichlet smoothing makes this possible:

    P(w | v) = (count(v w) + m P(w)) / (count(v) + m)
    P(w | u v) = (count(u v w) + m P(w | v)) / (count(u v) + m)

The numerators are known in the shard of ``w``; the denominators come with the answer for
the token before.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.hashing import CASELESS_BYTE_VALUES, mix64, range_hashes, text_blocks, word_ranges
from platewise.sources.lake import checkpointed

ADDED = 0.1
CONTEXT_WEIGHT = 20.0
TOKENS_PER_SHARD = 2_000_000
SHARDS_AT_LEAST = 12

_SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_END = np.uint64(0x5E11D0F7E87A11ED)
_BLOCK_BYTES = 3_000_000
#: Bits of the hash of the word two places back; it only has to differ among runs that end in the same two words.
_OUTER_BITS = 24
#: Counts below this one are their own code; 0 stands for what no training text has.
_EXACT_COUNTS = 64


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in reading order with each text's end token, and the text number of each."""
    starts, ends, text = word_ranges(data, offsets, _SEPARATOR)
    n = len(offsets) - 1
    at = np.searchsorted(text, np.arange(n), "right")
    words = np.insert(range_hashes(data, starts, ends, CASELESS_BYTE_VALUES), at, _END)
    return words, np.insert(text, at, np.arange(n))


class MonotoneSequence:
    """Sorted integers in Elias-Fano form: low bits packed, high bits in unary, in one memory map."""

    def __init__(self, values: np.ndarray, universe: int):
        n = self.length = len(values)
        self.low_bits = max(0, (max(1, universe) // max(1, n)).bit_length() - 1)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.buckets = (universe >> self.low_bits) + 1
        shifts = np.arange(self.low_bits - 1, -1, -1, dtype=np.uint64)
        low = np.concatenate(
            [np.packbits((part[:, None] >> shifts & np.uint64(1)).astype(np.uint8)) for part in np.split(values, range(1 << 18, n, 1 << 18))]
        ) if self.low_bits and n else np.zeros(0, np.uint8)
        unary = np.zeros(-(-(n + self.buckets) // 64) * 64, np.uint8)
        unary[high + np.arange(n)] = 1
        unary[n + self.buckets :] = 1
        high_bytes = np.packbits(unary)
        zeros = np.concatenate(([0], np.cumsum(8 - _ONES[high_bytes])))
        zeros = zeros.astype(np.int32 if zeros[-1] < 1 << 31 else np.int64)
        self._map = mmap.mmap(-1, zeros.nbytes + len(low) + len(high_bytes) + 32)
        at = 0

        def place(array: np.ndarray, room: int = 0) -> np.ndarray:
            nonlocal at
            at = -(-at // 8) * 8
            view = np.frombuffer(self._map, array.dtype, len(array) + room, at) if len(array) + room else array
            view[: len(array)] = array
            at += view.nbytes
            return view

        self._zeros = place(zeros)
        low = place(low, 8)
        #: The eight bytes from each byte on, so that one read gets all low bits of a value.
        self._low = np.ndarray(len(low) - 7, ">u8", low, 0, (1,))
        self._high = place(high_bytes)

    def _lows(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), np.uint64)
        bit = index * self.low_bits
        value = self._low[bit >> 3].astype(np.uint64)
        return value << (bit & 7).astype(np.uint64) >> np.uint64(64 - self.low_bits)

    def _bucket_start(self, bucket: np.ndarray) -> np.ndarray:
        """Index of the first value in each bucket: the ones before the bucket's opening zero."""
        byte = np.maximum(np.searchsorted(self._zeros, bucket.astype(self._zeros.dtype), "left") - 1, 0)
        return byte * 8 + _SELECT_ZERO[self._high[byte], bucket - self._zeros[byte]] - bucket

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first stored value that is at least each given one, and whether it equals it."""
        bucket = (values >> np.uint64(self.low_bits)).astype(np.int64)
        low = values & np.uint64((1 << self.low_bits) - 1)
        first, last = self._bucket_start(bucket), self._bucket_start(bucket + 1)
        end = last.copy()
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) >> 1
            below = self._lows(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
            open_ = open_[first[open_] < last[open_]]
        found = first < end
        found[found] = self._lows(first[found]) == low[found]
        return first, found


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_ONES = _BITS.sum(1).astype(np.int64)
#: Position just past the k-th zero of a byte, for k from 0 to 8.
_SELECT_ZERO = np.array([[0, *(np.flatnonzero(bits == 0) + 1), *[8] * 8][:9] for bits in _BITS], dtype=np.int64)


def count_codes(counts: np.ndarray, largest: int) -> np.ndarray:
    """Counts in one byte each: small ones exactly, others by their logarithm."""
    step = np.log(max(largest, 2 * _EXACT_COUNTS) / _EXACT_COUNTS) / (255 - _EXACT_COUNTS)
    above = np.round(np.log(np.maximum(counts, _EXACT_COUNTS) / _EXACT_COUNTS) / step)
    return np.where(counts < _EXACT_COUNTS, counts, _EXACT_COUNTS + above).astype(np.uint8)


def coded_counts(codes: np.ndarray, largest: int) -> np.ndarray:
    """The counts that codes stand for."""
    values = np.arange(256.0)
    step = np.log(max(largest, 2 * _EXACT_COUNTS) / _EXACT_COUNTS) / (255 - _EXACT_COUNTS)
    values[_EXACT_COUNTS:] = _EXACT_COUNTS * np.exp(np.arange(256 - _EXACT_COUNTS) * step)
    return values[codes]


class ContextTrie:
    """For each word the words it was seen after, and for each such pair the words before it, with their counts.

    The first level is the sorted words. The second holds (word rank, word before) as
    one rising sequence, so a word's pairs lie in one range. A pair's place in it points
    to the third level, which holds (place of the pair, word before that) in the same
    form. The high bits of a sequence are these pointers, and a lookup is a successor
    search below the place found a level higher.
    """

    def __init__(self, words: int, pairs: np.ndarray, runs: np.ndarray, counts: np.ndarray):
        """``pairs`` are sorted keys, ``runs`` sorted (place in ``pairs``, word before) keys with their positive ``counts``."""
        of_pair = np.bincount((runs >> np.uint64(_OUTER_BITS)).astype(np.int64), counts, len(pairs)).astype(np.int64)
        self.largest = int(of_pair.max(initial=0))
        self.pairs = MonotoneSequence(pairs, words << 32)
        self.runs = MonotoneSequence(runs, len(pairs) << _OUTER_BITS)
        self.pair_codes, self.run_codes = count_codes(of_pair, self.largest), count_codes(counts, self.largest)

    def lookup(self, pairs: np.ndarray, sizes: np.ndarray, outers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the counts of pairs, and of runs: ``sizes`` tells how many of ``outers`` belong to each pair."""
        place, found = self.pairs.successor(pairs)
        pair_codes, run_codes = np.zeros(len(pairs), np.uint8), np.zeros(len(outers), np.uint8)
        pair_codes[found] = self.pair_codes[place[found]]
        below = np.flatnonzero(np.repeat(found, sizes))
        run, seen = self.runs.successor(np.repeat(place.astype(np.uint64), sizes)[below] << np.uint64(_OUTER_BITS) | outers[below])
        run_codes[below[seen]] = self.run_codes[run[seen]]
        return pair_codes, run_codes


def _packed(values: np.ndarray) -> bytes:
    """The bytes of integers, all lowest ones first: the higher ones are mostly zero and so compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _word_counts(docs: DataFrame) -> DataFrame:
    """Training tokens by word hash."""

    def count(batches):
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0), batch.column(1), _BLOCK_BYTES):
                words, n = np.unique(_tokens(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    train = docs.where(~F.col("held_out")).select("doc_id", "text")
    return train.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Block(NamedTuple):
    """Tokens of some whole texts, and their different (shard, word, context, outer context) runs in that order."""

    key: int
    ids: np.ndarray
    held_out: np.ndarray
    text: np.ndarray
    run: np.ndarray
    shards: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    outers: np.ndarray
    opens_word: np.ndarray
    opens_pair: np.ndarray


def _sort_keys(shard: np.ndarray, words: np.ndarray, context: np.ndarray, outer: np.ndarray, shards: int) -> np.ndarray:
    """One number for each token that sorts it by shard, and brings equal runs together.

    It has room for some bits of each hash. Where different runs share these, a run may come up
    twice in a block, which is counted and answered twice.
    """
    shard_bits = shards.bit_length()
    context_bits = (36 - shard_bits) * 2 // 3
    outer_bits = 36 - shard_bits - context_bits
    key = shard.astype(np.uint64) << np.uint64(28) | words >> np.uint64(36)
    key = key << np.uint64(context_bits) | context >> np.uint64(32 - context_bits)
    return key << np.uint64(outer_bits) | outer >> np.uint32(_OUTER_BITS - outer_bits)


def _read_blocks(batches, shards: int, hot: np.ndarray) -> Iterator[_Block]:
    """Blocks of texts, named by a hash of their words; words in ``hot`` are spread over shards by context."""
    for batch in batches:
        held_out = np.asarray(batch.column(2))
        first = 0
        for ids, data, offsets in text_blocks(batch.column(0), batch.column(1), _BLOCK_BYTES):
            words, text = _tokens(data, offsets)
            before = np.concatenate(([np.uint64(0)], words[:-1]))
            before[before == _END] = 0
            context = (mix64(before) >> np.uint64(32)).astype(np.uint32)
            # The first token of a text has nothing two places back.
            outer = np.concatenate((context[:1], context[:-1])) >> np.uint32(32 - _OUTER_BITS)
            outer[before == 0] = 0
            spread = np.where(np.isin(words, hot), context, 0).astype(np.uint64)
            shard = (mix64(words ^ spread) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(_sort_keys(shard, words, context, outer, shards), kind="stable")
            s, w, c, o = shard[order], words[order], context[order], outer[order]
            opens_word = np.ones(len(order), bool)
            opens_word[1:] = (s[1:] != s[:-1]) | (w[1:] != w[:-1])
            opens_pair = opens_word.copy()
            opens_pair[1:] |= c[1:] != c[:-1]
            opens_run = opens_pair.copy()
            opens_run[1:] |= o[1:] != o[:-1]
            run = np.empty(len(order), np.uint32)
            run[order] = np.cumsum(opens_run) - 1
            place = np.arange(len(words), dtype=np.uint64)
            key = int(mix64(words + mix64(place)).sum(dtype=np.uint64).view(np.int64))
            out = held_out[first : first + len(ids)]
            first += len(ids)
            yield _Block(key, np.asarray(ids), out, text, run, *(x[opens_run] for x in (s, w, c, o, opens_word, opens_pair)))


def _binary_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _questions(docs: DataFrame, shards: int, hot: np.ndarray) -> DataFrame:
    """One row for each block and shard: the runs to look up and their number in training texts.

    ``pairs`` tells how many different pairs each word ends, and ``runs`` how many runs each pair does.
    """
    names = ["shard", "block", "words", "pairs", "contexts", "runs", "outers", "counts"]
    types = [pa.int32(), pa.int64(), *[pa.binary()] * 6]

    def ask(batches):
        for block in _read_blocks(batches, shards, hot):
            counts = np.bincount(block.run[~block.held_out[block.text]], minlength=len(block.words)).astype(np.uint32)
            edges = np.flatnonzero(np.diff(block.shards, prepend=-1, append=-1))
            rows = []
            for start, end in zip(edges[:-1], edges[1:]):
                word, pair = np.flatnonzero(block.opens_word[start:end]), np.flatnonzero(block.opens_pair[start:end])
                pairs = np.diff(np.searchsorted(pair, word), append=len(pair)).astype(np.uint32)
                runs = np.diff(pair, append=end - start).astype(np.uint32)
                numbers = [_packed(x) for x in (runs, block.outers[start:end], counts[start:end])]
                parts = block.words[start:end][word].tobytes(), _packed(pairs), block.contexts[start:end][pair].tobytes(), *numbers
                rows.append((int(block.shards[start]), block.key, *parts))
            yield _binary_batch(rows, names, types)

    schema = "shard int, block long, words binary, pairs binary, contexts binary, runs binary, outers binary, counts binary"
    return docs.mapInArrow(ask, schema).repartitionById(shards, F.col("shard"))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order; for many of them, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def _answer_shard(rows: list[tuple], hot: dict[int, int]) -> Iterator[tuple]:
    """Add up one shard's counts, build its trie and answer every row: counts of its words, codes of its pairs and runs."""
    asked = [np.frombuffer(r[2], np.uint64) for r in rows]
    known = _distinct(np.concatenate(asked))
    keys = [
        np.repeat(np.searchsorted(known, words).astype(np.uint64), _unpacked(r[3], np.uint32)) << np.uint64(32) | np.frombuffer(r[4], np.uint32)
        for r, words in zip(rows, asked)
    ]
    pairs = _distinct(np.concatenate(keys))
    # Only what training texts have goes into the trie.
    runs, counts = [], []
    for r, wanted in zip(rows, keys):
        n = _unpacked(r[7], np.uint32)
        place = np.repeat(np.searchsorted(pairs, wanted).astype(np.uint64), _unpacked(r[5], np.uint32))
        runs.append((place << np.uint64(_OUTER_BITS) | _unpacked(r[6], np.uint32))[n > 0])
        counts.append(n[n > 0])
    runs, place = np.unique(np.concatenate(runs), return_inverse=True)
    seen = np.bincount(place, np.concatenate(counts), len(runs)).astype(np.int64)
    del place, counts
    of_run = (runs >> np.uint64(_OUTER_BITS)).astype(np.int64)
    n_words = np.bincount((pairs[of_run] >> np.uint64(32)).astype(np.int64), seen, len(known)).astype(np.int64)
    for i in np.flatnonzero(np.isin(known, np.fromiter(hot, np.uint64, len(hot)))):
        n_words[i] = hot[int(known[i])]
    opens = np.diff(of_run, prepend=-1) > 0
    trained, of_run = of_run[opens], np.cumsum(opens) - 1
    runs = of_run.astype(np.uint64) << np.uint64(_OUTER_BITS) | runs & np.uint64((1 << _OUTER_BITS) - 1)
    trie = ContextTrie(len(known), pairs[trained], runs, seen)
    del pairs, runs, seen, of_run, trained
    for row, words, wanted in zip(rows, asked, keys):
        codes = trie.lookup(wanted, _unpacked(row[5], np.uint32), _unpacked(row[6], np.uint32))
        yield row[1], row[0], trie.largest, _packed(n_words[np.searchsorted(known, words)]), *(c.tobytes() for c in codes)


def _score_block(tokens: dict, answers: list[dict], normaliser: float, context_weight: float, train_texts: int) -> pa.RecordBatch:
    """Sum the logarithms of every text of a block from the answers of all shards."""
    run = _unpacked(tokens["runs"], np.uint32)
    length = int(run.max()) + 1
    word, pair = (np.cumsum(np.unpackbits(np.frombuffer(tokens[c], np.uint8), count=length)) - 1 for c in ("opens_word", "opens_pair"))
    count = np.concatenate([_unpacked(a["counts"], np.int64) for a in answers])[word[run]]
    of_pair, of_run = (np.concatenate([coded_counts(np.frombuffer(a[c], np.uint8), a["largest"]) for a in answers]) for c in ("pair_codes", "run_codes"))
    of_pair, of_run = of_pair[pair[run]], of_run[run]
    starts = np.frombuffer(tokens["starts"], np.int64)
    before, pair_before = np.concatenate(([0], count[:-1])), np.concatenate(([0.0], of_pair[:-1]))
    before[starts] = train_texts
    # A text's first token has only the start before it.
    of_run[starts] = pair_before[starts] = 0
    chance = context_weight * (count + ADDED) / normaliser
    chance = context_weight * (of_pair + chance) / (before + context_weight)
    model = np.log10((of_run + chance) / (pair_before + context_weight))
    sums = [np.add.reduceat(x, starts) for x in (np.ones(len(run), np.int64), (count > 0).astype(np.int64), np.log10(count + ADDED), model)]
    ids, held_out = np.frombuffer(tokens["ids"], np.int64), np.frombuffer(tokens["held_out"], bool)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, held_out, *sums)], ["doc_id", "held_out", "n_tokens", "n_known", "base", "model"])


_ANSWER = "block long, shard int, largest long, counts binary, pair_codes binary, run_codes binary"
_TOKENS = "block long, runs binary, opens_word binary, opens_pair binary, starts binary, ids binary, held_out binary"


def score_texts(docs: DataFrame, context_weight: float = CONTEXT_WEIGHT, tokens_per_shard: int = TOKENS_PER_SHARD) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts not held out.

    ``docs`` has ``doc_id``, ``text`` and boolean ``held_out``. Tokens are runs between
    white space, A-Z lower-cased, and one end token a text. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-0.1
    unigram) and score (smoothed trigram). Null and empty texts are one end token. Rows
    that share an id are scored as one text; null ids likewise. An empty table gives no
    rows; without training texts all words are equally likely. Extra columns are ignored.
    ``docs`` is read three times and must give the same rows in the same order each time, as
    a stored table does; the job fails if it does not.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    counts = checkpointed(_word_counts(docs))
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = max(SHARDS_AT_LEAST, -(-train_tokens // tokens_per_shard))
    hot_rows = counts.where(F.col("n") > max(1, train_tokens // (8 * shards))).collect()
    hot = {r["word"] % (1 << 64): r["n"] for r in hot_rows}
    ends = counts.where(F.col("word") == int(_END.view(np.int64))).first()
    train_texts = ends["n"] if ends else 0
    normaliser = train_tokens + ADDED * (distinct + 1)
    hot_words = np.fromiter(hot, np.uint64, len(hot))

    def answer(batches):
        rows = [r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))]
        if rows:
            types = [pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 3]
            for row in _answer_shard(rows, hot):
                yield _binary_batch([row], ["block", "shard", "largest", "counts", "pair_codes", "run_codes"], types)

    def lay_out(batches):
        for b in _read_blocks(batches, shards, hot_words):
            starts = np.searchsorted(b.text, np.arange(len(b.ids)))
            row = b.key, _packed(b.run), *(x.tobytes() for x in (np.packbits(b.opens_word), np.packbits(b.opens_pair), starts, b.ids, b.held_out))
            yield _binary_batch([row], ["block", "runs", "opens_word", "opens_pair", "starts", "ids", "held_out"], [pa.int64(), *[pa.binary()] * 6])

    def score(batches):
        rows = [r for b in batches for r in b.to_pylist()]
        answers: dict[int, dict[int, dict]] = {}
        for row in rows:
            if row["run_codes"] is not None:
                answers.setdefault(row["block"], {})[row["shard"]] = row
        for row in rows:
            if row["runs"] is not None:
                if row["block"] not in answers:
                    raise RuntimeError("The texts changed between two reads; pass a stored table.")
                found = answers[row["block"]]
                yield _score_block(row, [found[s] for s in sorted(found)], normaliser, context_weight, train_texts)

    answers = _questions(docs, shards, hot_words).mapInArrow(answer, _ANSWER)
    blocks = answers.unionByName(docs.mapInArrow(lay_out, _TOKENS), allowMissingColumns=True).repartition(shards, "block")
    sums = blocks.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double")
    totals = sums.groupBy("doc_id").agg(F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "model")])
    return totals.select(
        F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")).alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(normaliser))).alias("base_score"),
        F.col("model").alias("score"),
    )
