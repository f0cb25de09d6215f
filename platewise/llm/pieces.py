"""Encode text into SentencePiece ids with the original byte span of every piece, and decode it."""

from __future__ import annotations

import struct
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

SPACE = "▁"
_CACHE_WORDS = 400_000
_BATCH_BYTES = 1_000_000
_ROWS_AT_ONCE = 256


class CharacterMap:
    """The compiled character map of a model: a double-array trie from byte strings to replacements.

    Its layout is public: the trie's size in bytes, 32-bit trie units, then the
    replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.replacements = compiled[4 + size :]
        self.starts: dict[str, bool] = {}

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest mapped prefix of ``data[at:]`` and its replacement; length 0 if none."""
        best, value, node = 0, 0, self._offset(self.units[0]) if self.units else 0
        for length, byte in enumerate(data[at : at + 64] if self.units else b"", 1):
            node ^= byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                best, value = length, self.units[node] & 0x7FFFFFFF
        return best, self.replacements[value : self.replacements.index(0, value)] if best else b""


class PieceCodec:
    """A SentencePiece model with offset-preserving encoding.

    Normalisation keeps, for every normalised byte, the original byte it came from.
    Pieces cover the normalised text without gaps, so the sum of their lengths leads
    from each piece to its original span.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        kinds = model_pb2.ModelProto.SentencePiece
        self.lengths = np.array(
            [1 if p.type == kinds.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces], dtype=np.int64
        )
        texts = [p.piece for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        # Words can be encoded one by one if no piece reaches over the start of a word.
        self.by_word = (
            self.prefix and not self.trim and not self.map.units and SPACE in texts
            and not any(SPACE in t.lstrip(SPACE) for t in texts)
            and all(p.type != kinds.USER_DEFINED for p in proto.pieces)
            and proto.trainer_spec.byte_fallback
            and not proto.trainer_spec.treat_whitespace_as_suffix
        )
        #: Ids of known words as 32-bit integers: lists of them would take several times the memory.
        self.words: dict[str, bytes] = {"": self._packed([self.processor.piece_to_id(SPACE)])}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and per byte of it (and its end) the original byte offset."""
        data = text.encode()
        if not data:
            return b"", np.zeros(1, np.int64)
        if not self.map.units and not self.trim:
            place = np.arange(len(data) + 1)
            return (b" " + data, np.concatenate(([0], place))) if self.prefix else (data, place)
        out, places, at = bytearray(), [], 0
        while at < len(data):
            length, new = self.map.longest_prefix(data, at)
            if not length:
                length = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
                new = data[at : at + length]
            for byte in new:
                if not (self.trim and byte == 32 and (not out or out[-1] == 32)):
                    out.append(byte)
                    places.append(at)
            at += length
        while self.trim and out[-1:] == b" ":
            at = places.pop()
            out.pop()
        if self.prefix and out:
            out[:0], places[:0] = b" ", places[:1]
        return bytes(out), np.array([*places, at], dtype=np.int64)

    def encode(self, text: str) -> list[int]:
        """The library's ids for the text; with a fitting model each distinct word is encoded once."""
        if not text:
            return []
        if not self.by_word:
            return self.processor.encode(text)
        ids, words, blanks = [], self.words, 0
        for word in text.split(" "):
            if not word:
                blanks += 1
                continue
            if blanks:
                word, blanks = " " * blanks + word, 0
            known = words.get(word)
            if known is None:
                if len(words) >= _CACHE_WORDS:
                    words.clear()
                    words[""] = self._packed([self.processor.piece_to_id(SPACE)])
                known = words[word] = self._packed(self.processor.encode(word))
            ids.append(known)
        if blanks:
            ids.append(self._packed(self.processor.encode(" " * (blanks - 1))) if blanks > 1 else words[""])
        return array("i", b"".join(ids)).tolist()

    def ends(self, text: str, ids: list[int]) -> np.ndarray:
        """Original byte offset at which each piece ends; the next piece starts there."""
        _, places = self.normalise(text)
        lengths = self.lengths[ids]
        unknown = np.flatnonzero(np.asarray(ids) == self.processor.unk_id())
        if len(unknown):
            pieces = self.processor.encode(text, out_type=str)
            lengths[unknown] = [len(pieces[i].replace(SPACE, " ").encode()) for i in unknown]
        return places[np.cumsum(lengths)]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``ends`` (original byte offset after each piece) and ``decoded`` text.

    Ids are those of the library without begin and end marks. The model file is read
    once by the caller and sent to the tasks. Null and empty texts have no pieces. One
    row comes back for each row given; extra columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches):
        codec = PieceCodec(model)
        names, types = ("doc_id", "ids", "ends", "decoded"), (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string())
        for batch in (b.slice(first, _ROWS_AT_ONCE) for b in batches for first in range(0, b.num_rows, _ROWS_AT_ONCE)):
            rows, size = [], 0
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = codec.encode(text or "")
                rows.append((doc_id, np.array(ids, np.int32), codec.ends(text or "", ids).astype(np.int32), codec.processor.decode(ids)))
                size += len(text or "")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(encode, "doc_id long, ids array<int>, ends array<int>, decoded string")
