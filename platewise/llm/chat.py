"""Formatting of conversations with text, images, audio and documents as training text.

Each turn becomes ``<|im_start|>role``, a line break, its content and ``<|im_end|>`` with a
line break. Its content is a list of typed parts, which may hold further parts. A visitor
flattens them in order: texts stay, every attachment leaves a placeholder such as
``<|image|>`` and is recorded with its reference and the tokens that it will take up.

``<|`` inside texts gets a backslash before its bar, so texts can't pose as marks;
``read_turn`` takes it out again.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 800

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ATTACHMENT = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())])
_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "position", "start")]
    + [("formatted", pa.string()), ("learned", pa.list_(_SPAN)), ("attachments", pa.list_(_ATTACHMENT))]
)
_DIGEST_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def escape(text: str) -> str:
    """Text without ``<|``; a backslash parts the two."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _number(part: dict, name: str) -> float:
    value = part.get(name)
    return max(0.0, value) if isinstance(value, (int, float)) and math.isfinite(value) else 0.0


@dataclass
class PartVisitor:
    """Flattens typed parts into text with placeholders.

    Offsets are code points from ``start``. A new type of part needs a ``visit_`` method
    named after it.
    """

    start: int
    pending: str = ""
    pieces: list[str] = field(default_factory=list)
    texts: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part) -> None:
        """Add one part. What is no known part is kept as text."""
        kind = part.get("type") if isinstance(part, dict) else None
        method = getattr(self, f"visit_{kind}", None) if isinstance(kind, str) else None
        if method:
            method(part)
        else:
            self.visit_text({"text": part if isinstance(part, str) else json.dumps(part, ensure_ascii=False)})

    def visit_text(self, part: dict) -> None:
        text = part.get("text")
        self.pending += text if isinstance(text, str) else ""

    def visit_image(self, part: dict) -> None:
        patches = math.ceil(_number(part, "width") / IMAGE_PATCH) * math.ceil(_number(part, "height") / IMAGE_PATCH)
        self._attach("image", part, patches)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil(_number(part, "seconds") * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        """A document's own parts follow its placeholder; without any, its pages are counted."""
        inner = part.get("parts")
        inner = inner if isinstance(inner, list) else []
        self._attach("document", part, 0 if inner else math.ceil(_number(part, "pages")) * DOCUMENT_TOKENS_PER_PAGE)
        for child in inner:
            self.visit(child)

    def close_text(self) -> None:
        """Write the texts since the last attachment; as one, so that no mark arises where two meet."""
        if self.pending:
            text, self.pending = escape(self.pending), ""
            self.texts.append({"start": self.start, "end": self.start + len(text)})
            self._add(text)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.close_text()
        ref = part.get("ref")
        self.attachments.append({"kind": kind, "ref": ref if isinstance(ref, str) else None, "start": self.start, "tokens": max(1, tokens)})
        self._add(f"<|{kind}|>")

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        self.start += len(text)


def content_parts(text: str | None, content: str | None) -> list:
    """The parts of a turn: those listed in ``content`` as JSON, else its text."""
    if content is not None:
        try:
            parts = json.loads(content)
        except ValueError:
            parts = content
        return parts if isinstance(parts, list) else [parts]
    return [text or ""]


def format_turn(role: str | None, parts: list, start: int = 0) -> tuple[str, list[dict], list[dict]]:
    """A turn as text that begins at ``start``, the spans to learn from, and its attachments."""
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    head = f"{TURN_START}{name}\n"
    visitor = PartVisitor(start + len(head))
    for part in parts:
        visitor.visit(part)
    visitor.close_text()
    learned = visitor.texts if role == LEARNED_ROLE else []
    return head + "".join(visitor.pieces) + TURN_END, learned, visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its attachments."""
    name, content = formatted[len(TURN_START) : -len(TURN_END)].split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(re.sub(r"<\|\w+\|>", "", content))


def _format_batches(batches) -> Iterator[pa.RecordBatch]:
    last, position, start = object(), 0, 0
    for batch in batches:
        rows = []
        for conv_id, role, text, content in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text", "content"))):
            if conv_id != last:
                last, position, start = conv_id, 0, 0
            formatted, learned, attachments = format_turn(role, content_parts(text, content), start)
            rows.append({"conv_id": conv_id, "position": position, "start": start, "formatted": formatted, "learned": learned, "attachments": attachments})
            position, start = position + 1, start + len(formatted)
        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def format_chats(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``, and ``content`` if there are attachments), formatted.

    The formatted turns of a conversation, joined by ``position``, are its training text;
    ``start`` is a turn's place in it, and ``learned`` and ``attachments`` hold places in it too.
    They follow each other in one partition, so a reader can pass through conversations
    of any length without holding one as a whole.

    ``content`` lists parts as JSON, such as ``{"type": "image", "ref": "a.png", "width": 640,
    "height": 480}``; if it is null, ``text`` is the only part. Null texts and roles are empty.
    Turns are ordered by ``turn`` (null first), then role, text and content. Repeated rows are
    turns of their own, and rows without ``conv_id`` form one conversation. Other columns are ignored.
    """
    content = F.col("content") if "content" in turns.columns else F.lit(None)
    rows = turns.select("conv_id", "turn", "role", "text", content.cast("string").alias("content"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "content")
    return rows.select("conv_id", "role", "text", "content").mapInArrow(_format_batches, from_arrow_schema(_ARROW_SCHEMA))


def _digest_batches(batches) -> Iterator[pa.RecordBatch]:
    last, row = object(), None

    def closed() -> dict:
        return row | {name: row[name].hexdigest() for name in ("turns_sha256", "loss_sha256")}

    for batch in batches:
        done = []
        for conv_id, start, formatted, learned in zip(*(batch[name].to_pylist() for name in ("conv_id", "start", "formatted", "learned"))):
            if conv_id != last:
                if row:
                    done.append(closed())
                last = conv_id
                row = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
            role, text = read_turn(formatted)
            row["n_turns"] += 1
            row["turns_sha256"].update(f"{role}\n{text}\n".encode())
            row["formatted_chars"] += len(formatted)
            for span in learned:
                text = unescape(formatted[span["start"] - start : span["end"] - start])
                row["loss_chars"] += len(text)
                row["loss_sha256"].update(text.encode())
        yield pa.RecordBatch.from_pylist(done, _DIGEST_SCHEMA)
    if row:
        yield pa.RecordBatch.from_pylist([closed()], _DIGEST_SCHEMA)


def digest_chats(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from each conversation that ``format_chats`` wrote, as counts and digests.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break, and
    ``loss_sha256`` the texts to learn from. Lengths are in code points.
    """
    return formatted.select("conv_id", "start", "formatted", "learned").mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
