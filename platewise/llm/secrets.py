"""Find credentials in text by fixed patterns and by reading assignments."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
MIN_SCORE = 0.5

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"(?<![=!<>:+*/%&|^-])(?::=|=>|=(?![=~])|:(?![:/]))[ \t]*")
_NAME = re.compile(r"""([A-Za-z_$][\w.$-]*)["']?\]?[ \t]*\Z""", re.ASCII)
_OPERAND = re.compile(
    r"""(?:[rbuf]{0,2})(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')|([A-Za-z_$][\w.$]*+(?![\w/+=@-]))|([^\s"'`,;(){}\[\]<>]+)""",
    re.ASCII,
)
_JOIN = re.compile(r"[ \t]*[+.][ \t]*(?=[\"'A-Za-z_$])")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_NAME_WINDOW = 128

#: Words that stand for a type or for no value, so they are neither a target nor a secret.
_TYPE_WORDS = frozenset("any byte bytes char cstring none nsstring null nvarchar object rune str string text undefined varchar".split())
_ARGUMENTS = r"[\[<(][^\[\]<>()=\n]*+[\]>)]"
for _ in range(2):
    _ARGUMENTS = rf"[\[<(](?:[^\[\]<>()=\n]|{_ARGUMENTS})*+[\]>)]"
_TYPE = rf"(?:[&*?]|\[\w*\]|'\w+[ \t]+)*+[A-Za-z_][\w.:]*+(?:{_ARGUMENTS})?(?:\[\])*[?!]?"
#: A declared name followed by its type: ``name: type``, ``name string``, ``name As String``, ``var name type``.
_TYPED = re.compile(
    rf"""(?<![\w$.-])(?<!\bif )(?<!\bwhile )(?<!\bnot )(?<!\band )(?<!\bor )(?<!\bin )([A-Za-z_$][\w.$-]*+)["']?[?!]?"""
    rf"""(?:[ \t]*:[ \t]*{_TYPE}(?:[ \t]*\|[ \t]*{_TYPE})*|[ \t]+(?:[Aa]s[ \t]+)?(?:[*?]|\[\w*\])*(?i:{"|".join(sorted(_TYPE_WORDS, key=len, reverse=True))})(?:\(\w*\))?)[ \t]*\Z"""
    rf"""|\b(?:var|const)[ \t]+([A-Za-z_$][\w$]*+)[ \t]+{_TYPE}[ \t]*\Z""",
    re.ASCII,
)

#: How strongly one part of a target's name says that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.5, "key": 0.4, "access": 0.3, "api": 0.4,
    "signing": 0.4, "encryption": 0.4, "bearer": 0.6,
}
_PLACEHOLDER = re.compile(r"(?i)^(?:change_?me|example|placeholder|none|null|true|false|undefined|your.*|test|dummy|\W*|x+|(.)\1*)$|\$\{|\{\{|^<")


def name_score(name: str) -> float:
    """Sensitivity of an assignment's target, from the parts of its name."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    return min(1.0, sum(NAME_WEIGHTS.get(p, 0.0) for p in set(parts)))


def literal_score(value: str) -> float:
    """How much a literal looks generated rather than written: length, mixed classes, entropy."""
    if len(value) < 6 or _PLACEHOLDER.search(value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return min(1.0, 0.2 * classes + entropy / 6 - 0.3 * (" " in value))


def _targets(text: str, operator: re.Match) -> list[str]:
    """Names that an assignment may give its value to: the declared one before a type, and the word before the operator."""
    window = max(0, operator.start() - _NAME_WINDOW), operator.start()
    typed = _TYPED.search(text, *window) if operator[0].rstrip().endswith("=") else None
    name = _NAME.search(text, *window)
    names = [typed[1] or typed[2]] if typed else []
    return names + [name[1]] if name and name[1] not in names and name[1].lower() not in _TYPE_WORDS else names


def assignments(text: str) -> Iterator[tuple[str, str, list[tuple[int, int]]]]:
    """Yield (name, value, spans) for every assignment of a literal, constants resolved.

    Reads ``name = value``, ``name: value``, ``"name": "value"``, ``name := value``,
    ``name => value``, ``name: type = value`` and ``name type = value``; where the word
    before the operator may be a name or a type, both readings are given. Operands
    joined by ``+`` or ``.`` are put together. A name on the right is replaced by the
    constant it was last given. The spans are those of all literals that the value is
    made of, wherever they stand; unknown names count only if there is no literal.
    """
    constants: dict[str, tuple[str, list[tuple[int, int]]]] = {}
    for operator in _OPERATOR.finditer(text):
        names = _targets(text, operator)
        if not names:
            continue
        at, values, literals, unknown = operator.end(), [], [], []
        while operand := _OPERAND.match(text, at):
            double, single, word, bare = operand.groups()
            if word is not None and word.lower() in _TYPE_WORDS:
                break
            if word is not None and word in constants:
                value, spans = constants[word]
                values.append(value)
                literals += spans
            else:
                group = next(i for i, part in enumerate(operand.groups(), 1) if part is not None)
                values.append(operand[group])
                (literals if word is None else unknown).append(operand.span(group))
            follows = _JOIN.match(text, operand.end()) if bare is None else None
            if not follows:
                break
            at = follows.end()
        if values:
            value = "".join(values)
            spans = [s for s in dict.fromkeys(literals or unknown) if s[0] < s[1]]
            for name in names:
                constants[name] = (value, spans)
                yield name, value, spans


def find_secrets(text: str) -> list[tuple[int, int, str, str, float]]:
    """All findings as (start, end, kind, name, score), by start, then kind in the order of KINDS."""
    found = [(m.start(), m.end(), "access", "", 1.0) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), m.end(), "hex", "", 1.0) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign", m[1], 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        literals = {}
        for name, value, spans in assignments(text):
            score = name_score(name)
            score = score and score * literal_score(value)
            if score >= MIN_SCORE:
                for span in spans:
                    literals[span] = max(literals.get(span, ("", 0.0)), (name, score), key=lambda x: x[1])
        found += [(start, end, "literal", name, score) for (start, end), (name, score) in literals.items()]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2]), f[1]))


FINDING = "array<struct<start:int,end:int,kind:string,name:string,score:double>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``: every finding in the whole text, with code-point spans.

    Kinds: ``assign`` (credential word with a value), ``access`` (cloud access key id),
    ``hex`` (long lower-case hex run) and ``literal`` (value of an assignment whose
    target's name is sensitive; one finding for each literal it is joined from). Null and empty texts have no findings; one row
    comes back for each row given; extra columns are ignored.
    """

    def scan(batches):
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("name", pa.string()), ("score", pa.float64())]))
        for batch in batches:
            rows = [
                [dict(zip(("start", "end", "kind", "name", "score"), f)) for f in find_secrets(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, secrets {FINDING}")


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with every finding replaced; overlapping findings become one mark."""
    out, at = [], 0
    for start, end, *_ in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with secrets replaced by a mark and ``n_chars`` brought up to date.

    Texts without findings, and nulls, stay as they are.
    """

    def clean(batches):
        for batch in batches:
            texts = [redact(t) if t else t for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
