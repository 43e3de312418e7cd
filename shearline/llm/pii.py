"""Personal data in text: patterns propose spans, checks confirm them, context words score them.

Kinds found:

* ``email``, ``ip`` (four parts up to 255), ``card`` (16 to 19 digits that pass the Luhn
  check) and ``phone`` (international, 8 to 15 digits).  Their form or checksum is proof
  enough: they are always reported, and context only raises their score.
* ``iban``: an account number of its country's length whose mod-97 checksum holds.
* ``card`` of 13 to 15 digits: one in ten harmless numbers of that length passes the Luhn
  check, so these also need a context word close by to reach the reporting score.

Matches of one kind are leftmost and don't overlap; a match that fails its check is dropped
without a second try inside it.  Account numbers are the exception: what follows one may look
like its next group, so each is also tried without its last groups.  Positions count code points and the end is exclusive.

NULL is treated as the empty text, which has no spans.  Every pattern is scanned in time
proportional to the text, also on very long runs of letters or digits.  Each row is judged
by itself, so repeated rows give repeated results and an empty table an empty one.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from shearline.llm import texts

BASE_KINDS = ("email", "ip", "card", "phone")
REPORT_SCORE = 0.5
CONTEXT_CHARS = 40

SPAN = StructType(
    [
        StructField("kind", StringType()),
        StructField("start", LongType()),
        StructField("end", LongType()),
        StructField("score", DoubleType()),
    ]
)

# Words that make a number nearby likelier to be of the kind, in the corpus's languages.
CONTEXT = {
    "email": ("mail", "contact", "kontakt", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
CONTEXT_WORDS = {kind: re.compile(r"\b(?:" + "|".join(words) + r")\b", re.IGNORECASE) for kind, words in CONTEXT.items()}

# An address is found from its @: the characters before it, then the domain after it.
EMAIL_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins at the first digit of a run, so later digits needn't be tried.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
# Characters of an account number by country; other countries' may have any length.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}
NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number's check digits hold: letters count from A = 10."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in EMAIL_LOCAL:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    match = IBAN.search(text)
    while match:
        groups = match[0].split(" ")
        # After a number that fails, the search goes on at its second group.
        free = match.start() + len(groups[0])
        for n in range(len(groups), 0, -1):
            account = "".join(groups[:n])
            length = IBAN_LENGTHS.get(account[:2], len(account))
            if len(account) == length and 15 <= length <= 34 and mod_97(account):
                free = match.start() + len(" ".join(groups[:n]))
                yield match.start(), free
                break
        match = IBAN.search(text, free)


def _proposed(text: str) -> Iterator[tuple[str, int, int, float]]:
    """(kind, start, end, score before context) of every confirmed span."""
    for start, end in _emails(text):
        yield "email", start, end, 0.9
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *match.span(), 0.7
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *match.span(), 0.8 if len(digits) >= 16 else 0.3
    for match in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            yield "phone", *match.span(), 0.7
    for start, end in _ibans(text):
        yield "iban", start, end, 0.8


def find_spans(text: str) -> list[Span]:
    """All personal data of one text, by kind and then by position."""
    if "@" not in text and not any(digit in text for digit in "0123456789"):
        return []
    found = []
    for kind, start, end, score in _proposed(text):
        around = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
        if CONTEXT_WORDS[kind].search(around):
            score = min(1.0, score + 0.3)
        if score >= REPORT_SCORE:
            found.append(Span(kind, start, end, score))
    return found


def is_base(span: Span, text: str) -> bool:
    """Whether form or checksum alone prove the span: the four kinds, cards of 16 digits or more."""
    return span.kind in BASE_KINDS and (span.kind != "card" or len(NOT_DIGIT.sub("", text[span.start : span.end])) >= 16)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlaps become one."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def _digest(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _texts(batch: pa.RecordBatch, text: str) -> list[str]:
    return [t.decode("utf-8", "replace") for t in texts.utf8(batch.column(text))]


def find_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``pii``, an array of spans; a column of that name is replaced."""
    schema = StructType([*(f for f in docs.schema if f.name != "pii"), StructField("pii", ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spans = [[s._asdict() for s in find_spans(t)] for t in _texts(batch, text)]
        columns = [batch.column(c) for c in schema.names[:-1]]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], names=schema.names)

    return texts.map_batches(docs, convert, schema)


def redact_pii(docs: DataFrame, text: str = "text", length: str | None = None) -> DataFrame:
    """``docs`` with personal data replaced by its kind, for example ``<email>``.

    ``length`` names a column of text lengths in code points to bring up to date.  Texts
    without personal data, NULL included, stay as they are.
    """
    schema = docs.schema

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns = {name: batch.column(name) for name in schema.names}
        changed = {}
        for row, value in enumerate(_texts(batch, text)):
            if spans := find_spans(value):
                changed[row] = redact(value, spans)
        if changed:
            new = columns[text].to_pylist()
            for row, value in changed.items():
                new[row] = value
            columns[text] = pa.array(new, columns[text].type)
            if length:
                sizes = columns[length].to_pylist()
                for row, value in changed.items():
                    sizes[row] = len(value)
                columns[length] = pa.array(sizes, columns[length].type)
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=schema.names)

    return texts.map_batches(docs, convert, schema)


def pii_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts of the four base kinds, a digest of their spans and the list of all spans."""
    counts = [StructField(f"n_{kind}", LongType()) for kind in BASE_KINDS]
    digests = [StructField("base_sha256", StringType()), StructField("spans", StringType())]
    schema = StructType([docs.schema[key], *counts, *digests])

    def row(value: str) -> tuple:
        spans = find_spans(value)
        base = [s for s in spans if is_base(s, value)]
        per_kind = [sum(s.kind == kind for s in base) for kind in BASE_KINDS]
        return *per_kind, hashlib.sha256(_digest(base).encode()).hexdigest(), _digest(spans)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = [row(value) for value in _texts(batch, text)]
        columns = [list(c) for c in zip(*rows)] or [[] for _ in schema.names[1:]]
        types = [pa.int64()] * len(counts) + [pa.string()] * 2
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        yield pa.RecordBatch.from_arrays([batch.column(key), *arrays], names=schema.names)

    return texts.map_batches(docs.select(key, text), convert, schema)
