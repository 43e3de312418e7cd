"""Rule-based quality filter built on tokeniser fertility.

A public vocabulary that was trained on ordinary prose encodes ordinary prose into few,
varied tokens.  Junk shows as short tokens (symbol runs, shouting), as characters the
vocabulary only reaches byte by byte, or as the same few tokens over and over.  Each
document is measured on its whole text:

* letters per token, so tokens spent on symbols count against the text,
* share of byte-fallback tokens,
* token entropy in bits,

and rejected when a measure leaves the band of the document's script; scripts without a
band of their own share a wide one.  Counts of words,
symbols, repeated lines and repeated three-word windows are returned beside it and give
the base rule: at least 50 words, at most half of them in repeated windows.

NULL and empty texts have no words and fail the base rule.  Every input row gives one
output row; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from shearline.llm import texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = list(b"#*$%&|<>")
WHITE_SPACE = list(b" \t\n\v\f\r")
# Bytes that start a UTF-8 character.
STARTS = [*range(0x80), *range(0xC0, 0x100)]
VOCABULARY = "piece_bpe_32k.model"


class Band(NamedTuple):
    """Accepted range of each measure."""

    min_letters_per_token: float
    max_letters_per_token: float
    max_byte_share: float
    min_entropy: float


# Accepted bands by script.  The vocabulary has whole syllables and words of the Latin and
# Cyrillic alphabets; scripts that it covers thinly fall back to bytes more often.
BANDS: dict[str, Band] = {
    "latin": Band(1.6, 8.0, 0.05, 4.5),
    "greek": Band(0.6, 6.0, 0.20, 4.0),
    "cyrillic": Band(1.2, 7.0, 0.10, 4.5),
    "semitic": Band(0.5, 5.0, 0.30, 4.0),
    "indic": Band(0.2, 5.0, 0.90, 3.5),
    "cjk": Band(0.2, 3.0, 0.90, 3.5),
    "hangul": Band(0.2, 3.0, 0.95, 3.5),
    "vietnamese": Band(0.8, 7.0, 0.15, 4.5),
    "armenian": Band(0.5, 6.0, 0.30, 3.8),
    "georgian": Band(0.5, 6.0, 0.20, 3.6),
    "ethiopic": Band(0.2, 3.0, 0.95, 3.4),
    "khmer": Band(0.2, 5.0, 0.90, 3.5),
    "burmese": Band(0.2, 5.0, 0.90, 3.5),
}
# For all other scripts.  Letters that are spelt in bytes repeat the same first bytes, so
# clean text has a low entropy too.
WIDE_BAND = Band(0.1, 8.0, 1.0, 2.5)

# First byte of the UTF-8 form of each script's letters.
LEAD_BYTES: dict[str, list[int]] = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD4)],
    "semitic": [*range(0xD6, 0xDC)],
    "indic": [0xE0],
    "cjk": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEB, 0xEE)],
    "armenian": [0xD5],
    "other": [*range(0xDC, 0xE0)],
}

# Second byte, where scripts share the first one with each other, with punctuation or with emoji.
SECOND_BYTES: dict[int, dict[str, list[int]]] = {
    0xE1: {
        "burmese": [*range(0x80, 0x83)],
        "georgian": [0x83, 0xB2],
        "hangul": [*range(0x84, 0x88)],
        "ethiopic": [*range(0x88, 0x8F)],
        "khmer": [0x9E, 0x9F],
        "vietnamese": [*range(0xB8, 0xBC)],
        "greek": [*range(0xBC, 0xC0)],
        "other": [*range(0x8F, 0x9E), *range(0xA0, 0xB2), *range(0xB3, 0xB8)],
    },
    0xE2: {"other": [*range(0xB0, 0xB8)]},
    0xEA: {"other": [*range(0x80, 0xB0)], "hangul": [*range(0xB0, 0xC0)]},
    0xF0: {"other": [*range(0x90, 0x9D), 0x9E], "cjk": [*range(0xA0, 0xB4)]},
}

MEASURES = StructType(
    [
        StructField("n_words", LongType()),
        StructField("word_chars", LongType()),
        StructField("n_symbols", LongType()),
        StructField("n_dup_lines", LongType()),
        StructField("n_repeat_words", LongType()),
        StructField("base_failed", BooleanType()),
        StructField("script", StringType()),
        StructField("letters_per_token", DoubleType()),
        StructField("byte_share", DoubleType()),
        StructField("token_entropy", DoubleType()),
        StructField("kept", BooleanType()),
    ]
)


def _vocabulary(path: str) -> tuple[texts.WordTokens, np.ndarray]:
    """Token ids of words under a vocabulary, and which ids stand for a single byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])

    def encode(words: list[bytes]) -> list[list[int]]:
        return model.encode([word.decode("utf-8", "replace") for word in words], num_threads=1)

    return texts.WordTokens(encode), is_byte


def repeated_words(codes: np.ndarray, width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    ``codes`` number the words of one text.
    """
    starts = len(codes) - width + 1
    if starts < 2:
        return 0
    window = codes[:starts]
    for k in range(1, width):
        if k > 1:  # numbering the shorter windows anew keeps the products small
            window = np.unique(window, return_inverse=True)[1]
        window = window * (int(codes.max()) + 1) + codes[k : k + starts]
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated = np.flatnonzero(np.isin(window, twice))
    covered = np.zeros(len(codes), dtype=bool)
    for k in range(width):
        covered[repeated + k] = True
    return int(covered.sum())


def letters_by_script(text: bytes, bytes_found: np.ndarray) -> dict[str, int]:
    """How many letters of each script a text has, given how often each byte occurs in it."""
    letters = {script: int(bytes_found[lead].sum()) for script, lead in LEAD_BYTES.items()}
    for first, scripts in SECOND_BYTES.items():
        if bytes_found[first]:
            values = np.frombuffer(text, dtype=np.uint8)
            seconds = np.bincount(values[1:][values[:-1] == first], minlength=256)
            for script, second in scripts.items():
                letters[script] = letters.get(script, 0) + int(seconds[second].sum())
    return letters


def main_script(letters: Mapping[str, int]) -> str:
    """The script with the most letters.

    Vietnamese is mostly plain Latin letters; one in twenty with its own marks tells it apart.
    """
    script = max(letters, key=letters.get)
    return "vietnamese" if script == "latin" and 20 * letters.get("vietnamese", 0) > letters["latin"] else script


def measure(text: bytes, vocabulary: texts.WordTokens, is_byte: np.ndarray, bands: Mapping[str, Band]) -> tuple:
    """The values of MEASURES for one whole text."""
    words = text.split()
    codes = vocabulary.codes(words)
    bytes_found = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = repeated_words(codes)
    base_failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)

    letters = letters_by_script(text, bytes_found)
    script = main_script(letters)
    band = bands.get(script, WIDE_BAND)
    letters_per_token = byte_share = entropy = None
    fits = False
    if words:
        tokens = vocabulary.ids(codes)
        ordered = np.sort(tokens)
        ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
        shares = np.diff(ends, prepend=-1) / len(tokens)
        letters_per_token = sum(letters.values()) / len(tokens)
        byte_share = float(np.count_nonzero(is_byte[tokens])) / len(tokens)
        entropy = max(0.0, float(-(shares @ np.log2(shares))))
        fits = (
            band.min_letters_per_token <= letters_per_token <= band.max_letters_per_token
            and byte_share <= band.max_byte_share
            and entropy >= band.min_entropy
        )
    return (
        len(words),
        int(bytes_found[STARTS].sum() - bytes_found[WHITE_SPACE].sum()),
        int(bytes_found[SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeats,
        base_failed,
        script,
        letters_per_token,
        byte_share,
        entropy,
        not base_failed and fits,
    )


def quality_measures(
    docs: DataFrame,
    text: str = "text",
    bands: Mapping[str, Band] = BANDS,
    vocabulary_file: str | None = None,
    into: str = "quality",
) -> DataFrame:
    """All columns of ``docs`` followed by the column ``into``, a struct of MEASURES, in place of any such column."""
    path = vocabulary_file or texts.tokenizer_file(VOCABULARY)
    schema = StructType([*(f for f in docs.schema if f.name != into), StructField(into, MEASURES)])
    kept = [f.name for f in schema][:-1]

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary, is_byte = texts.loaded(_vocabulary, path)
        rows = [measure(t, vocabulary, is_byte, bands) for t in texts.utf8(batch.column(text))]
        columns = list(zip(*rows)) or [[] for _ in MEASURES]
        types = {"string": pa.string(), "long": pa.int64(), "bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
        fields = [pa.array(c, type=types[f.dataType.simpleString()]) for c, f in zip(columns, MEASURES)]
        measures = pa.StructArray.from_arrays(fields, names=MEASURES.names)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), measures], names=[*kept, into])

    return texts.map_batches(docs, convert, schema, tokenises=True)


def quality_filter(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, unchanged, that pass the base rule and the band of their script."""
    into = texts.unused_name(docs, "quality")
    return quality_measures(docs, text, into=into, **options).filter(F.col(into)["kept"]).select(docs.columns)
