"""Helpers shared by the text operators: Arrow text columns, words and token caches.

A word is a run of characters other than the ASCII white space (space and tab to
carriage return), which is what ``bytes.split()`` yields for UTF-8 text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The same words for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes 0x80-0xBF continue a UTF-8 character; all others start one.
CONTINUATION = bytes(range(0x80, 0xC0))
ROWS_TOGETHER = 1000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MARK_BITS = 1 << 23


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def loaded(load: Callable[[str], Any], path: str) -> Any:
    """What ``load`` makes of a vocabulary file; only the last one used stays in memory."""
    return load(path)


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; NULL becomes the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def n_characters(text: bytes) -> int:
    """Number of code points of UTF-8 text."""
    return len(text.translate(None, CONTINUATION))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def map_batches(
    df: DataFrame,
    convert: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType,
    tokenises: bool = False,
) -> DataFrame:
    """Apply ``convert`` to the Arrow batches of ``df``; it yields batches of ``schema``.

    Batches come in parts of ``ROWS_TOGETHER`` rows, as Python's form of a text takes several
    times its size.  The session's limit of rows sent to Python at once is lowered to as many,
    since both sides hold a whole batch of texts.  Unless ``convert`` tokenises, it has no use for the vocabulary that an
    earlier stage left in the Python worker, so that memory is freed first.
    """

    settings = df.sparkSession.conf
    if not 0 < int(settings.get(ARROW_ROWS)) <= ROWS_TOGETHER:
        settings.set(ARROW_ROWS, str(ROWS_TOGETHER))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not tokenises:
            loaded.cache_clear()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_TOGETHER):
                yield from convert(batch.slice(first, ROWS_TOGETHER))

    return df.mapInArrow(run, schema)


def split_by_keys(docs: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose key surely isn't among ``keys``, and the others.

    Only the others need to be shuffled to meet ``keys``.  Keys are told apart by a bit map of
    fixed size over their hashes, so a few of the others may have no match either.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(MARK_BITS))
    # Spark's bit maps count from 1.
    parts = keys.select((mark + 1).alias("m")).groupBy(F.bitmap_bucket_number("m").alias("part"))
    marked = np.zeros((MARK_BITS // 32768, 4096), dtype=np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("m")).alias("bits")).collect():
        marked[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(np.unpackbits(marked.reshape(-1), bitorder="little"))
    name = unused_name(docs, "_mark")
    rows = docs.withColumn(name, mark)

    def select(wanted: int) -> DataFrame:
        def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield batch.filter(pa.array(shared.value[batch.column(name).to_numpy()] == wanted))

        return map_batches(rows, convert, rows.schema).drop(name)

    return select(0), select(1)


class WordTokens:
    """Token ids of words, each encoded once and then looked up.

    ``encode`` turns a list of new words into a list of id lists.  Words are numbered by
    codes; a code is good until the next call of ``codes``, which forgets the older half once
    ``limit`` words are known and so bounds the memory.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self._code: dict[bytes, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])

    def _forget_older_half(self) -> None:
        half = len(self._code) // 2
        start = self._ends[half]
        self._code = {word: code - half for word, code in self._code.items() if code >= half}
        self._ids, self._ends = self._ids[start:], array("q", [end - start for end in self._ends[half:]])

    def codes(self, words: list[bytes]) -> np.ndarray:
        """The code of each word."""
        if len(self._code) >= self.limit:
            self._forget_older_half()
        codes = np.fromiter(map(self._code.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        unknown = np.flatnonzero(codes < 0).tolist()
        if unknown:
            new = list(dict.fromkeys(words[i] for i in unknown))
            for word, ids in zip(new, self.encode(new), strict=True):
                self._code[word] = len(self._code)
                self._ids.extend(ids)
                self._ends.append(len(self._ids))
            codes[unknown] = [self._code[words[i]] for i in unknown]
        return codes

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """The token ids of the coded words, one word after another."""
        ends = np.frombuffer(self._ends, dtype=np.int64)
        lengths = ends[codes + 1] - ends[codes]
        shift = ends[codes] - (np.cumsum(lengths) - lengths)
        return np.frombuffer(self._ids, dtype=np.uint32)[np.arange(lengths.sum()) + np.repeat(shift, lengths)]
