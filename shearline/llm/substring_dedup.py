"""Remove passages that occur more than once in a corpus.

A passage is a window of ``window`` consecutive words of one document.  Every word that lies in
a window whose word sequence also starts anywhere else, in the same document or another, is
removed from all its occurrences.

**Anchors.**  Documents are cut into non-overlapping reference blocks of about half a window, so
every window holds a whole block.  The blocks are indexed, and every rolling window of a block's
length is probed against the index.  If a passage repeats, then inside it one copy has a block
that the other copy's probes hit; where the copies' blocks coincide, the block is indexed as
repeated.  Words of a text without a hit need no further look.

The index is a filter of fixed size that every task can hold.  It has no false negatives, and its
false hits only cost work.  A corpus much larger than the filter is meant for (tens of gigabytes
by default) gets more of them, up to looking at every window.

**Extension.**  Each hit is extended to all windows around it.  Their hashes are counted over the
whole corpus, which confirms exactly the repeated ones, and overlapping windows merge into
maximal repeats when their words are removed.  A passage with very many copies is counted before
it is shuffled, and only its counts are gathered.

Windows are told apart by 64-bit hashes of their words, and rows by 64-bit hashes of their key and
text, so keys may be NULL or repeat.  NULL and texts without words have no windows and come back
empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from shearline.llm import texts
from shearline.operators.common import materialise

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLICES = 256
# Each slice of the filter has this many bits; all of them together take 32 MB.
SLICE_BITS = 1 << 20
PROBES = 4
# Words hashed at a time, a longer document excepted.
WORDS_TOGETHER = 400_000
MARK_BITS = 1 << 23


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words from each position on, as far as there are so many."""
    n = max(0, len(words) - width + 1)
    hashes = words[:n].copy()
    for k in range(1, width):
        hashes = hashes * MULTIPLIER + words[k : k + n]
    return mixed(hashes)


class Documents:
    """Hashed words of some documents, one document after another."""

    def __init__(self, rows: list[int], words: list[np.ndarray]):
        self.rows = np.array(rows)
        self.words = np.concatenate(words)
        sizes = np.array([len(w) for w in words])
        self.document = np.repeat(np.arange(len(words)), sizes)
        self.starts = np.cumsum(sizes) - sizes
        self.position = np.arange(len(self.words)) - self.starts[self.document]
        self.left = sizes[self.document] - self.position


def _documents(values: list[bytes]) -> Iterator[Documents]:
    rows, words, size = [], [], 0
    for row, value in enumerate(values):
        split = value.split()
        rows.append(row)
        words.append(np.fromiter(map(xxhash.xxh3_64_intdigest, split), dtype=np.uint64, count=len(split)))
        size += len(split)
        if size >= WORDS_TOGETHER:
            yield Documents(rows, words)
            rows, words, size = [], [], 0
    if rows:
        yield Documents(rows, words)


def _filter_bits(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Positions in the whole filter of each probe of the hashes; all lie in the hash's slice."""
    slices = (hashes >> np.uint64(56)) * np.uint64(SLICE_BITS)
    step = (hashes >> np.uint64(20)) | np.uint64(1)
    for k in range(PROBES):
        yield slices + (hashes + np.uint64(k) * step) % np.uint64(SLICE_BITS)


def _as_repeated(hashes: np.ndarray) -> np.ndarray:
    """The entry that marks a block as indexed more than once, in the same slice."""
    low = np.uint64((1 << 56) - 1)
    return (hashes & ~low) | (mixed(hashes) & low)


def anchor_filter(docs: DataFrame, text: str, block: int) -> np.ndarray:
    """The filter over all reference blocks of ``block`` words."""
    hashed = StructType([StructField("hash", LongType())])

    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for found in _documents(texts.utf8(batch.column(text))):
            at = (found.position % block == 0) & (found.left >= block)
            hashes = rolling(found.words, block)[np.flatnonzero(at)].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes)], names=["hash"])

    indexed = texts.map_batches(docs.select(text), blocks, hashed).groupBy("hash").agg((F.count("*") > 1).alias("again"))
    dealt = indexed.repartition(SLICES, F.shiftrightunsigned("hash", 56))
    filled = StructType([StructField("slice", IntegerType()), StructField("bits", BinaryType())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            again = batch.column("again").to_numpy(zero_copy_only=False)
            for bits in _filter_bits(np.concatenate([hashes, _as_repeated(hashes[again])])):
                for number in np.unique(bits // np.uint64(SLICE_BITS)).tolist():
                    own = slices.setdefault(number, np.zeros(SLICE_BITS, dtype=bool))
                    own[bits[bits // np.uint64(SLICE_BITS) == number] % np.uint64(SLICE_BITS)] = True
        for number, own in slices.items():
            packed = np.packbits(own, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([packed])], names=filled.names)

    whole = np.zeros((SLICES, SLICE_BITS // 8), dtype=np.uint8)
    for row in dealt.mapInArrow(fill, filled).collect():
        whole[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return whole.reshape(-1)


def _hits(hashes: np.ndarray, index: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), dtype=bool)
    for bits in _filter_bits(hashes):
        found &= (index[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def row_identity(key: str, text: str) -> Column:
    """A hash that only rows with the same key, or none, and the same text share."""
    return F.xxhash64(key, text)


def candidate_windows(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """``(hash, row, start)`` of every window that holds an anchor hit."""
    block = (window + 1) // 2
    shared = docs.sparkSession.sparkContext.broadcast(anchor_filter(docs, text, block))
    schema = StructType([StructField("hash", LongType()), StructField("row", LongType()), StructField("start", IntegerType())])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for found in _documents(texts.utf8(batch.column("text"))):
            probes = rolling(found.words, block)
            own = found.position[: len(probes)] % block == 0
            hit = _hits(np.where(own, _as_repeated(probes), probes), shared.value)
            hit &= found.left[: len(probes)] >= block
            windows = rolling(found.words, window)
            before = np.concatenate([[0], np.cumsum(hit)])
            inside = before[window - block + 1 :][: len(windows)] - before[: len(windows)]
            at = np.flatnonzero((inside > 0) & (found.left[: len(windows)] >= window))
            rows = pa.array(found.rows[found.document[at]], pa.int64())
            columns = [pa.array(windows[at].view(np.int64)), batch.column("row").take(rows), pa.array(found.position[at], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = docs.select(row_identity(key, text).alias("row"), F.col(text).alias("text"))
    return texts.map_batches(rows, convert, schema)


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``(row, starts)``: where windows begin that occur more than once, for rows that have any."""
    candidates = materialise(candidate_windows(docs, key, text, window), "windows")
    repeated = candidates.groupBy("hash").count().filter("count > 1").select("hash")
    return candidates.join(repeated, "hash").groupBy("row").agg(F.collect_set("start").alias("starts"))


def _kept(value: bytes, starts: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Words, words removed and the text of the others, given where repeated windows begin."""
    words = value.split()
    if not len(starts):
        return len(words), 0, b" ".join(words)
    edges = np.zeros(len(words) + window + 1, dtype=np.int64)
    edges[: len(words)] += np.bincount(starts, minlength=len(words))[: len(words)]
    edges[window:] -= edges[:-window].copy()
    keep = np.cumsum(edges)[: len(words)] == 0
    kept = [words[i] for i in np.flatnonzero(keep).tolist()]
    return len(words), len(words) - len(kept), b" ".join(kept)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``(key, n_words, n_removed, text)``: each document without repeated passages.

    The words that are kept are joined by single blanks.  Only texts that may have repeats are
    shuffled to meet them: those rows are found by a bit map of fixed size over their hashes.
    """
    found = materialise(repeated_windows(docs, key, text, window), "repeats")
    mark = F.pmod("row", F.lit(MARK_BITS))
    # Spark's bit maps count from 1.
    parts = found.select((mark + 1).alias("m")).groupBy(F.bitmap_bucket_number("m").alias("part"))
    marked = np.zeros((MARK_BITS // 32768, 4096), dtype=np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("m")).alias("bits")).collect():
        marked[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(np.unpackbits(marked.reshape(-1), bitorder="little"))

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), row_identity(key, text).alias("row"))

    counts = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    schema = StructType([docs.schema[key], *counts, StructField("text", StringType())])

    def cut(batch: pa.RecordBatch, starts: list[np.ndarray]) -> pa.RecordBatch:
        kept = [_kept(t, s, window) for t, s in zip(texts.utf8(batch.column("text")), starts)]
        words, removed, left = zip(*kept) if kept else ((), (), ())
        arrays = [pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([batch.column("key"), *arrays], names=schema.names)

    def is_marked(batch: pa.RecordBatch) -> np.ndarray:
        return shared.value[batch.column("row").to_numpy() % MARK_BITS] == 1

    def without_repeats(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.filter(pa.array(~is_marked(batch)))
        yield cut(batch, [np.empty(0, np.int64)] * batch.num_rows)

    def marked_only(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch.filter(pa.array(is_marked(batch)))

    def with_repeats(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.array([size or 0 for size in pc.list_value_length(batch.column("starts")).to_pylist()], dtype=np.int64)
        yield cut(batch, np.split(batch.column("starts").flatten().to_numpy(), np.cumsum(sizes)[:-1]))

    joined = texts.map_batches(rows, marked_only, rows.schema).join(found, "row", "left")
    return texts.map_batches(rows, without_repeats, schema).union(texts.map_batches(joined, with_repeats, schema))
