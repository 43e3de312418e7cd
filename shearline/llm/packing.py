"""Pack tokenised documents into training sequences of a fixed capacity.

Each text is tokenised whole and ends with an end-of-document id.  Only documents longer
than a sequence are cut, into full pieces and a rest.  Pieces are then packed into as few
sequences as the method finds:

* pieces of more than a third of the capacity fit at most twice into a sequence, so they are
  matched: the longest left takes the longest that still fits beside it;
* smaller pieces follow from long to short, each into the tightest gap that holds it, and
  open a new sequence when there is none.

Pieces of equal length are interchangeable, so the plan is made for counts of lengths, which
are as few as the capacity however large the corpus is.  It has one entry for every run of
equal pieces put into equal gaps; the pieces themselves never leave the executors.  They are
numbered within their length and joined to their place in the plan by that number.

NULL and empty texts are one piece holding the end id alone.  Repeated rows are packed as
often as they occur, and an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from shearline.llm import texts
from shearline.operators.common import materialise

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
CAPACITY = 4096
# Rows of one length that are numbered together.
NUMBERED_TOGETHER = 10_000

# How the vocabulary's splitter cuts a word that its normaliser has lower-cased.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Below this character, composing accents and lower-casing work on each character alone.
FIRST_UNUSUAL = "\u0250"


def word_tokens(path: str) -> texts.WordTokens:
    """Token ids of words under a vocabulary that drops white space and so never joins words.

    Words of common Latin characters are cut here and their parts looked up or merged one by
    one, which gives the same ids as the whole tokeniser in a fraction of the time.
    """
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    usual = [chr(i) for i in range(ord("!"), ord(FIRST_UNUSUAL)) if chr(i).isprintable()]
    # The characters by which the vocabulary writes a character's bytes.
    as_bytes = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in usual}
    cut = regex.compile(PARTS).findall
    part_ids: dict[str, array] = {}

    merge = tokenizer.model.tokenize

    def encode_part(part: str) -> Sequence[int]:
        known = part_ids.get(part)
        if known is None:
            if len(part_ids) >= 200_000:
                part_ids.clear()
            written = part if part.isascii() else part.translate(as_bytes)
            known = part_ids[part] = array("I", [token.id for token in merge(written)])
        return known

    def encode_word(word: str) -> Sequence[int]:
        lower = word.lower()
        if not (lower.isprintable() and max(lower) < FIRST_UNUSUAL and "<|" not in lower):
            return tokenizer.encode(word, add_special_tokens=False).ids
        parts = cut(lower)
        return encode_part(parts[0]) if len(parts) == 1 else [i for part in parts for i in encode_part(part)]

    def encode(words: list[bytes]) -> list[Sequence[int]]:
        # A word of A-Z alone is one part.
        return [
            encode_part(word.lower().decode()) if word.isalpha() else encode_word(word.decode("utf-8", "replace"))
            for word in words
        ]

    return texts.WordTokens(encode)


def token_pieces(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = True,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """``(key, piece, start, length, ids_crc32)`` and, on request, the ``ids`` of every piece."""
    path = vocabulary_file or texts.tokenizer_file(VOCABULARY)
    fields = [StructField("piece", IntegerType()), *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32"))]
    schema = StructType([docs.schema[key], *fields, *[StructField("ids", ArrayType(IntegerType()))] * with_ids])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary = texts.loaded(word_tokens, path)
        rows, pieces = [], []
        for row, value in enumerate(texts.utf8(batch.column(text))):
            ids = np.append(vocabulary.ids(vocabulary.codes(value.split())), np.uint32(END_ID)).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                rows.append(row)
                pieces.append((piece, start, len(part), zlib.crc32(part.tobytes()), *[part.astype(np.int32)] * with_ids))
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        columns = [pa.array(c, t) for c, t in zip(list(zip(*pieces)) or [[]] * (4 + with_ids), types)]
        yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows, pa.int64())), *columns], names=schema.names)

    return texts.map_batches(docs.select(key, text), convert, schema, tokenises=True)


class Run(NamedTuple):
    """``count`` pieces of one length: ``per_bin`` in each bin from ``first_bin`` on, from ``offset`` on."""

    length: int
    first: int
    count: int
    first_bin: int
    per_bin: int
    offset: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Runs that place every piece, given how many pieces there are of each length.

    Filling a gap with equal pieces leaves less than half of it, so a bin takes part in few
    runs and the plan stays within a small multiple of ``capacity`` entries.
    """
    left, placed = dict(counts), dict.fromkeys(counts, 0)
    runs: list[Run] = []
    gaps: list[tuple[int, int, int]] = []  # (free, first bin, bins), the tightest first
    bins = 0

    def put(length: int, count: int, first_bin: int, per_bin: int, offset: int) -> None:
        runs.append(Run(length, placed[length], count, first_bin, per_bin, offset))
        placed[length] += count
        left[length] -= count

    large = sorted(length for length in counts if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, min(length, capacity - length) + 1) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == length):
                at -= 1
            partner = large[at] if at >= 0 else 0
            count = min(left[length] // (1 + (partner == length)), left.get(partner, left[length]))
            put(length, count, bins, 1, 0)
            if partner:
                put(partner, count, bins, 1, length)
            insort(gaps, (capacity - length - partner, bins, count))
            bins += count

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                opened = -(-left[length] // (capacity // length))
                gaps.append((capacity, bins, opened))
                bins += opened
            free, first_bin, n_bins = gaps.pop(at)
            per_bin = min(free // length, left[length])
            filled = min(n_bins, left[length] // per_bin)
            put(length, filled * per_bin, first_bin, per_bin, capacity - free)
            insort(gaps, (free - per_bin * length, first_bin, filled))
            if filled < n_bins:
                insort(gaps, (free, first_bin + filled, n_bins - filled))
    return runs


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add ``_rank``, which numbers the pieces of each length from 0 without gaps.

    The pieces of a length are dealt over groups by a hash, numbered within their group and
    moved on by the sizes of the groups before it, so a very common length isn't sorted whole.
    """
    groups = pieces.count() // NUMBERED_TOGETHER + 1
    columns = [c for c in pieces.columns if c != "ids"]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_group").orderBy(*columns)
    ranked = dealt.withColumn("_place", F.row_number().over(within) - 1).join(starts, ["length", "_group"])
    return ranked.withColumn("_rank", F.col("_first") + F.col("_place")).drop("_group", "_first", "_place")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of each piece, to rows with a ``length``.

    ``pieces`` is read several times, so it should be a stored table.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    schema = ", ".join(f"{name if name == 'length' else '_' + name} long" for name in Run._fields)
    runs = F.broadcast(pieces.sparkSession.createDataFrame(plan_bins(counts, capacity), schema))
    numbered = _numbered(pieces)
    of_run = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_count"))
    place = F.col("_rank") - F.col("_first")
    return numbered.join(runs, (numbered["length"] == runs["length"]) & of_run).select(
        *(numbered[c] for c in pieces.columns),
        (F.col("_first_bin") + F.expr("(_rank - _first) div _per_bin")).alias("sequence_id"),
        (F.col("_offset") + place % F.col("_per_bin") * numbered["length"]).alias("offset"),
    )


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, **options) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its place in a sequence."""
    return pack(materialise(token_pieces(docs, key, text, capacity, **options), "pieces"), capacity)
