"""Group spelling variants: words that differ by one character, led by the commonest form.

Two words are near if one inserted, deleted or replaced character turns one into the other.
That is so exactly if their common prefix and common suffix together reach the longer word's
length minus one.

**Tiles.**  The prefix or the suffix then covers at least half of the longer word, so near words
meet in a group that shares a length and one of these halves.  A task reads its groups in order,
puts the words of several into a matrix of code points, one padded row per word, and compares
all its rows at once, position by position.  Groups too large for one tile are cut into blocks,
and each pair of blocks is a tile of its own, so a half that very many words share is spread
over many tasks.  Only what a word's near words come to leaves a tile, never the pairs.

A word's form is its commonest near word if that is clearly commoner, and its root is the last
word reached from form to form.  As counts grow by a factor at every step, the way is short.

NULL texts have no words.  Texts and words are taken whole however long they are, repeated rows
count as often as they occur, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shearline.llm import texts
from shearline.operators.common import bounded_broadcast, materialise

# For every byte of Latin-1 text: letters with A-Z in lower case, and blanks for all else.
LETTERS = bytes(c + 32 * (c < 91) if 65 <= c <= 90 or 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
COUNTED_TOGETHER = 300_000
# Characters in a block: a tile compares the words of one or two blocks.
BLOCK_CHARS = 1 << 15
# Words of small groups that are put into one matrix, and words compared with all of them at a time.
MATRIX_ROWS = 512
COMPARED_TOGETHER = 256

NEAR = StructType([StructField("word", StringType()), StructField("near", LongType()), StructField("form", StringType()), StructField("form_n", LongType())])


def latin_runs(text: str) -> bytes:
    """``text`` with one byte per character: letters up to U+00FF, and blanks between them."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of Latin letters occurs, with A-Z in lower case."""
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def batch(counts: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], names=schema.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for values in batches:
            for value in values.column(0):
                counts.update(latin_runs(value.as_py() or "").split())
                if len(counts) >= COUNTED_TOGETHER:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    return docs.select(text).mapInArrow(count, schema).groupBy("word").agg(F.sum("n").alias("n"))


def _groups(words: DataFrame) -> DataFrame:
    """The groups of each word: ``(length, by_suffix, half, word, n)``, ``length`` being the longer word's.

    Each word takes part among words of its length and as the shorter one of a pair.
    """
    size = F.char_length("word")
    lengths = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))
    prefix = F.expr("length div 2")
    halves = F.array(
        F.struct(F.lit(False).alias("by_suffix"), F.xxhash64(F.substring("word", F.lit(1), prefix)).alias("half")),
        F.struct(F.lit(True).alias("by_suffix"), F.xxhash64(F.expr("right(word, length - length div 2)")).alias("half")),
    )
    return lengths.select("length", F.inline(halves), "word", "n")


def _tiles(groups: DataFrame) -> DataFrame:
    """``(length, by_suffix, half, low, high, block, word, n)``: rows once for each pair of blocks they are in."""
    group = ["length", "by_suffix", "half"]
    blocks = F.least("count", F.ceil(F.col("count") * F.col("length") / BLOCK_CHARS)).alias("blocks")
    large = materialise(groups.groupBy(*group).count().select(*group, blocks).filter("blocks > 1"), "large_groups")
    dealt = groups.join(bounded_broadcast(large), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return dealt.select("*", other).select(*group, *pair, "block", "word", "n")


def _common(a: np.ndarray, b: np.ndarray, positions: range, together: np.ndarray) -> np.ndarray:
    """In how many ``positions``, from the first on, each row of ``a`` equals each row of ``b``."""
    equal, common = together.copy(), np.zeros(together.shape, dtype=np.int32 if len(positions) > 250 else np.uint8)
    for position in positions:
        equal &= a[:, position, None] == b[None, :, position]
        if not equal.any():
            break
        common += equal
    return common


def near_pairs(length: int, by_suffix: bool, words: list[str], group: np.ndarray, block: np.ndarray, cross: np.ndarray):
    """``(rows, near rows)`` of all near pairs within the groups, either way round.

    ``words`` have ``length`` characters or one less.  Where ``cross`` is true, only words of
    different blocks are compared.  A pair whose common prefix covers the first half belongs
    to the prefix side, any other to the suffix side.
    """
    codes = np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)
    codes = codes.astype(np.min_scalar_type(codes.max()))
    is_short = codes[:, -1] == 0
    aligned_right = np.where(is_short[:, None], np.roll(codes, 1, axis=1), codes)
    full = np.flatnonzero(~is_short)
    rows_found, near_found = [full[:0]], [full[:0]]
    for first in range(0, len(full), COMPARED_TOGETHER):
        rows = full[first : first + COMPARED_TOGETHER]
        together = group[rows, None] == group
        together &= ~cross[rows, None] | (block[rows, None] != block)
        # Of two words of full length, the earlier is compared with the later.
        together &= is_short | (rows[:, None] < np.arange(len(words)))
        prefix = _common(codes[rows], codes, range(length), together)
        suffix = _common(aligned_right[rows], aligned_right, range(length - 1, -1, -1), together)
        of_side = (prefix < length // 2) == by_suffix
        a, b = np.nonzero(together & of_side & (prefix.astype(np.int32) + suffix >= length - 1))
        rows_found += [rows[a], b]
        near_found += [b, rows[a]]
    return np.concatenate(rows_found), np.concatenate(near_found)


def _compared(tile: pa.Table, group: np.ndarray) -> pa.RecordBatch:
    """What the near words of each word come to, within groups of one length and side."""
    words, n = tile.column("word").to_pylist(), tile.column("n").to_numpy()
    cross = tile.column("low").to_numpy() != tile.column("high").to_numpy()
    length, by_suffix = tile.column("length")[0].as_py(), tile.column("by_suffix")[0].as_py()
    rows, near = near_pairs(length, by_suffix, words, group, tile.column("block").to_numpy(), cross)
    # The commonest word first, and of equally common ones the first in code-point order.
    order = sorted(set(near.tolist()), key=lambda i: (-n[i], words[i]))
    place = np.zeros(len(words), dtype=np.int64)
    place[order] = np.arange(len(order))
    best = np.full(len(words), len(order))
    np.minimum.at(best, rows, place[near])
    counts = np.bincount(rows, minlength=len(words))
    with_near = np.flatnonzero(counts)
    forms = [order[i] for i in best[with_near].tolist()]
    columns = [[words[i] for i in with_near.tolist()], counts[with_near], [words[i] for i in forms], n[forms] if forms else []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64()] * 2)], names=NEAR.names)


def _whole_tiles(table: pa.Table, is_last: bool) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(first, end, tile of each row)`` of row ranges that hold whole tiles of one length and side."""

    def starts(columns: list[str]) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        new[:1] = True
        for values in (table.column(c).to_numpy() for c in columns):
            new[1:] |= values[1:] != values[:-1]
        return np.concatenate([np.flatnonzero(new), np.full(int(is_last), table.num_rows)])

    kinds, tiles = starts(["length", "by_suffix"]), starts(["length", "by_suffix", "half", "low", "high"])
    tile = np.searchsorted(tiles, np.arange(table.num_rows), side="right")
    first = 0
    while True:
        next_tile, next_kind = np.searchsorted(tiles, first, side="right"), np.searchsorted(kinds, first, side="right")
        if next_tile == len(tiles):
            return
        limit = min([first + MATRIX_ROWS, *kinds[next_kind : next_kind + 1]])
        end = tiles[max(next_tile, np.searchsorted(tiles, limit, side="right") - 1)]
        yield first, end, tile[first:end]
        first = end


def _read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of sorted tiles, small tiles of one length and side together."""
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        rest += [batch] * (batch is not None)
        if rest:
            table, done = pa.Table.from_batches(rest), 0
            for first, done, tile in _whole_tiles(table, batch is None):
                yield _compared(table.slice(first, done - first), tile)
            rest = table.slice(done).to_batches()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word reached from each of ``(word, form)``, in doubling steps."""
    roots, left = forms.select("word", F.col("form").alias("root")), True
    while left:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        step = materialise(step, "roots")
        left, roots = not step.filter("further IS NOT NULL").isEmpty(), step.drop("further")
    return roots


def spelling_variants(counts: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of ``counts``, a table ``(word, n)``.

    Words with fewer than ``min_chars`` characters or ``min_count`` occurrences are left out.
    ``form`` is the commonest near word if it occurs at least ``ratio`` times as often, else NULL;
    of equally common ones it is the first in code-point order.  A word without a form is its own
    root.
    """
    words = materialise(counts.filter((F.char_length("word") >= min_chars) & (F.col("n") >= min_count)), "words")
    tiles = _tiles(_groups(words))
    dealt = tiles.repartition("length", "by_suffix", "half", "low", "high")
    near = dealt.sortWithinPartitions("length", "by_suffix", "half", "low", "high").mapInArrow(_read_tiles, NEAR)
    commonest = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), commonest)
    is_form = F.col("best.form_n") >= ratio * F.col("n")
    best = [F.when(is_form, F.col(f"best.{c}")).alias(c) for c in ["form", "form_n"]]
    variants = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *best)
    variants = materialise(variants, "variants")
    roots = _roots(variants.filter("form IS NOT NULL"))
    found = variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
