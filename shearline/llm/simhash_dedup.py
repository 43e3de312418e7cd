"""Near-duplicate documents by SimHash and multi-index hashing.

A text's fingerprint has 64 bits.  Each run of ``shingle_words`` words is hashed, and a bit
is set when more than half of the hashes have it, so texts that share most of their runs
differ in few bits.  Two fingerprints are linked at ``max_bits`` differing bits or fewer.

**Finding the links.**  The 64 bits are cut into segments.  Of two linked fingerprints, at
least one segment differs in at most ``max_bits // segments`` bits.  Every fingerprint is
entered under the value of each of its segments; every fingerprint then looks up each
segment's small Hamming ball, and a match counts once the complete distance is verified in
the join itself.

**Dense groups.**  Thousands of near copies may share a segment value, and their pairs would
grow with the square of the group.  A segment value with more than ``dense`` entries is
therefore not joined.  The fingerprints that look it up, its own entries among them, are
linked through a meeting point instead: two fingerprints within ``max_bits`` have a common
value at most half that far from either.  Each lists the ball of that radius around itself
and is linked to the smallest fingerprint that lists the same value.  That finds the same
components in a number of rows proportional to the group.

Exact copies share a fingerprint and are reduced to one before any of this.  NULL and empty
texts have the fingerprint zero, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shearline.llm import texts
from shearline.operators.common import materialise
from shearline.operators.components import connected_components

BITS = 64
HASH_SEED = 42
# Shingles hashed and counted at a time, which bounds the memory for very long texts.
BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    votes = np.zeros(BITS, dtype=np.int64)
    for first in range(0, n, BLOCK):
        part = words[first : first + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, kept: list[str], text: str, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """The columns ``kept`` of ``docs`` and the fingerprint as a signed long."""
    schema = StructType([*(docs.schema[c] for c in kept), StructField(name, LongType())])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [simhash(t, shingle_words) for t in texts.utf8(batch.column(text))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.int64())], names=schema.names)

    return texts.map_batches(docs, convert, schema)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _balls(max_bits: int, segments: int) -> list[tuple[int, int, int, int]]:
    """(segment, its bits, bits to flip, highest flipped bit) of every look-up."""
    found, radius = [], max_bits // segments
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    for segment, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = ((1 << (high - low)) - 1) << low
        for size in range(radius + 1):
            for flipped in combinations(range(low, high), size):
                top = 1 << flipped[-1] if flipped else 0
                found.append((segment, _signed(mask), _signed(sum(1 << i for i in flipped)), _signed(top)))
    return found


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _above(bit: Column, other: Column) -> Column:
    """Whether a single bit is higher than ``other``; none is above the sign bit or above 0."""
    return (other > 0) & ((bit > other) | (bit < 0))


def _meeting_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``members`` through the smallest fingerprint that lists the same value.

    Of two fingerprints within ``max_bits``, one has a common value at most half that far
    (rounded down) and the other at most the rest.
    """
    nothing = F.lit(0).cast("long")
    flips = F.array(nothing, *[F.lit(_signed(1 << i)) for i in range(BITS)])
    near = members.select("fp", F.col("fp").alias("value"), F.explode(flips).alias("flip"))
    for _ in range(1, (max_bits + 1) // 2):
        # A further flip above the last one, so that each set of bits comes up once.
        further = F.filter(flips, lambda f: (f == 0) | _above(f, F.col("flip")))
        value = F.col("value").bitwiseXOR(F.col("flip")).alias("value")
        near = near.select("fp", value, F.explode(further).alias("flip"))
    near = near.select("fp", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    close = _distance(F.col("fp"), F.col("value")) <= max_bits // 2
    seen = near.groupBy("value").agg(F.min(F.when(close, F.col("fp"))).alias("low"), F.count("*").alias("listed"))
    linked = near.join(seen.filter("listed > 1 AND low IS NOT NULL"), "value").filter("fp <> low")
    return linked.select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct()


def links(distinct: DataFrame, max_bits: int, segments: int = 3, dense: int = 5_000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` within ``max_bits`` of each other.

    Outside dense groups these are all linked pairs; inside they connect the same components.
    """
    names = ("segment", "mask", "flip", "top")
    balls = F.array(
        *[
            F.struct(*[F.lit(v).cast("long").alias(n) for v, n in zip(ball, names)])
            for ball in _balls(max_bits, segments)
        ]
    )
    fp = F.col("fp")
    entries = distinct.select("fp", F.explode(F.filter(balls, lambda x: x["flip"] == 0)).alias("s"))
    entries = entries.select("fp", "s.segment", fp.bitwiseAND(F.col("s.mask")).alias("value"))
    # Of two fingerprints that differ in a segment, the one without the highest flipped bit looks up.
    own = F.filter(balls, lambda x: fp.bitwiseAND(x["top"]) == 0)
    probes = distinct.select("fp", F.explode(own).alias("s"))
    probes = probes.select(
        F.col("fp").alias("probe"),
        F.col("s.segment").alias("segment"),
        fp.bitwiseXOR(F.col("s.flip")).bitwiseAND(F.col("s.mask")).alias("value"),
        (F.col("s.flip") == 0).alias("same"),
    )
    crowded = materialise(entries.groupBy("segment", "value").count().filter(F.col("count") > dense), "crowded")
    if crowded.isEmpty():
        return _verified(probes, entries, max_bits)
    keys = ["segment", "value"]
    members = probes.join(crowded, keys, "left_semi").select(F.col("probe").alias("fp"))
    members = materialise(members.union(entries.join(crowded, keys, "left_semi").select("fp")).distinct(), "members")
    found = _verified(probes, entries.join(crowded, keys, "left_anti"), max_bits)
    return found.union(_meeting_links(members, max_bits))


def _verified(probes: DataFrame, entries: DataFrame, max_bits: int) -> DataFrame:
    near = _distance(F.col("probe"), F.col("fp")) <= max_bits
    once = ~F.col("same") | (F.col("probe") < F.col("fp"))
    matched = probes.join(
        entries, (probes["segment"] == entries["segment"]) & (probes["value"] == entries["value"]) & near & once
    )
    return matched.select(F.col("probe").alias("a"), F.col("fp").alias("b")).distinct()


def _components(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int, **search) -> DataFrame:
    """``(key, fingerprint, lowest)``, one row for each row of ``docs``.

    ``lowest`` holds the smallest key ``first`` of the row's component and, of the fingerprints
    that this key has there, the smallest ``fp``.  It is NULL for a row that is like no other.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = materialise(fingerprints(named, ["key"], "text", shingle_words), "fingerprints")
    first = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    first = materialise(first, "distinct_fingerprints")
    grouped = connected_components(links(first.select("fp"), max_bits, **search))
    # The smallest key of each component, then of each fingerprint in it.
    joined = first.join(grouped, first["fp"] == grouped["vertex"])
    named_first = F.when(F.col("first").isNotNull(), F.struct("first", "fp"))
    lowest = joined.groupBy("component").agg(F.min(named_first).alias("lowest"))
    linked = joined.join(lowest, "component").select("fp", "lowest")
    groups = linked.union(first.join(linked, "fp", "left_anti").filter("copies > 1").select("fp", named_first))
    return marked.join(groups, marked["fingerprint"] == groups["fp"], "left").select("key", "fingerprint", "lowest")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    **search,
) -> DataFrame:
    """``(key, fingerprint, component_id)``, one row for each row of ``docs``.

    The fingerprint is written as 16 lowercase hex digits.  ``component_id`` is the smallest
    key that is reachable over links, the row's own included.  Rows with a NULL key keep it
    and take part by their text.
    """
    return _components(docs, key, text, shingle_words, max_bits, **search).select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("lowest.first", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    **search,
) -> DataFrame:
    """``docs`` with one document of each component: that of the smallest key.

    Where several rows of a component have this key, the one with the smallest fingerprint is
    kept; a key may stand in several components and then stays once for each.  Rows with a
    NULL key have no name to tell them apart by and stay, all of them.
    """
    found = _components(docs.filter(F.col(key).isNotNull()), key, text, shingle_words, max_bits, **search)
    own = F.struct(F.col("key").alias("first"), F.col("fingerprint").alias("fp"))
    # The fingerprint of a row that stays, NULL for one that leaves.
    staying = F.when(F.coalesce("lowest", own) == own, F.col("fingerprint")).alias("_staying")
    rows = materialise(found.groupBy(F.col("key").alias(key), staying).count(), "near_duplicates")
    leaving = rows.filter("_staying IS NULL OR count > 1").select(key)
    apart, maybe = texts.split_by_keys(docs, key, leaving)
    kept = apart.unionByName(maybe.join(leaving, key, "left_anti"))
    # Keys of which some rows stay and others leave: their rows are told apart by fingerprint.
    mixed = materialise(rows.filter("_staying IS NOT NULL").join(leaving, key, "left_semi").select(key, "_staying"), "mixed_keys")
    if not mixed.isEmpty():
        candidates = docs.join(mixed, key, "left_semi")
        marked = fingerprints(candidates, docs.columns, text, shingle_words, "_staying")
        chosen = [key, "_staying"]
        kept = kept.unionByName(marked.join(mixed, chosen, "left_semi").dropDuplicates(chosen).drop("_staying"))
    return kept.select(docs.columns)
