"""SimHash fingerprints of documents and search among them, in Spark's own functions.

**Fingerprint.**  The terms of a text are its pairs of neighbouring words, weighted by how often
they occur.  Each term has a 64-bit hash; for each of the 64 bits the terms vote by their
weight, for if their hash has the bit and against if not.  The signs of the sums are the
fingerprint.  Equal texts have equal fingerprints, and the share of equal bits of two
fingerprints grows with the likeness of their texts.

The votes of up to 127 terms are summed eight bits at a time, packed in the bytes of a long,
before they are unpacked into 64 sums; a text of any length is thus reduced in two steps.

**Search.**  The fingerprint is cut into ``radius + 2`` blocks.  Two fingerprints within the
radius agree in at least two of the blocks, whichever these are.  There is one table for every
two blocks, keyed by both; matches are confirmed by their complete distance.

**Comparing neighbours.**  ``compare_with_next`` measures how fingerprints respond to edits: each
text is compared with the next document's and with a version of itself whose second half comes
from there.  Documents are dealt by ranges of their key, and the first document of each range is
also sent to the range before, so texts are shuffled once and no task holds more than a range.

NULL is treated as the empty text, which has a fingerprint like any other.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shearline.operators.common import materialise

BITS = 64
SUMMED_TOGETHER = 127
LOWEST_OF_EACH_BYTE = 0x0101010101010101


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def add_fingerprint(df: DataFrame, text: str, name: str = "fingerprint") -> DataFrame:
    """Replace the column ``text`` of ``df`` by its fingerprint, a long.

    The other columns must tell rows apart; rows that agree in all of them are merged.
    """
    keys = [c for c in df.columns if c != text]
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\v\f\r", " " * 5), " ")
    pairs = df.select(*keys, words.alias("_words"))
    pairs = pairs.select(*keys, F.posexplode(F.arrays_zip("_words", F.expr("slice(_words, 2, size(_words))").alias("_next"))))
    voted = F.xxhash64(F.col("col")["_words"], F.col("col")["_next"])
    terms = pairs.select(*keys, F.expr(f"pos div {SUMMED_TOGETHER}").alias("_part"), voted.alias("_hash"))
    packed = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(LOWEST_OF_EACH_BYTE))).alias(f"_packed{i}") for i in range(8)
    ]
    parts = terms.groupBy(*keys, "_part").agg(*packed, F.count("*").alias("_terms"))
    votes = [F.sum(F.shiftright(f"_packed{i % 8}", i // 8 * 8).bitwiseAND(F.lit(255))).alias(f"_bit{i}") for i in range(BITS)]
    sums = parts.groupBy(*keys).agg(*votes, F.sum("_terms").alias("_terms"))
    signs = [F.when(F.col(f"_bit{i}") * 2 > F.col("_terms"), F.lit(_signed(1 << i))).otherwise(F.lit(0)) for i in range(BITS)]
    return sums.select(*keys, reduce(Column.bitwiseOR, signs).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of different values ``fp`` within ``radius`` bits.

    A pair meets in several tables and is returned by the first of them, so pairs are never
    shuffled to remove repeats, and what is counted of them is counted where they are found.
    """
    blocks = radius + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    tables = [F.lit(_signed(one | other)) for one, other in combinations(masks, 2)]
    entries = distinct.select("fp", F.posexplode(F.array(*tables)).alias("table", "mask"))
    entries = entries.select("fp", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key"))
    others = entries.select(F.col("fp").alias("other"), F.col("table").alias("_table"), F.col("key").alias("_key"))
    apart = F.col("fp").bitwiseXOR(F.col("other"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(mask) == 0, number) for number, mask in enumerate(tables)])
    meets = (F.col("table") == F.col("_table")) & (F.col("key") == F.col("_key")) & (F.col("fp") < F.col("other"))
    matched = entries.join(others, meets & (F.bit_count(apart) <= radius) & (first == F.col("table")))
    return matched.select(F.col("fp").alias("a"), F.col("other").alias("b"))


def _with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(range, place, guest, key, text, next_text)`` in descending order of the key.

    After the last document comes the first.  A guest is the first document of the following
    range, there to be the next of this range's last.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)], F.lit(1.0))
    found = docs.agg(F.percentile_approx(key, steps, 100 * ranges).alias("steps"), F.max(key).alias("highest")).first()
    heads = sorted({*(found["steps"] or []), found["highest"]} - {None}) or [0]
    # The heads are keys of the table, each the highest of its range.
    bounds = F.array(*map(F.lit, heads))
    own = F.size(F.filter(bounds, lambda head: head < F.col("key")))
    head = F.coalesce(F.array_contains(bounds, F.col("key")), F.lit(False))
    placed = F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")))
    guest = F.array(F.struct(((own + 1) % len(heads)).alias("range"), F.lit(True).alias("guest")))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("key", "text", F.explode(F.when(F.col("key").isNotNull() & head, F.concat(placed, guest)).otherwise(placed)).alias("at"))
    order = Window.partitionBy("range").orderBy("guest", F.col("key").desc_nulls_last(), "text")
    return rows.select("key", "text", "at.range", "at.guest").withColumns(
        {"place": F.row_number().over(order), "next_text": F.lead("text").over(order)}
    )


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited version, and how alike they are.

    In the edited version the last half of the characters, rounded down, are replaced by as
    many from the start of the next document, or by all that it has.
    """
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.left("text", length - half), F.left(F.coalesce("next_text", F.lit("")), half))
    rows = _with_next(docs, key, text).select("range", "place", "guest", "key", "text", edited.alias("edited"))
    same = ["range", "place", "guest", "key", "n_chars", "edited_sha256"]
    rows = rows.withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)})
    versions = F.posexplode(F.array("text", "edited")).alias("version", "text")
    both = add_fingerprint(rows.select(*same, versions), "text")
    pairs = both.groupBy(*same).agg(
        *[F.max(F.when(F.col("version") == i, F.col("fingerprint"))).alias(name) for i, name in enumerate(("own", "changed"))]
    )
    following = F.lead("own").over(Window.partitionBy("range").orderBy("place"))
    return pairs.withColumn("next", following).filter(~F.col("guest")).select(
        F.col("key").alias(key),
        "n_chars",
        "edited_sha256",
        F.col("own").alias("fingerprint"),
        F.col("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def fingerprint_report(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = 3) -> DataFrame:
    """``compare_with_next`` with fingerprints as 16 hex digits, and ``n_near``.

    That is the number of other fingerprints in the table within ``radius`` bits.
    """
    compared = materialise(compare_with_next(docs, key, text), "fingerprints")
    distinct = materialise(compared.select(F.col("fingerprint").alias("fp")).distinct(), "distinct_fingerprints")
    pairs = near_fingerprints(distinct, radius)
    near = pairs.select(F.explode(F.array("a", "b")).alias("fp")).groupBy("fp").agg(F.count("*").alias("n_near"))
    joined = compared.join(near, compared["fingerprint"] == near["fp"], "left").drop("fp")
    written = {c: F.lower(F.lpad(F.hex(c), 16, "0")) for c in ("fingerprint", "edited_fingerprint")}
    return joined.withColumns(written | {"n_near": F.coalesce("n_near", F.lit(0).cast("long"))})
