"""Mix document sources to target weights by repetition.

``source_targets`` sums the words of each source and derives how many words the mix should
take from it; target over size is the source's repetition rate.  ``mix`` then emits every
document floor(rate) times and once more with a probability equal to the remaining fraction.
Each document draws a number by a hash of its key and the seed, so reruns and recomputed tasks
agree.  Where documents are few or their sizes differ much, taking all draws below the fraction
could miss the target by far.  The words of each source are therefore summed by draw, and the
limit is set where the documents below it come closest to the target.

Only sums per source and interval of draws are ever gathered; a source that holds a third of
all rows is summed before the shuffle and is never moved to one task.  A NULL source is a source
of its own, a NULL text has no words, documents with equal keys are taken together, and an empty
table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shearline.llm import texts
from shearline.operators.common import bounded_broadcast


# Intervals of equal length into which the draws fall.
INTERVALS = 1024


def _interval(key: Column, seed: int) -> Column:
    """The interval, from 0, of a number drawn by a hash of the key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 54)


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """``(source, source_size, below)``: words in all texts of each source, and by draw.

    ``below`` lists ``(words, intervals)``: the words of the documents that drew one of the
    first intervals.
    """
    drawn = docs.groupBy(F.col(source).alias("source"), _interval(F.col(key), seed).alias("interval"))
    sums = drawn.agg(F.sum(texts.word_count(F.col(text))).alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("interval"))
    sums = sums.withColumn("below", F.struct(running.alias("words"), (F.col("interval") + 1).alias("intervals")))
    return sums.groupBy("source").agg(F.sum("words").alias("source_size"), F.collect_list("below").alias("below"))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(weighted: DataFrame, budget: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Add ``target``, the words to take from each source.

    The sources share ``budget`` times their total size by weight.  No target exceeds
    ``max_repeats`` times its source; the excess is shared among the others by weight until
    none is above.  That fills all sources to one level per unit of weight, except those
    that are full below it: in order of ``limit / weight``, the level is what the full ones
    leave over the weight that remains.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    none = F.lit(0)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum(limit).over(before), none)
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), none)
    full = weighted.withColumn("_limit", limit).withColumn("_level", left / weight_left)
    # The first source that isn't full sets the level for itself and all after it.
    level = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.struct(limit / F.col("weight"), "_level")))
    target = F.least(F.col("_limit").cast("double"), F.col("weight") * level.over(everything)["_level"])
    return full.withColumn("target", F.coalesce(target, F.col("_limit").cast("double"))).drop("_limit", "_level")


def copies(docs: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    These replace columns of the same names.  ``seed`` is the one that ``source_sizes`` used.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    none = F.array(F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("intervals")))
    # How far the words below each limit are from those wanted; the nearest limit counts.
    misses = F.transform(F.concat(none, "below"), lambda b: F.struct(F.abs(b["words"] - wanted), b["intervals"].alias("limit")))
    of_source = targets.withColumn("rate", rate).select(
        F.col("source").alias("_source"), "source_size", "target", F.floor("rate").alias("_whole"), F.array_min(misses)["limit"].alias("_limit")
    )
    docs = docs.drop("source_size", "target", "copies")
    joined = docs.join(bounded_broadcast(of_source), F.col(source).eqNullSafe(F.col("_source")))
    extra = (_interval(F.col(key), seed) < F.col("_limit")).cast("long")
    return joined.withColumn("copies", F.col("_whole") + extra).drop("_source", "_whole", "_limit")


def mix(docs: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it."""
    own = F.struct(*docs.columns).alias("_row")
    taken = copies(docs.select(own, F.col(key).alias("_key"), F.col(source).alias("_of")), targets, "_key", "_of", seed)
    repeated = taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.select("_row.*")


def mixed_sizes(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Per document of the mix: its words, those of its source, the source's target and the words taken."""
    targets = source_targets(cyclic_weights(source_sizes(docs, source, text, key)))
    sized = docs.select(key, F.col(source).alias("_of"), texts.word_count(F.col(text)).alias("size"))
    return copies(sized, targets, key, "_of").select(
        key, "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
