"""Building blocks shared by the operators: bounded broadcasts, one-row merges, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shearline.session import checkpoint_dir, new_run_dir

# Largest number of rows broadcast after counting: lookup sheets such as the price list
# or monthly goals stay far below it.
BROADCAST_ROW_LIMIT = 100_000
# Plans whose estimated size is below this are broadcast without counting.
BROADCAST_BYTE_LIMIT = 16 * 1024 * 1024
# Catalyst reports sizes it cannot estimate as (nearly) the largest long.
UNKNOWN_SIZE = 2**62


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate for the optimised plan (no data is read)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small.

    A plan estimated below ``BROADCAST_BYTE_LIMIT`` is broadcast directly; otherwise at
    most ``max_rows + 1`` rows are counted.  A larger side is returned unchanged, so the
    join falls back to a shuffle join chosen by adaptive execution.
    """
    if estimated_bytes(df) <= BROADCAST_BYTE_LIMIT:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def streamed_past(df: DataFrame) -> DataFrame:
    """Mark ``df``, the side of a join that is looked up, so that the other side is never sorted.

    A small ``df`` is left to adaptive execution, which broadcasts it.  A larger one is
    divided by key and each part held as a hash table, past which the other side's rows
    stream: a key with a large share of those rows then takes no memory in its task.
    """
    return df if estimated_bytes(df) <= BROADCAST_BYTE_LIMIT else df.hint("shuffle_hash")


def merge_one_row(frames: Sequence[DataFrame]) -> DataFrame:
    """Combine frames that each hold exactly one row into one row of all their columns.

    Column names must be distinct across frames.  The frames are stacked and folded with
    ``first(ignorenulls)``; each column is non-null in at most one stacked row, so the
    fold returns its value (or NULL) without a join.
    """
    columns: list[str] = []
    for frame in frames:
        columns.extend(frame.columns)
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def top_one(df: DataFrame, order: Sequence[Column], fallback: dict | None = None) -> DataFrame:
    """The first row of ``df`` in ``order``; with ``fallback``, that row when ``df`` is empty.

    Uses a global top-1 (each partition keeps its best row, then one row wins), so no
    partition ever holds more than its own input.
    """
    if fallback is None:
        return df.orderBy(*order).limit(1)
    spare = df.sparkSession.range(1).select(
        *[F.lit(fallback.get(c)).cast(df.schema[c].dataType).alias(c) for c in df.columns]
    )
    candidates = df.withColumn("_fallback", F.lit(0)).unionByName(spare.withColumn("_fallback", F.lit(1)))
    return candidates.orderBy(F.col("_fallback").asc(), *order).limit(1).drop("_fallback")


def ranked_top(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` = 1..k.

    The global top-k runs first; the numbering window then sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_top_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` = 1..k per group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window).cast("int")).filter(F.col(rank) <= k)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (such as a grand total) to every row of ``df``.

    The one-row side is broadcast and matched on a constant key, so ``df`` is never
    shuffled and no pairs beyond one per row are formed.
    """
    key = "_scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Used where one job reads the same costly frame in several branches: the branches
    then scan fixed, columnar files (with column pruning) instead of recomputing it, and
    the lineage is cut for lost executors.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
