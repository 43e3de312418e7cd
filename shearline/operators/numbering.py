"""Gapless, deterministic row numbers without a single-task sort.

A window ``row_number()`` without a partition moves every row to one task.  Instead the
rows are range-partitioned on the sort key (all columns, so the order is total), sorted
within each partition and written as a Parquet table in the shared checkpoint folder,
one file per range.  The file's part number gives the range's place in the global order
and Parquet's row index gives the row's place inside it, so each row's number is the
row count of all earlier files plus the rows before it in its file.  The written table
also cuts the lineage: later stages read fixed files, whatever executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shearline.operators.common import UNKNOWN_SIZE, estimated_bytes
from shearline.session import checkpoint_dir, new_run_dir

_PART = r"part-(\d+)"
# Target size of one sorted range: large inputs get more ranges than the shuffle setting.
RANGE_BYTES = 256 * 1024 * 1024


def range_count(df: DataFrame, range_bytes: int = RANGE_BYTES) -> int:
    """Number of sorted ranges: the shuffle setting, or more when the input is large.

    The size is Catalyst's estimate for the optimised plan, so no data is read.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    estimate = estimated_bytes(df)
    if estimate >= UNKNOWN_SIZE:
        return configured
    return int(max(configured, -(-estimate // range_bytes)))


def fold_copies(df: DataFrame, partitions: int) -> DataFrame:
    """Each distinct row once, with the number of its ``_copies``.

    Rows come together before they are counted, in as many ``partitions`` as their size asks for.
    Counting them where they are read would first hold nearly every row of an input file in
    memory, as few are copies; a large group of copies takes the memory of one row.
    """
    return df.repartition(partitions, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def number_rows(df: DataFrame, order_by: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by`` (each ascending, NULL last).

    Identical rows are first folded into one row with a copy count (so even a group of
    copies holding a large share of the rows is sorted as one row), the distinct rows are
    sorted, and each is written as its copies again, so a row's place in the files is its number.  Every step is a deterministic function of the data, so
    a task recomputed after a lost executor produces exactly the same rows.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    columns = df.columns
    rest = [c for c in columns if c not in order_by]
    if partitions is None:
        partitions = range_count(df)
    folded = fold_copies(df, partitions)
    keys = [F.col(c).asc_nulls_last() for c in order_by] + [F.col(c).asc_nulls_last() for c in rest]
    path = new_run_dir(spark, "numbered")
    (
        folded.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
        .drop("_copy")
        .write.mode("errorifexists")
        .parquet(path)
    )
    located = spark.read.parquet(path).select(
        "*",
        F.regexp_extract(F.col("_metadata.file_name"), _PART, 1).cast("int").alias("_part"),
        F.col("_metadata.row_index").alias("_index"),
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per written file, so this small window is cheap.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    number = (F.col("_offset") + F.col("_index") + 1).cast("long").alias(name)
    return located.join(F.broadcast(offsets), "_part").select(*columns, number)


def number_rows_on_read(df: DataFrame, order_by: Sequence[str], name: str, coarse: Column, fine: Column) -> DataFrame:
    """Number rows like ``number_rows``, but in a plan that writes nothing and runs when it is read.

    For views, whose numbers must follow the rows of the tables below them.  ``coarse`` and
    ``fine`` cut the order into groups, such as days and the phones of an instant: neither may
    fall as rows follow ``order_by``, NULL coming last.  Rows are numbered within their group
    and moved on by the sizes of the groups before it, so only one row per coarse group ever
    meets in one task.  A reader that leaves out the numbers, such as a row count, does not
    have them worked out: they come from left joins on unique keys, which Spark then drops.
    """
    columns = df.columns

    def last_if_null(c: Column) -> Column:
        return F.struct(c.isNull(), c)

    # Structs compare NULL fields as equal, so rows without a time find their group too.
    folded = fold_copies(df, range_count(df)).withColumns({"_coarse": last_if_null(coarse), "_fine": fine})
    sizes = folded.groupBy("_coarse", "_fine").agg(F.sum("_copies").alias("_size"))

    def before(size: str, window: Window) -> Column:
        return F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    coarse_sizes = sizes.groupBy("_coarse").agg(F.sum("_size").alias("_size"))
    coarse_starts = coarse_sizes.select("_coarse", before("_size", Window.orderBy("_coarse")).alias("_before_coarse"))
    fine_starts = sizes.select(
        "_coarse", "_fine", before("_size", Window.partitionBy("_coarse").orderBy("_fine")).alias("_before_fine")
    )
    keys = [F.col(c).asc_nulls_last() for c in [*order_by, *(c for c in columns if c not in order_by)]]
    within = before("_copies", Window.partitionBy("_coarse", "_fine").orderBy(*keys))
    # One row per coarse group, such as a day, is few enough to broadcast.
    placed = (
        folded.withColumn("_within", within)
        .join(fine_starts, ["_coarse", "_fine"], "left")
        .join(F.broadcast(coarse_starts), "_coarse", "left")
    )
    first = (F.col("_before_coarse") + F.col("_before_fine") + F.col("_within")).alias("_first")
    copies = placed.select(*columns, first, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return copies.select(*columns, (F.col("_first") + F.col("_copy")).alias(name))
