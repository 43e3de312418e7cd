"""Drop lines that many documents share, such as menus, notices and license lines.

Every text is split into lines.  A line's key is the line without white space at its ends and
with A-Z in lower case.  Keys long enough to mean something are hashed, and a grouped count
finds those that occur in at least ``min_docs`` documents.  Such a line is dropped everywhere
but in one document, the one with the largest id, and the other lines are joined again in their
order.

Only hashes and positions are shuffled, and the texts that lose lines.  A line that a large
part of all documents share is counted before the shuffle; the few lines of that kind are then
broadcast to find their places, and all others are joined.

NULL and empty texts are one empty line.  Each row is a document of its own, also where rows or
ids repeat; documents without an id keep a shared line only if no document with an id has it.
Texts are processed whole however long they are, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from shearline.llm import texts
from shearline.operators.common import materialise

BLANKS = b" \t\n\v\f\r"
# A line is broadcast if it makes up more than this share of all lines, so that there are few.
FREQUENT = 1 / 10_000


def line_places(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """``(hash, row, id, position, first)`` of every line whose key has ``min_chars`` characters.

    ``row`` is a hash of the document's id and text; ``first`` marks a line's first place in it.
    """
    columns = [("hash", BinaryType()), ("row", LongType()), ("id", docs.schema[key].dataType)]
    columns += [("position", IntegerType()), ("first", BooleanType())]
    schema = StructType([StructField(*column) for column in columns])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, hashes, positions, firsts = [], [], [], []
        for row, value in enumerate(texts.utf8(batch.column("text"))):
            seen = set()
            for position, line in enumerate(value.split(b"\n")):
                line = line.strip(BLANKS)
                if len(line) >= min_chars and texts.n_characters(line) >= min_chars:
                    hashed = xxhash.xxh3_128_digest(line.lower())
                    rows.append(row)
                    hashes.append(hashed)
                    positions.append(position)
                    firsts.append(hashed not in seen)
                    seen.add(hashed)
        at = pa.array(rows, pa.int64())
        columns = [pa.array(hashes, pa.binary()), batch.column("row").take(at), batch.column("id").take(at)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(positions, pa.int32()), pa.array(firsts, pa.bool_())], names=schema.names)

    return texts.map_batches(_rows(docs, key, text), convert, schema)


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))


def dropped_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``(row, positions)``: the lines to drop, for documents that have any."""
    places = materialise(line_places(docs, key, text, min_chars), "lines")
    counted = places.groupBy("hash").agg(
        F.count_if("first").alias("docs"), F.count("*").alias("places"), F.max("id").alias("keeper")
    )
    shared = materialise(counted.filter(F.col("docs") >= min_docs).drop("docs"), "shared_lines")
    is_frequent = F.col("places") > FREQUENT * places.count()
    frequent = F.broadcast(shared.filter(is_frequent))
    others = places.join(frequent, "hash", "left_anti").join(shared.filter(~is_frequent), "hash")
    found = places.join(frequent, "hash").unionByName(others).filter(~F.col("id").eqNullSafe(F.col("keeper")))
    return found.groupBy("row").agg(F.collect_set("position").alias("positions"))


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``(key, n_lines, n_dropped, text)``: each document without the lines that others share."""
    found = materialise(dropped_lines(docs, key, text, min_chars, min_docs), "dropped_lines")
    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    schema = StructType([docs.schema[key], *counts, StructField("text", StringType())])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_lines, n_dropped, kept = [], [], []
        dropped = batch.column("positions").to_pylist() if "positions" in batch.schema.names else [None] * batch.num_rows
        for value, positions in zip(texts.utf8(batch.column("text")), dropped):
            n_lines.append(value.count(b"\n") + 1)
            n_dropped.append(len(positions or ()))
            if positions:
                keep = np.ones(n_lines[-1], dtype=bool)
                keep[positions] = False
                lines = value.split(b"\n")
                value = b"\n".join([lines[i] for i in np.flatnonzero(keep).tolist()])
            kept.append(value)
        columns = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=schema.names)

    whole, touched = texts.split_by_keys(_rows(docs, key, text), "row", found)
    # The lists of dropped lines grow with the corpus, so they are joined alike at every size.
    cut = touched.join(found.hint("merge"), "row", "left")
    return texts.map_batches(whole, convert, schema).union(texts.map_batches(cut, convert, schema))
