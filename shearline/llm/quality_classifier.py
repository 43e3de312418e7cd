"""Quality classifier: weighted votes of the nearest labelled documents.

Documents are described by the three-character runs of their whole text, hashed to a fixed
number of terms, and by how often a word follows itself.  Term weights (log counts times
inverse document frequency) are reduced to latent-semantic vectors by a singular value
decomposition that is fitted on a bounded sample of labelled documents.  The sample's vectors
and labels are small and broadcast.  Every document's cosines with all of them are computed
exactly, block by block, and its ``neighbours`` nearest vote for their labels with the power
``sharpness`` of their similarity.  The score is the share of votes for label 1.

A text without terms, such as NULL or an empty one, resembles nothing and gets the sample's
share of label 1.  Without any usable label every score is 0.5.  Ties among neighbours fall to
the earlier document of the sample, which is ordered by a hash of its key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField, StructType

from shearline.llm import texts
from shearline.operators.common import bounded_broadcast

TERMS = 2048
# One term says how often a word follows itself; it weighs as much as several others.
REPEAT_WEIGHT = 8
# Characters hashed at a time, which bounds the memory for very long texts.
BLOCK = 1 << 20


def term_counts(text: bytes) -> np.ndarray:
    """Log counts of the hashed three-byte runs, and of words that follow themselves."""
    codes = np.frombuffer(text, dtype=np.uint8)
    counts = np.zeros(TERMS, dtype=np.int64)
    for first in range(0, max(0, len(codes) - 2), BLOCK):
        part = codes[first : first + BLOCK + 2].astype(np.uint32)
        runs = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(21), minlength=TERMS)
    words = text.split()
    counts[0] = sum(map(bytes.__eq__, words, words[1:]))
    weights = np.log1p(counts).astype(np.float32)
    weights[0] *= REPEAT_WEIGHT
    return weights


class Model(NamedTuple):
    """Projection of term weights to latent vectors, and the sample's unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 15, sharpness: float = 8.0) -> Model:
    """Fit the latent vectors of a sample of documents, one row of ``counts`` each."""
    frequency = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1
    weighted = _unit(counts * frequency)
    # The latent directions belong to the largest eigenvalues, which come last.
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = (frequency[:, None] * directions[:, : -dimensions - 1 : -1]).astype(np.float32)
    return Model(projection, _unit(counts @ projection), labels.astype(np.float32), min(neighbours, len(labels)), sharpness)


def vote(model: Model, counts: np.ndarray) -> np.ndarray:
    """Scores of documents by their nearest neighbours in the sample."""
    similar = np.clip(_unit(counts @ model.projection) @ model.vectors.T, 0, 1)
    nearest = np.argsort(-similar, axis=1, kind="stable")[:, : model.neighbours]
    weights = np.take_along_axis(similar, nearest, axis=1).astype(np.float64) ** model.sharpness
    total = weights.sum(axis=1)
    voted = (weights * model.labels[nearest]).sum(axis=1)
    known = total > 1e-9
    return np.where(known & counts.any(axis=1), voted / np.where(known, total, 1), model.labels.mean())


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_labelled: int = 4000, **options) -> Model | None:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their key."""
    usable = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label"))
    chosen = usable.orderBy(F.xxhash64(key), key).limit(max_labelled)
    sample = docs.select(key, F.col(text).alias("_text")).join(bounded_broadcast(chosen), key)
    schema = StructType([StructField("label", IntegerType()), StructField("counts", BinaryType())])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = [term_counts(t).tobytes() for t in texts.utf8(batch.column("_text"))]
        yield pa.RecordBatch.from_arrays([batch.column("_label").cast(pa.int32()), pa.array(counts, pa.binary())], names=schema.names)

    rows = sorted(texts.map_batches(sample, convert, schema).collect(), key=lambda row: (bytes(row["counts"]), row["label"]))
    if not rows:
        return None
    counts = np.frombuffer(b"".join(row["counts"] for row in rows), dtype=np.float32).reshape(len(rows), TERMS)
    return fit(counts, np.array([row["label"] for row in rows]), **options)


def score_quality(docs: DataFrame, model: Model | None, text: str = "text", score: str = "score", block: int = 256) -> DataFrame:
    """The columns of ``docs`` without ``text``, and ``score`` from 0 to 1."""
    kept = [c for c in docs.columns if c not in (text, score)]
    schema = StructType([*(docs.schema[c] for c in kept), StructField(score, DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = texts.utf8(batch.column(text))
        scores = [np.full(len(values), 0.5)] if shared.value is None else []
        for first in range(0, len(values) if shared.value else 0, block):
            scores.append(vote(shared.value, np.stack([term_counts(t) for t in values[first : first + block]])))
        found = pa.array(np.concatenate([np.empty(0), *scores]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=schema.names)

    return texts.map_batches(docs, convert, schema)
