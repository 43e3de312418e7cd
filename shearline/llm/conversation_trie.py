"""The trie of conversation prefixes, to see where conversations share their first turns.

A node stands for a distinct sequence of first turns (role and text); its members are the
conversations that start with it.  For each node the trie tells how many members and children
it has, how many ways on there are below it, and how many bytes of text are saved when shared
turns are stored or computed once.

**Paths.**  Each turn becomes a digest of fixed width, and a conversation the path of its turns'
digests.  Equal paths are folded first, so copies of a conversation are a few rows however many
they are.  In the order of their paths, the members of every node lie side by side.

**Shards and skeleton.**  Splitter paths, taken from a sample, cut this order into shards of
similar size.  Only nodes above a splitter can reach across shards; they are the skeleton, which
is broadcast and no larger than the splitters.  Each sorted shard is read once: it finishes all
other nodes and adds up its part of the skeleton nodes, and these parts are then combined.  A
very common first turn belongs to the skeleton, so its members are spread over many shards.

NULL roles and texts are empty.  Turns are ordered by their number, NULL first, and those with
equal numbers by a hash of their content, so repeated rows are repeated turns.  Rows without a
conversation id are left out.  Texts count whole however long they are, an empty table has no
nodes, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shearline.llm import texts
from shearline.operators.common import materialise

# A turn in a path: 32 hexadecimal digits of its digest, then 8 of its text's bytes.
SIZE_DIGITS = 8
STEP = 32 + SIZE_DIGITS
# Ids that are equal but for this many bits are listed in one row of a path.
PART_BITS = 12
PATHS_PER_SHARD = 200_000
SAMPLED_PER_SHARD = 10
ROWS_WRITTEN_TOGETHER = 20_000
NO_IDS = hashlib.sha256().hexdigest()

MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = StructType(
    [
        *[StructField(c, LongType()) for c in ["conv_id", "depth", "parent_conv_id", *MEASURES]],
        StructField("ends_sha256", StringType()),
        # The number of the node, or of its parent, in the skeleton.
        StructField("skeleton", IntegerType()),
        StructField("parent", IntegerType()),
    ]
)
RESULT = ["conv_id", "depth", "parent_conv_id", *MEASURES, "ends_sha256"]


def _step(role: str, text: str) -> Column:
    role_text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role_text[0]).cast("string"), F.lit(":"), *role_text))
    return F.concat(digest, F.lpad(F.hex(F.octet_length(role_text[1])), SIZE_DIGITS, "0"))


def conversation_paths(turns: DataFrame, key: str, order: str, role: str, text: str, conversations: DataFrame | None) -> DataFrame:
    """``(path, part, n_convs, conv_id, ids)``: each distinct path with its conversations.

    The ids of a path's conversations are split by value into parts of bounded size, and
    ``conv_id`` is the smallest of a part.
    """
    steps = turns.select(F.col(key).alias("id"), F.struct(F.col(order).alias("at"), _step(role, text).alias("step")).alias("turn"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(key).alias("id")), allowMissingColumns=True)
    paths = steps.filter("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = paths.select(F.array_join("turns.step", "").alias("path"), "id", F.shiftright("id", PART_BITS).alias("part"))
    ids = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    return paths.groupBy("path", "part").agg(F.count("*").alias("n_convs"), F.min("id").alias("conv_id"), ids.alias("ids"))


def shared_steps(a: str, b: str) -> int:
    """The number of first turns that two paths share."""
    longest = min(len(a), len(b)) // STEP
    return next((i for i in range(longest) if a[i * STEP : (i + 1) * STEP] != b[i * STEP : (i + 1) * STEP]), longest)


def splitter_paths(paths: DataFrame, shards: int) -> list[str]:
    """Up to ``shards - 1`` paths that cut the order of all paths into similar parts.

    Each is shortened to the turns that tell it from the sampled path before it.
    """
    sample = paths.select("path").orderBy(F.xxhash64("path", "part"), "path").limit(shards * SAMPLED_PER_SHARD)
    sampled = sorted({row["path"] for row in sample.collect()})
    chosen = sorted({len(sampled) * i // shards for i in range(1, shards)} - {0})
    return [sampled[i][: (shared_steps(sampled[i - 1], sampled[i]) + 1) * STEP] for i in chosen if i < len(sampled)]


def skeleton_nodes(splitters: list[str]) -> dict[str, int]:
    """The root and all other paths above a splitter, numbered so that parents come first."""
    above = {path[:end] for path in splitters for end in range(0, len(path), STEP)}
    return {path: number for number, path in enumerate(sorted(above | {""}))}


class _Node:
    """A node whose members are still being read."""

    __slots__ = ("path", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "children")

    def __init__(self, path: str):
        self.path, self.conv_id, self.ends = path, None, None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.children: list[tuple] = []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _text_bytes(path: str) -> int:
    return int(path[-SIZE_DIGITS:], 16) if path else 0


def _close(node: _Node, above: _Node | None, skeleton: dict[str, int]) -> Iterator[tuple]:
    """Finish ``node``, whose members have all been read, and add it to the node above it.

    Yields the rows that are complete: a node's row waits until its parent's smallest member is
    known, unless the parent belongs to the skeleton.
    """
    depth = len(node.path) // STEP
    ends = node.ends.hexdigest() if node.ends else None
    number = skeleton.get(node.path)
    if above:
        above.add(node.conv_id, node.n_convs)
    if number is not None:
        yield node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, ends, number, None
        return
    for child in node.children:
        yield child[:2] + (node.conv_id,) + child[3:]
    leaves = node.n_leaves or 1
    saved = node.saved + (node.n_convs - 1) * _text_bytes(node.path)
    above.n_children += 1
    above.n_leaves += leaves
    above.saved += saved
    parent = skeleton.get(above.path)
    row = node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved, ends or NO_IDS, None, parent
    if parent is None:
        above.children.append(row)
    else:
        yield row


def _shard_nodes(rows: Iterator[dict], skeleton: dict[str, int]) -> Iterator[tuple]:
    """The nodes of rows that are sorted by path and part."""
    opened = [_Node("")]
    for row in rows:
        path = row["path"]
        if path != opened[-1].path:
            shared = shared_steps(opened[-1].path, path)
            while len(opened) > shared + 1:
                node = opened.pop()
                yield from _close(node, opened[-1], skeleton)
            for end in range((shared + 1) * STEP, len(path) + 1, STEP):
                opened.append(_Node(path[:end]))
        node = opened[-1]
        node.add(row["conv_id"], row["n_convs"])
        if node.ends:
            node.ends.update(b",")
        else:
            node.ends = hashlib.sha256()
        node.ends.update(row["ids"].encode())
    while len(opened) > 1:
        node = opened.pop()
        yield from _close(node, opened[-1], skeleton)
    if opened[0].n_convs:
        yield from _close(opened[0], None, skeleton)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names, types = NODE.names, [pa.int64()] * 7 + [pa.string(), pa.int32(), pa.int32()]
    together: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*together), types)], names=names)

    for row in rows:
        together.append(row)
        if len(together) == ROWS_WRITTEN_TOGETHER:
            yield batch()
            together.clear()
    if together:
        yield batch()


def _combined_skeleton(nodes: DataFrame, skeleton: dict[str, int]) -> list[tuple]:
    """The rows of the skeleton nodes, from what the shards found of each."""
    parts = nodes.filter("skeleton IS NOT NULL").groupBy("skeleton")
    parts = parts.agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in MEASURES], F.max("ends_sha256").alias("ends"))
    found = {row["skeleton"]: row.asDict() for row in parts.collect()}
    rows = []
    for path, number in reversed(skeleton.items()):
        if number not in found:  # only the root of an empty table
            continue
        node = found[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * _text_bytes(path)
        parent = found[skeleton[path[:-STEP]]] if path else None
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
        conv_ids = node["conv_id"], len(path) // STEP, parent and parent["conv_id"]
        rows.append((*conv_ids, *[node[c] for c in MEASURES], node["ends"] or NO_IDS, number, None))
    return rows


def prefix_trie(
    turns: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
    shards: int | None = None,
) -> DataFrame:
    """One row per node of the trie of all conversations' first turns.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's; ``n_leaves``
    counts the childless nodes in the node's subtree, itself included.  ``saved_tokens`` adds up,
    over the subtree, the bytes of each node's last text times its members but one.
    ``ends_sha256`` is the SHA-256 of the ids of the conversations that end at the node.

    Ids are whole numbers.  ``conversations`` may list ids that count even if they have no turns.
    """
    spark = turns.sparkSession
    paths = materialise(conversation_paths(turns, key, order, role, text, conversations), "paths")
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), paths.count() // PATHS_PER_SHARD + 1)
    splitters = splitter_paths(paths, shards)
    shared = spark.sparkContext.broadcast((splitters, skeleton_nodes(splitters)))

    def deal(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        numbers = [bisect_right(shared.value[0], path) for path in batch.column("path").to_pylist()]
        yield batch.append_column("shard", pa.array(numbers, pa.int32()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches(_shard_nodes(rows, shared.value[1]))

    dealt = texts.map_batches(paths, deal, StructType([*paths.schema, StructField("shard", IntegerType())]))
    sorted_shards = dealt.repartitionById(shards, "shard").sortWithinPartitions("path", "part")
    nodes = materialise(sorted_shards.mapInArrow(read, NODE), "trie")

    skeleton = spark.createDataFrame(_combined_skeleton(nodes, shared.value[1]), NODE)
    above = F.broadcast(skeleton.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above")))
    finished = nodes.filter("skeleton IS NULL").join(above, "parent", "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(RESULT).union(skeleton.select(RESULT))
