"""The tree of common beginnings of conversations.

Conversations that open alike share the path from the root for as many turns as they agree, so a
model needs to read that part only once. Turns become numbers of a dictionary, and the distinct
sequences are sorted and cut into ranges. Every range builds a ternary search tree, its middle
sequence first so that siblings stay balanced, and adds up its nodes from the leaves to the root.
Nodes on the edge between two ranges are in both: each range counts only what it is the first to
have, so that their figures add up.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_TURNS = 1 << 19
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

NODES = (
    "a long, b long, parent_a long, parent_b long, shared boolean, conv_id long, depth long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _content(*columns: Column) -> list[Column]:
    """128 bits that stand for the values; 64 are too few to tell billions of turns apart."""
    return [F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")]


def _encoded(turns: DataFrame) -> DataFrame:
    """Turns with their number in a dictionary of all different turns, and their length."""
    text = F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn").isNotNull(), "turn").alias("turn"),
        *_content(F.coalesce("role", F.lit("")), text), F.char_length(text).alias("length"),
    )
    numbers = hashed.select("a", "b").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    return hashed.join(numbers, ["a", "b"]).drop("a", "b")


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's turn numbers in order, and their lengths."""
    listed = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "number", "length"))).alias("turns")
    )
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        listed = every.join(listed, "conv_id", "left").withColumn(
            "turns", F.coalesce("turns", F.array().cast(listed.schema["turns"].dataType))
        )
    numbers = F.col("turns.number").alias("numbers")
    return listed.select("conv_id", numbers, F.col("turns.length").alias("lengths"), *_content(F.col("turns.number")))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of neighbouring rows of one sequence as one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
        first = np.flatnonzero(np.append(True, (np.diff(a) != 0) | (np.diff(b) != 0)))
        offsets = pa.array(np.append(first, len(a)), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["conv_id"].cast(pa.string())), ",")
        at = pa.array(first)
        yield pa.RecordBatch.from_arrays(
            [batch["a"].take(at), batch["b"].take(at), batch["conv_id"].take(at), texts], ["a", "b", "first", "ids"]
        )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over all texts of a sequence, which come in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[name].to_pylist() for name in ("a", "b", "ids")), strict=True):
            if (a, b) == key:
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    if key:
        yield _digests([(*key, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("digest", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each different sequence with its conversations' count, smallest id and digest of all ids.

    Where many conversations are the same, their sorted ids are joined range by range before one
    task hashes them.
    """
    groups = sequences.groupBy("a", "b").agg(
        F.first("numbers").alias("numbers"), F.first("lengths").alias("lengths"),
        F.count("*").alias("members"), F.min("conv_id").alias("least"),
    ).checkpoint()
    repeated = sequences.select("a", "b", "conv_id").join(groups.where("members > 1"), ["a", "b"], "left_semi")
    digests = (
        repeated.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
        .mapInArrow(_join_ids, "a long, b long, first long, ids string")
        .repartition("a", "b").sortWithinPartitions("a", "b", "first")
        .mapInArrow(_digest, "a long, b long, digest string")
    )
    own = F.sha2(F.col("least").cast("string").cast("binary"), 256)
    return groups.join(digests, ["a", "b"], "left").select(
        "numbers", "lengths", "members", "least", F.coalesce("digest", own).alias("digest")
    )


def _common(one: Column, other: Column) -> Column:
    """How many turns two sequences have in common from the start; 0 if one is missing."""
    differs = F.zip_with(one, other, lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(differs, True)
    return F.when(other.isNull(), 0).when(first > 0, first - 1).otherwise(F.size(one)).cast("int")


class Edge(NamedTuple):
    """Turns that a range's first sequence shares with the range before, its last one with the next.

    ``goes_on`` tells that the next range continues the whole last sequence.
    """

    before: int = 0
    after: int = 0
    goes_on: bool = False


def _edges(ranges: DataFrame) -> dict[int, Edge]:
    """The edges of each range, three small values for each task to come."""
    order = Window.orderBy("range")
    ends = ranges.groupBy(F.spark_partition_id().alias("range")).agg(
        F.min("numbers").alias("first"), F.max("numbers").alias("last")
    ).select("range", "first", "last", F.lag("last").over(order).alias("earlier"), F.lead("first").over(order).alias("later"))
    after = _common(F.col("last"), F.col("later"))
    found = ends.select(
        "range", _common(F.col("first"), F.col("earlier")), after,
        F.col("later").isNotNull() & (after == F.size("last")),
    )
    return {number: Edge(*edge) for number, *edge in found.collect()}


class Tree:
    """A ternary search tree over sequences. Node 0 is the root; parents come before their children."""

    def __init__(self):
        self.values, self.low, self.high, self.first = [0], [0], [0], [0]
        self.parent, self.depth, self.length = [0], [0], [0]

    def _add(self, value: int, parent: int, length: int) -> int:
        for column, new in ((self.values, value), (self.low, 0), (self.high, 0), (self.first, 0),
                            (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.length, length)):
            column.append(new)
        return len(self.values) - 1

    def insert(self, sequence: list[int], lengths: list[int]) -> int:
        """Add a sequence and return its last node."""
        parent = 0
        for value, length in zip(sequence, lengths, strict=True):
            links, at, node = self.first, parent, self.first[parent]
            while node and self.values[node] != value:
                links, at = (self.low if value < self.values[node] else self.high), node
                node = links[at]
            if not node:
                node = links[at] = self._add(value, parent, length)
            parent = node
        return parent

    def path(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        out = [node]
        while node:
            node = self.parent[node]
            out.append(node)
        return out[::-1]


def middles_first(count: int) -> Iterator[int]:
    """The numbers below ``count``: the middle one, then the middle of each half, and so on."""
    open_ = deque([(0, count)])
    while open_:
        since, until = open_.popleft()
        if since < until:
            middle = (since + until) // 2
            yield middle
            open_.extend([(since, middle), (middle + 1, until)])


def _keys(values: list[int]) -> list[tuple[int, int]]:
    """128 bits for each beginning of a sequence, the empty one first."""
    digest, out = hashlib.blake2b(digest_size=16), []
    for value in [-1, *values]:
        digest.update(value.to_bytes(8, "little", signed=True))
        whole = digest.digest()
        out.append(tuple(int.from_bytes(whole[i : i + 8], "little", signed=True) for i in (0, 8)))
    return out


def _nodes(rows: pa.Table, edge: Edge) -> pa.Table:
    """All nodes of a range's tree, each with its figures."""
    sequences, lengths = rows["numbers"].to_pylist(), rows["lengths"].to_pylist()
    tree, ends = Tree(), [0] * len(sequences)
    for at in middles_first(len(sequences)):
        ends[at] = tree.insert(sequences[at], lengths[at])
    size = len(tree.values)
    # An edge node is keyed by its path. What an earlier range has too isn't new here.
    keys, new = {}, [1] * size
    for at, depth in ((0, edge.before), (-1, edge.after)):
        path = tree.path(ends[at])[: depth + 1]
        keys |= zip(path, _keys([tree.values[node] for node in path[1:]]))
        if at == 0:
            for node in path:
                new[node] = 0
    members, digests, least = [0] * size, [NO_MEMBERS] * size, [None] * size
    for node, count, first, digest in zip(ends, *(rows[c].to_pylist() for c in ("members", "least", "digest"))):
        members[node], digests[node], least[node] = count, digest, first
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if not tree.first[node] and not (edge.goes_on and node == ends[-1]):
            leaves[node] = 1
        saved[node] += (members[node] - new[node]) * tree.length[node]
        if node:
            parent = tree.parent[node]
            members[parent] += members[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            children[parent] += new[node]
            least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])
    key = [keys.get(node, (None, None)) for node in range(size)]
    parent_key = [key[tree.parent[node]] if node else (None, None) for node in range(size)]
    return pa.table({
        "a": pa.array([k[0] for k in key], pa.int64()), "b": pa.array([k[1] for k in key], pa.int64()),
        "parent_a": pa.array([k[0] for k in parent_key], pa.int64()),
        "parent_b": pa.array([k[1] for k in parent_key], pa.int64()),
        "shared": [node in keys for node in range(size)], "conv_id": least, "depth": tree.depth,
        "parent_conv_id": pa.array([least[tree.parent[node]] if node else None for node in range(size)], pa.int64()),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": digests,
    })


def _grow(edges: dict[int, Edge]):
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            yield from _nodes(pa.Table.from_batches(rows), edges[TaskContext.get().partitionId()]).to_batches(10_000)

    return grow


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every different beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns go in the order
    of ``turn``, missing ones first. Missing roles and texts count as empty. ``conversations`` may
    name all ``conv_id``, so that those without turns count as well. Rows without a ``conv_id`` are
    left out, repeated rows are repeated turns, and other columns are not read. Without any
    conversation there is no node.

    Returns for each node conv_id, the smallest of the conversations that begin so; depth, its number
    of turns; parent_conv_id, null for the root; n_convs, these conversations; n_children; n_leaves,
    the childless nodes below, itself included; saved_tokens, the characters in its subtree that
    needn't be read again; and ends_sha256, a hash of the ascending ids of the conversations that end
    here, joined by commas.
    """
    sequences = _sequences(_encoded(turns), conversations).checkpoint()
    distinct = _distinct_sequences(sequences).checkpoint()
    size = distinct.agg(F.sum(F.size("numbers") + 1)).first()[0] or 0
    spread = max(-(-size // RANGE_TURNS), 1)
    ranges = distinct.repartitionByRange(spread, "numbers").sortWithinPartitions("numbers").checkpoint()
    nodes = ranges.mapInArrow(_grow(_edges(ranges)), NODES).checkpoint()

    add = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    edge = nodes.where("shared").groupBy("a", "b", "parent_a", "parent_b", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in add],
        F.coalesce(F.max(F.nullif("ends_sha256", F.lit(NO_MEMBERS))), F.lit(NO_MEMBERS)).alias("ends_sha256"),
    ).checkpoint()
    parents = edge.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    below = nodes.where("not shared and parent_a is not null").drop("parent_conv_id").unionByName(edge, True)
    columns = ["conv_id", "depth", "parent_conv_id", *add, "ends_sha256"]
    return nodes.where("not shared and parent_a is null").select(columns).union(
        below.join(parents, ["parent_a", "parent_b"], "left").select(columns)
    )
