"""The trie of all beginnings that conversations share.

A node is a distinct sequence of first turns (role and text); the root is the empty one.  Its
members are the conversations that begin with it.  The trie shows what a prompt cache saves:
a turn that several members share needs computing once.

* Each distinct turn gets a number in a dictionary, and a conversation becomes its numbers.
* Conversations are sorted by these and cut into shards of bounded size.  Equal conversations
  are sorted by id, so shards cut even a conversation that a third of all rows repeat.
* Every shard builds a ternary search tree: it inserts its median conversation first, then the
  medians of both halves, and so on, which keeps the choices among a turn's successors balanced.
  One pass from the youngest node to the root adds up members, leaves and savings.
* Only nodes on a shard's edge also occur in its neighbours.  How deep these reach is known from
  the conversations next to each cut, so a node counts as new in its first shard and as a leaf in
  its last one.  All their figures are then sums, which a last step adds up in the order of shards.

Turns are ordered by ``turn`` (null first), those with equal numbers by a digest; repeated rows are
repeated turns.  Null role or text counts as empty.  Rows without ``conv_id`` are left out.  Without
conversations there are no nodes.  The numbers of one conversation must fit into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.llm.storage import saved

SHARD_TURNS = 250_000
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = "conv_id bigint, depth bigint, " + ", ".join(f"{f} bigint" for f in FIGURES) + ", ends_sha256 string"
#: Nodes whose parent lies on an edge name it by ``parent_path``.  Those on an edge themselves have
#: a ``path`` and, in place of the digest, the ids that end there.
SHARD_NODE = NODE + ", parent_conv_id bigint, parent_path binary, path binary, ends string, shard int"


class SearchTree:
    """A ternary search tree over numbered turns; node 0 is the root, and 0 as a link means none."""

    def __init__(self) -> None:
        self.turn, self.size, self.parent, self.depth = [-1], [0], [-1], [0]
        self.lower, self.higher, self.next = [0], [0], [0]
        self.ends: dict[int, list[int]] = {}

    def child(self, parent: int, turn: int, size: int) -> int:
        """The node of ``turn`` after ``parent``, made if it is missing."""
        links, at = self.next, parent
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.lower if turn < self.turn[at] else self.higher
        links[at] = node = len(self.turn)
        for values, value in ((self.turn, turn), (self.size, size), (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.lower, 0), (self.higher, 0), (self.next, 0)):
            values.append(value)
        return node

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """The nodes from the root to the end of a conversation."""
        path = [0]
        for turn, size in zip(turns, sizes, strict=True):
            path.append(self.child(path[-1], turn, size))
        return path

    def figures(self, seen: set[int], goes_on: set[int]) -> np.ndarray:
        """Smallest member and FIGURES of each node.  ``seen`` nodes were new in an earlier shard;
        those in ``goes_on`` have more members in the next one."""
        count = len(self.turn)
        first, members, children, leaves, savings = [None] * count, [0] * count, [0] * count, [0] * count, [0] * count
        for node, ids in self.ends.items():
            first[node], members[node] = ids[0], len(ids)
        # Nodes are younger than their parents.
        for node in range(count - 1, -1, -1):
            new = node not in seen
            leaves[node] += not self.next[node] and node not in goes_on
            savings[node] += (members[node] - new) * self.size[node]
            if node:
                up = self.parent[node]
                first[up] = first[node] if first[up] is None else min(first[up], first[node])
                members[up] += members[node]
                children[up] += new
                leaves[up] += leaves[node]
                savings[up] += savings[node]
        return np.array([first, members, children, leaves, savings], np.int64)


def balanced(count: int) -> Iterator[int]:
    """The indices of a sorted list, medians first."""
    ranges = [(0, count)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def edge_paths(turns: list[int], depth: int) -> list[bytes]:
    """Digests that name the first ``depth`` nodes of a conversation and the root."""
    digest = hashlib.blake2b(digest_size=16)
    paths = [digest.digest()]
    for turn in turns[:depth]:
        digest.update(turn.to_bytes(8, "big"))
        paths.append(digest.copy().digest())
    return paths


def shard_nodes(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; ``key`` has its number and how deep it shares nodes with the shards
    before and after it (-1 where there is none)."""
    shard, before, after = (k.as_py() for k in key)
    found: dict[tuple[int, ...], tuple[list[int], list[int]]] = {}
    for batch in batches:
        for conv_id, turns, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "sizes")), strict=True):
            found.setdefault(tuple(turns), (sizes, []))[1].append(conv_id)
    tree, order = SearchTree(), sorted(found)
    for k in balanced(len(order)):
        sizes, ids = found[order[k]]
        tree.ends[tree.insert(order[k], sizes)[-1]] = sorted(ids)

    edges: dict[int, bytes] = {}
    shared = []
    for turns, depth in ((order[0], before), (order[-1], after)):
        nodes = tree.insert(turns, found[turns][0])[:depth + 1]
        edges.update(zip(nodes, edge_paths(turns, depth) if nodes else (), strict=True))
        shared.append(set(nodes))
    first, *figures = tree.figures(*shared)
    count, parent = len(first), np.array(tree.parent)
    inner = [node not in edges for node in range(count)]
    ends = [joined(tree.ends.get(node, [])) for node in range(count)]
    hangs = [edges.get(p) for p in tree.parent]
    yield pa.RecordBatch.from_arrays([
        pa.array(first), pa.array(tree.depth, pa.int64()), *map(pa.array, figures),
        pa.array([hashlib.sha256(e.encode()).hexdigest() if i else None for e, i in zip(ends, inner, strict=True)], pa.string()),
        pa.array(first[parent], mask=(parent < 0) | np.array([h is not None for h in hangs])),
        pa.array(hangs, pa.binary()), pa.array([edges.get(node) for node in range(count)], pa.binary()),
        pa.array([None if i else e for e, i in zip(ends, inner, strict=True)], pa.string()),
        pa.array([shard] * count, pa.int32())], names=[f.split()[0] for f in SHARD_NODE.split(", ")])


def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its rows of several shards, sorted by ``path`` and ``shard``."""
    names = ["path", "parent_path", "conv_id", "depth", *FIGURES, "ends_sha256"]
    merged, digest, any_ends = None, hashlib.sha256(), False

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([merged | {"ends_sha256": digest.hexdigest()}], schema=pa.schema(
            [(n, pa.binary() if n.endswith("path") else pa.string() if n == "ends_sha256" else pa.int64()) for n in names]))

    for batch in batches:
        for part in batch.to_pylist():
            if merged is None or part["path"] != merged["path"]:
                if merged is not None:
                    yield row()
                merged, digest, any_ends = {n: part[n] for n in names}, hashlib.sha256(), False
            else:
                merged["conv_id"] = min(merged["conv_id"], part["conv_id"])
                for figure in FIGURES:
                    merged[figure] += part[figure]
            if part["ends"]:
                digest.update(("," * any_ends + part["ends"]).encode())
                any_ends = True
    if merged is not None:
        yield row()


def shared_depth(one: Column, other: Column) -> Column:
    """How many turns two conversations begin with alike; -1 if one is missing."""
    differs = F.array_position(F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.coalesce(F.when(differs > 0, differs - 1).otherwise(F.when(one.isNotNull() & other.isNotNull(), F.size(one))),
                      F.lit(-1)).cast("int")


def numbered_conversations(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """``conv_id``, ``turns`` (numbers of the dictionary) and ``sizes`` (bytes of their texts)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("size"),
        F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)).alias("digest"))
    dictionary = saved(said.select("digest").distinct().withColumn("number", F.monotonically_increasing_id()), "turn_numbers")
    rows = said.join(dictionary, "digest").select("conv_id", F.struct("turn", "digest", "number", "size").alias("said"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.filter(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.col("said.number").alias("turns"), F.col("said.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node from rows of ``conv_id``, ``turn``, ``role`` and ``text``; conversations that
    are only in ``conv_ids`` have no turns.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent (null for the root).
    ``n_convs`` members begin with the node, ``n_children`` nodes continue it, and ``n_leaves`` of
    its subtree have none.  ``saved_tokens`` adds up, over the subtree, the bytes of each node's last
    text once for every member but one.  ``ends_sha256`` digests the ids, ascending and joined by
    commas, of the members that end at the node.
    """
    spark = turns.sparkSession
    numbered = saved(numbered_conversations(turns, conv_ids), "numbered_conversations")
    total = numbered.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_turns))
    sharded = saved(numbered.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()), "trie_shards")

    in_order = Window.orderBy("shard")
    cuts = sharded.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).select(
        "shard", shared_depth(F.lag("last").over(in_order), F.col("first")).alias("before"),
        shared_depth(F.col("last"), F.lead("first").over(in_order)).alias("after"))
    nodes = saved(sharded.join(cuts, "shard").groupBy("shard", "before", "after").applyInArrow(shard_nodes, SHARD_NODE), "shard_nodes")

    edges = nodes.filter(F.col("path").isNotNull()).repartition("path").sortWithinPartitions("path", "shard")
    merged = saved(edges.mapInArrow(merge_edges, "path binary, parent_path binary, " + NODE), "edge_nodes")
    own, inner = [f.split()[0] for f in NODE.split(", ")], nodes.filter(F.col("path").isNull())
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    hanging = inner.filter(F.col("parent_path").isNotNull()).select("parent_path", *own).unionByName(merged.drop("path"))
    return inner.filter(F.col("parent_path").isNull()).select(*own, "parent_conv_id").unionByName(
        hanging.join(parents, "parent_path", "left").drop("parent_path"))
