"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns, from the root without turns to whole conversations.
Training or serving each node once instead of once per conversation saves its text for all
members but one.

* Each turn becomes a 16-byte digest, each conversation the path of its digests. Equal
  conversations are grouped before anything else, so copies cost no more than one.
* Paths are sorted over the cluster and packed into blocks. Neighbours in that order share the
  longest prefixes, so their common depths are the edges that build the trie.
* In a block, union-find joins neighbours in descending depth. Every merge is a branching
  node, and the turns between two such nodes are nodes with one child.
* Prefixes that reach over the edge of a block stay open. Their contracted figures, a row per
  block and depth, add up to whole nodes across all blocks.

Defined results: turns are ordered by ``turn``, null first, and those with equal numbers in a
fixed order; null roles and texts are empty; repeated rows are turns of their own. Rows
without ``conv_id`` belong to no conversation. Without conversations there is no node. Other
columns are ignored. A path takes 16 bytes a turn and has to fit into a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.tables import materialized

_DIGEST = 16
# Ids of equal conversations are joined by ranges of 2^10 ids.
_ID_RANGE_BITS = 10
_NO_IDS = hashlib.sha256(b"").hexdigest()
_NODE = ("block long, key binary, depth long, conv_id long, parent_key binary, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, chars): a conversation's turn digests in order and the code points of each turn."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("told"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        told = told.unionByName(silent, allowMissingColumns=True)
    ordered = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    return ordered.select("conv_id", F.unhex(F.array_join("told.digest", "")).alias("path"), F.col("told.chars").alias("chars"))


def _groups(paths: DataFrame) -> DataFrame:
    """(conv_id, n, ends_sha256) of each group of equal conversations; ``conv_id`` is its smallest.

    The ids are hashed in ascending order. They arrive in ranges, so a group of any size streams by.
    """
    ranges = paths.groupBy(F.md5("path").alias("key"), F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"), F.min("conv_id").alias("first"), F.count("*").alias("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = hashed = None
        count = 0
        for batch in batches:
            done = []
            for own, ids, least, n in zip(*(batch.column(name).to_pylist() for name in ("key", "ids", "first", "n"))):
                if own != key:
                    if key is not None:
                        done.append((first, count, hashed.hexdigest()))
                    key, first, count, hashed = own, least, 0, hashlib.sha256()
                hashed.update(("," if count else "").encode() + ids.encode())
                count += n
            yield told(done)
        if key is not None:
            yield told([(first, count, hashed.hexdigest())])

    def told(done: list[tuple]) -> pa.RecordBatch:
        kinds = {"conv_id": pa.int64(), "n": pa.int64(), "ends_sha256": pa.string()}
        return pa.record_batch({name: pa.array([row[k] for row in done], kind) for k, (name, kind) in enumerate(kinds.items())})

    return ranges.repartition("key").sortWithinPartitions("key", "range").select("key", "ids", "first", "n").mapInArrow(
        run, "conv_id long, n long, ends_sha256 string")


def _blocks(paths: DataFrame) -> DataFrame:
    """Sorted paths packed into rows, one for each batch of them, with the paths before and after."""
    columns = ["path", "chars", "conv_id", "n", "ends_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ends = pa.array([0, batch.num_rows], pa.int32())
                yield pa.record_batch({"first": batch.column("path")[:1], "last": batch.column("path")[-1:], **{
                    name: pa.ListArray.from_arrays(ends, batch.column(name)) for name in columns}})

    packed = paths.select(*columns).repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        run, "first binary, last binary, path array<binary>, chars array<array<int>>, conv_id array<long>, n array<long>, "
             "ends_sha256 array<string>")
    blocks = materialized(packed.withColumn("block", F.monotonically_increasing_id()), "sorted_conversations")
    order = Window.orderBy("first")
    beside = blocks.select("block", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    return blocks.drop("first", "last").join(beside, "block")


def _common_depths(paths: list[bytes]) -> np.ndarray:
    """How many first turns each path shares with the one before it (from the second path on)."""
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    lengths = np.array([len(path) // _DIGEST for path in paths])
    starts = np.cumsum(lengths) - lengths
    shorter = np.minimum(lengths[1:], lengths[:-1])
    firsts = np.cumsum(shorter + 1) - shorter - 1
    place = np.arange((shorter + 1).sum()) - np.repeat(firsts, shorter + 1)
    past_end = place == np.repeat(shorter, shorter + 1)
    left, right = (np.where(past_end, 0, np.repeat(side, shorter + 1) + place) for side in (starts[:-1], starts[1:]))
    same = ~past_end
    same[same] = (turns[left[same]] == turns[right[same]]).all(axis=1)
    return np.minimum.reduceat(np.where(same, np.iinfo(np.int64).max, place), firsts) if len(firsts) else firsts


def _forest(lengths: np.ndarray, shared: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
    """Whole sequences and branching nodes over sorted distinct ones.

    ``shared[k]`` is the common depth of sequences k - 1 and k. A node covers the sequences
    ``first`` to ``end - 1``; ``joined`` counts the merges at its own depth; the top has parent -1.
    """
    count = len(lengths)
    depth, least = lengths.tolist(), ids.tolist()
    first, end = list(range(count)), list(range(1, count + 1))
    parent, joined = [-1] * count, [0] * count
    component, top = list(range(count)), list(range(count))

    def find(k: int) -> int:
        while component[k] != k:
            component[k] = component[component[k]]
            k = component[k]
        return k

    for k in (np.argsort(-shared[1:count], kind="stable") + 1).tolist():
        left, right, at = find(k - 1), find(k), int(shared[k])
        node, other = top[left], top[right]
        if depth[node] > at:
            parent[node] = len(depth)
            for column, value in ((depth, at), (least, least[node]), (first, first[node]), (end, end[node]), (parent, -1), (joined, 0)):
                column.append(value)
            node = top[left] = len(depth) - 1
        parent[other] = node
        end[node], least[node] = end[other], min(least[node], least[other])
        joined[node] += 1
        component[right] = left
    names = ("depth", "least", "first", "end", "parent", "joined")
    return {name: np.array(column, np.int64) for name, column in zip(names, (depth, least, first, end, parent, joined))}


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key of each prefix of ``path`` from no turn to ``depth`` turns."""
    running = hashlib.blake2b(digest_size=_DIGEST)
    keys = [running.digest()]
    for at in range(0, depth * _DIGEST, _DIGEST):
        running.update(path[at:at + _DIGEST])
        keys.append(running.digest())
    return keys


def _nodes(block: dict) -> pa.RecordBatch:
    """All trie nodes of one block. Those with a ``key`` are open: other blocks hold more of their members."""
    paths, before, after = block["path"], block["before"], block["after"]
    shared = _common_depths([path for path in (before, *paths, after) if path is not None])
    shared = np.concatenate([[-1] * (before is None), shared, [-1] * (after is None)]).astype(np.int64)
    lengths = np.array([len(path) // _DIGEST for path in paths])
    copies, count = np.array(block["n"], np.int64), len(paths)
    forest = _forest(lengths, shared, np.array(block["conv_id"], np.int64))

    starts = np.cumsum(lengths) - lengths
    written = np.append(0, np.cumsum(np.array([size for sizes in block["chars"] for size in sizes], np.int64)))
    chars = lambda k, turns: written[starts[k] + np.maximum(turns, 0)] - written[starts[k]]
    everyone = np.arange(count)
    whole = chars(everyone, lengths)
    up_to = lambda values: np.append(0, np.cumsum(values))
    members, leaves, all_chars = up_to(copies), up_to(shared[1:] < lengths), up_to(copies * whole)
    new_chars = up_to(whole - chars(everyone, shared[:-1]))

    above = np.where(forest["parent"] < 0, -1, forest["depth"][forest["parent"]])
    run = forest["depth"] - above
    node = np.repeat(np.arange(len(run)), run)
    depth = np.repeat(forest["depth"], run) - (np.arange(len(node)) - np.repeat(np.cumsum(run) - run, run))
    first, end = forest["first"][node], forest["end"][node]
    n_convs = members[end] - members[first]
    saved = (all_chars[end] - all_chars[first] - n_convs * chars(first, depth - 1)
             - (new_chars[end] - new_chars[first + 1]) - (whole[first] - chars(first, np.maximum(depth - 1, shared[first]))))
    children = np.where(depth == forest["depth"][node], forest["joined"][node], 0) + ((lengths[first] > depth) & (shared[first] <= depth))

    left_keys, right_keys = _prefix_keys(paths[0], int(shared[0])), _prefix_keys(paths[-1], int(shared[-1]))

    def open_keys(nodes: np.ndarray, depths: np.ndarray) -> list[bytes | None]:
        left = (forest["first"][nodes] == 0) & (depths <= shared[0])
        right = (forest["end"][nodes] == count) & (depths <= shared[-1])
        keys: list[bytes | None] = [None] * len(nodes)
        for k in np.flatnonzero((left | right) & (depths >= 0)).tolist():
            keys[k] = (left_keys if left[k] else right_keys)[depths[k]]
        return keys

    parent = np.where(depth > above[node] + 1, node, forest["parent"][node])
    parent_keys = open_keys(parent, depth - 1)
    no_parent = np.array([key is not None for key in parent_keys], bool) | (depth == 0)
    ends = np.where(lengths[first] == depth, first, -1).tolist()
    longs = {"depth": depth, "conv_id": forest["least"][node], "n_convs": n_convs, "n_children": children,
             "n_leaves": leaves[end] - leaves[first], "saved_tokens": saved}
    return pa.record_batch({
        "block": pa.array(np.full(len(node), block["block"], np.int64)), "key": pa.array(open_keys(node, depth), pa.binary()),
        "parent_key": pa.array(parent_keys, pa.binary()), "parent_conv_id": pa.array(forest["least"][parent], mask=no_parent),
        "ends_sha256": pa.array([None if k < 0 else block["ends_sha256"][k] for k in ends], pa.string()),
        **{name: pa.array(values.astype(np.int64)) for name, values in longs.items()}})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further ``conv_id``, which count even if they have no turn.

    Columns: conv_id, the smallest member; depth; parent_conv_id; n_convs, the members;
    n_children; n_leaves, the childless nodes at or below it; saved_tokens, the code points that
    storing each node at or below it once saves; ends_sha256, of the comma-joined ids of the
    members that end there.
    """
    paths = materialized(_paths(turns, conversations), "conversation_paths")
    blocks = _blocks(paths.join(_groups(paths), "conv_id"))
    names = [field.split()[0] for field in _NODE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield _nodes({name: batch.column(name)[at].as_py() for name in batch.schema.names}).select(names)

    nodes = materialized(blocks.mapInArrow(run, _NODE), "trie_nodes")
    crossing = nodes.where("key is not null")
    merged = materialized(crossing.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), *[F.max(name).alias(name) for name in ("depth", "parent_key", "ends_sha256")],
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "merged_nodes")
    smallest = merged.select("key", F.col("conv_id").alias("merged_conv_id"))
    in_block = crossing.select("block", "key").join(smallest, "key").withColumnRenamed("key", "parent_key")
    inner = nodes.where("key is null").join(in_block, ["block", "parent_key"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "merged_conv_id"))
    outer = merged.join(smallest.withColumnRenamed("key", "parent_key"), "parent_key", "left").withColumnRenamed("merged_conv_id", "parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256")]
    return inner.select(*columns).union(outer.select(*columns))
