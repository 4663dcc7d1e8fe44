"""The prefix tree of conversations: which first turns are shared, and by how many.

Conversations are sorted by their turns. Two neighbours then share their
longest common prefix (LCP), and every prefix belongs to one run of
neighbours: the run around a place in which no LCP falls below the prefix's
depth. A sparse table holds the smallest LCP of every stretch whose length is
a power of two, so each prefix finds the left and right end of its run by
binary search, independently of all others.

The sorted conversations are cut into blocks of bounded size, however many of
them are equal. Each block finds its own runs; runs that go on in the next
block are added up afterwards, which concerns the turns of one conversation a
block at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplystar.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16
# Turns that a block holds on average.
BLOCK_TURNS = 200_000
BLOCK_NODES = 1 << 40

PARTS = (
    "node bigint, parent bigint, parent_conv_id bigint, run binary, depth bigint, conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, shared_words bigint, words_before bigint, ends array<bigint>"
)


DIGESTS = pa.schema([("node", pa.int64()), ("ends_sha256", pa.string())])


@dataclass
class ConversationTree:
    """``nodes``: one row per prefix; ``ends``: the ids of the conversations that a prefix is all of,
    ascending within and across the parts of a node."""

    nodes: DataFrame
    ends: DataFrame


class LeastOf:
    """A sparse table: the smallest of ``values[start:end]`` for any stretch, in constant time."""

    def __init__(self, values: np.ndarray):
        self.levels, half = [values], 1
        while 2 * half <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))
            half *= 2

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest value from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << int(k)) + 1])
        return out

    def right_end(self, places: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far right of each place the values stay at ``least`` or above."""
        ends = places.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            inside = ends + 1 < len(level)
            ends += np.where(inside & (level[np.where(inside, ends + 1, 0)] >= least), 1 << k, 0)
        return ends

    def left_end(self, places: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The leftmost place from which the values up to each place, itself left out, stay at ``least`` or above."""
        ends = places.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            start = ends - (1 << k) + 1
            inside = start >= 1
            ends -= np.where(inside & (level[np.where(inside, start, 0)] >= least), 1 << k, 0)
        return ends


def common_lengths(paths: list[bytes]) -> np.ndarray:
    """The number of digests that each path shares with its predecessor; -1 for the first."""
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    sizes = np.array([len(p) // DIGEST for p in paths])
    starts = np.cumsum(sizes) - sizes
    shared = np.minimum(sizes[1:], sizes[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    offset = np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = (turns[starts[:-1][pair] + offset] != turns[starts[1:][pair] + offset]).any(axis=1)
    np.minimum.at(shared, pair[differ], offset[differ])
    return np.concatenate([[-1], shared])


def _run_names(path: bytes, depth: int) -> list[bytes]:
    """A digest of each prefix of a path, from no turn to ``depth`` turns."""
    state = blake2b(digest_size=DIGEST)
    names = [state.digest()]
    for i in range(depth):
        state.update(path[DIGEST * i : DIGEST * (i + 1)])
        names.append(state.digest())
    return names


def block_nodes(table: pa.Table) -> pa.Table:
    """The prefixes of one block of sorted conversations, with what the block knows of each.

    ``side`` is 0 for the block's conversations, -1 and 1 for the last one
    before and the first one after it.
    """
    table = table.sort_by([("side", "ascending"), ("path", "ascending"), ("conv_id", "ascending")])
    side = table["side"].to_numpy()
    before, after = int((side < 0).sum()), int((side > 0).sum())
    shared = common_lengths(table["path"].to_pylist())
    own = table.slice(before, len(table) - before - after)
    lcp = shared[before : len(table) - after]
    following = int(shared[-1]) if after else -1
    paths, ids = own["path"].to_pylist(), own["conv_id"].to_numpy()
    n, size = len(paths), np.array([len(p) // DIGEST for p in paths])
    words = own["words"].combine_chunks()
    total = np.concatenate([[0], np.cumsum(words.values.to_numpy(zero_copy_only=False))]).astype(np.int64)
    start = words.offsets.to_numpy()[:-1].astype(np.int64)

    # The prefixes that start at each place: those not shared with the place before it in this block.
    opened = np.append(0, lcp[1:] + 1)
    count = size - opened + 1
    first_node = np.cumsum(count) - count
    place = np.repeat(np.arange(n), count)
    depth = np.arange(len(place)) - first_node[place] + opened[place]

    least_lcp, least_id = LeastOf(lcp), LeastOf(ids)
    right = least_lcp.right_end(place, depth)
    above = least_lcp.left_end(place, depth - 1)
    parent = first_node[above] + depth - 1 - opened[above]
    has_parent = depth > 0
    continued = (place == 0) & (depth <= lcp[0])
    unfinished = continued | ((right == n - 1) & (depth <= following))

    children = np.bincount(parent[has_parent & ~continued], minlength=len(place))
    leaves = np.append(0, np.cumsum(np.append(lcp[1:], following) < size))
    shared_words = np.append(0, np.cumsum(total[start + np.maximum(lcp, 0)] - total[start]))
    copy = np.append(False, (size[1:] == lcp[1:]) & (size[1:] == size[:-1]))
    text = np.cumsum(~copy)
    last_copy = np.searchsorted(text, text, "right") - 1

    head, tail = _run_names(paths[0], max(int(lcp[0]), 0)), _run_names(paths[-1], max(following, 0))
    names = [None] * len(place)
    for i in np.flatnonzero(unfinished):
        names[i] = (head if continued[i] else tail)[depth[i]]
    conv_id = least_id.between(place, right)
    first = int(own["block"][0].as_py()) * BLOCK_NODES
    ends = [ids[p : last_copy[p] + 1] if d == size[p] else [] for p, d in zip(place, depth, strict=True)]
    return pa.table(
        {
            "node": first + np.arange(len(place)),
            "parent": pa.array(first + parent, mask=~has_parent),
            "parent_conv_id": pa.array(conv_id[parent], mask=~has_parent | unfinished[parent]),
            "run": pa.array(names, pa.binary()),
            "depth": depth,
            "conv_id": conv_id,
            "n_convs": right - place + 1,
            "n_children": children,
            "n_leaves": leaves[right + 1] - leaves[place],
            "shared_words": shared_words[right + 1] - shared_words[place + ~continued],
            "words_before": total[start[place] + np.maximum(depth - 1, 0)] - total[start[place]],
            "ends": pa.array(ends, pa.list_(pa.int64())),
        }
    )


def _paths(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """(conv_id, path, words): the digests of a conversation's turns in one string, and their words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(WORD)).cast("bigint")
    one = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"), words.alias("words"))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("turns"))
    joined = everyone.where("conv_id is not null").select("conv_id").distinct().join(listed, "conv_id", "left")
    return joined.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join("turns.digest", "")), F.lit(b"")).alias("path"),
        F.coalesce("turns.words", F.array().cast("array<bigint>")).alias("words"),
    )


def _with_neighbours(blocks: DataFrame) -> DataFrame:
    """The blocks' rows, and for each block the last row before and the first row after it."""
    row = F.struct("path", "conv_id", "words")
    edges = blocks.groupBy("block").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    order = Window.orderBy("block")  # one row a block
    beside = edges.select("block", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    sides = [
        beside.where(F.col(name).isNotNull()).select("block", F.lit(side).alias("side"), f"{name}.*")
        for name, side in (("before", -1), ("after", 1))
    ]
    return blocks.select("block", F.lit(0).alias("side"), "path", "conv_id", "words").unionByName(sides[0]).unionByName(sides[1])


def conversation_tree(turns: DataFrame, everyone: DataFrame | None = None) -> ConversationTree:
    """The prefixes of all conversations in ``turns(conv_id, turn, role, text)``.

    A conversation's turns follow each other by ``turn``, null first; turns
    with the same number by a digest of their content. Null roles and texts
    are empty ones; rows without ``conv_id`` are left out and repeated rows
    are turns of their own. ``everyone`` names all conversations by
    ``conv_id``, where some have no turns.

    Each distinct sequence of a conversation's first turns is a node, down
    from the root without turns: (node, depth, conv_id, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens). ``conv_id`` is the smallest
    of the ``n_convs`` conversations that start with it. ``saved_tokens``
    counts the words that need not be read again if all conversations below
    the node are read along the tree. No conversations give no rows.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    paths = scratch.keep(_paths(turns, turns if everyone is None else everyone), "paths")
    blocks = 1 + (paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // BLOCK_TURNS
    ranged = paths.repartitionByRange(blocks, "path", "conv_id").withColumn("block", F.spark_partition_id())
    ranged = scratch.keep(ranged, "blocks")
    parts = scratch.keep(_with_neighbours(ranged).groupBy("block").applyInArrow(block_nodes, PARTS), "parts")

    unfinished = parts.where("run is not null")
    joined = unfinished.groupBy("run").agg(
        F.min("node").alias("node"), F.min_by("parent", "node").alias("parent"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared_words")],
        *[F.first(c).alias(c) for c in ("depth", "words_before")], F.lit(None).cast("bigint").alias("parent_conv_id"),
    )
    joined = scratch.keep(joined, "joined")
    # A part's number leads to the whole node, so the children of a very common prefix stay apart by block.
    whole = unfinished.select("run", F.col("node").alias("part")).join(joined.select("run", "node", "conv_id"), "run")
    above = whole.select(F.col("part").alias("parent"), F.col("conv_id").alias("above"))
    nodes = parts.where("run is null").drop("run", "ends").unionByName(joined.drop("run")).join(above, "parent", "left")
    saved = F.col("shared_words") - (F.col("n_convs") - 1) * F.col("words_before")
    ended = parts.where(F.size("ends") > 0).withColumnRenamed("node", "part")
    return ConversationTree(
        nodes.select(
            "node", "depth", "conv_id", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs",
            "n_children", "n_leaves", saved.alias("saved_tokens"),
        ),
        ended.join(whole.select("part", "node"), "part", "left").select(
            F.coalesce("node", "part").alias("node"), "part", F.col("ends").alias("conv_ids")
        ),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; its parts come one after another."""
    node, state = None, None
    for batch in batches:
        done = []
        for row_node, ids in zip(batch["node"].to_pylist(), batch["conv_ids"], strict=True):
            text = ",".join(map(str, ids.as_py())).encode()
            if row_node == node:
                state.update(b"," + text)
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = row_node, sha256(text)
        yield pa.RecordBatch.from_pydict({"node": [n for n, _ in done], "ends_sha256": [d for _, d in done]}, DIGESTS)
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]}, DIGESTS)


def with_end_digests(tree: ConversationTree) -> DataFrame:
    """The nodes with ``ends_sha256``: SHA-256 of the comma-joined ids of the conversations that end there.

    A digest takes its input in order, so the parts of one node pass one task,
    a part at a time.
    """
    ordered = tree.ends.repartition("node").sortWithinPartitions("node", "part").select("node", "conv_ids")
    digests = ordered.mapInArrow(_digests, "node bigint, ends_sha256 string")
    nothing = F.lit(sha256(b"").hexdigest())
    return tree.nodes.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
