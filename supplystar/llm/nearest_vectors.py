"""Nearest neighbours by cosine, with a vantage-point tree for each shard.

Vectors are dealt into shards of bounded size. A shard's tree splits its
vectors again and again by their distance to a vantage point: the nearer half
inside, the other outside. A query first descends to its own side; by the
triangle inequality the other side can hold something nearer only if the query
is closer to the dividing shell than to its worst neighbour so far. Dividing
that distance by a factor above one skips more and finds a little less; factor
one restores the exact search. Queries descend in blocks, so that the work at
each node is one matrix product.

Each shard goes to one task, which builds the tree once and then lets the
queries pass through it, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplystar.llm.scratch import Scratch

SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
LEAF = 256
# Cosines of unit vectors are exact to about this much, distances to a vantage point to its root.
ROUNDING, NEAR_SHELL = 1e-13, 1e-6


class VantageTree:
    """Vectors, split by the distances of their directions to vantage points."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors, self.lengths = vectors, np.sqrt((vectors * vectors).sum(axis=1))
        self.units, self._random = vectors / self.lengths[:, None], np.random.default_rng(seed)
        self.root = self._split(np.arange(len(vectors)))

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Cosines of single rows to a query, as the results state them."""
        return (self.vectors[rows] * query).sum(axis=1) / (self.lengths[rows] * np.sqrt((query * query).sum()))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = self.units[self._random.choice(rows)]
        distance = chord(self.units[rows] @ point)
        shell = float(np.median(distance))
        inside = distance < shell
        if not inside.any():  # more than half lie at one distance: cut anywhere
            inside[: len(rows) // 2] = True
            shell = float(distance[inside].max())
        return point, shell, self._split(rows[inside]), self._split(rows[~inside])

    def search(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """The k nearest rows found for each query, of equally near ones the first; -1 where there are fewer."""
        self._queries, self._asked = queries, queries / np.sqrt((queries * queries).sum(axis=1))[:, None]
        self._rows = np.full((len(queries), k), -1)
        self._cosines = np.full((len(queries), k), -np.inf)
        self._visit(self.root, np.arange(len(queries)), k, factor)
        return self._rows

    def _visit(self, node, who: np.ndarray, k: int, factor: float) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            cosines = np.hstack([self._cosines[who], self._asked[who] @ self.units[node].T])
            rows = np.hstack([self._rows[who], np.broadcast_to(node, (len(who), len(node)))])
            best = np.argsort(-cosines, axis=1, kind="stable")
            last = np.take_along_axis(cosines, best[:, k - 1 : k], axis=1)
            # Where more than k are as near as the last one but for rounding, exact scores and places decide.
            for i in np.flatnonzero(((cosines >= last - ROUNDING) & (rows >= 0)).sum(axis=1) > k):
                close = np.flatnonzero((cosines[i] >= last[i] - ROUNDING) & (rows[i] >= 0))
                order = np.lexsort((rows[i, close], -self.scores(rows[i, close], self._queries[who[i]])))
                best[i, :k] = close[order[:k]]
            self._cosines[who] = np.take_along_axis(cosines, best[:, :k], axis=1)
            self._rows[who] = np.take_along_axis(rows, best[:, :k], axis=1)
            return
        point, shell, inner, outer = node
        gap = chord(self._asked[who] @ point) - shell
        for side, first, second in ((gap < 0, inner, outer), (gap >= 0, outer, inner)):
            own, own_gap = who[side], np.abs(gap[side])
            self._visit(first, own, k, factor)
            reach = chord(self._cosines[own].min(axis=1) - ROUNDING)
            self._visit(second, own[own_gap <= reach / factor + NEAR_SHELL], k, factor)


def chord(cosine: np.ndarray) -> np.ndarray:
    """The distance of unit vectors with this cosine."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles, without those that have no direction."""
    for batch in batches:
        packed = []
        for vector in batch["vector"].to_pylist():
            values = None if vector is None or None in vector else np.array(vector, np.float64)
            fine = values is not None and np.isfinite(values).all() and values.any()
            packed.append(values.tobytes() if fine else None)
        column = pa.array(packed, pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["asks"], column], ["id", "asks", "vector"]).filter(
            column.is_valid()
        )


def _search_shards(k: int, factor: float):
    """The nearest vectors of each shard for each query; a shard's vectors come before its queries."""

    def unpack(parts: list[pa.RecordBatch]) -> np.ndarray:
        packed = [v for part in parts for v in part["vector"].to_pylist()]
        return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree, ids = None, [], None, []
        for batch in batches:
            kind = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "size", "asked")], axis=1)
            cuts = np.flatnonzero((kind[1:] != kind[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(kind)], strict=True):
                if start == end:
                    continue
                *name, asked = kind[start].tolist()
                part = batch.slice(start, end - start)
                if name != shard:
                    shard, held, tree = name, [], None
                if not asked:
                    held.append(part)
                    continue
                if tree is None and held:
                    tree, ids, held = VantageTree(unpack(held)), [i for p in held for i in p["ids"].to_pylist()], []
                for at in range(0, len(part) if tree else 0, BLOCK_QUERIES):
                    block = part.slice(at, BLOCK_QUERIES)
                    yield answers(tree, ids, block["n"].to_pylist(), unpack([block]))

    def answers(tree: VantageTree, ids: list[list[int]], names: list[int], queries: np.ndarray) -> pa.RecordBatch:
        out = []
        for name, query, rows in zip(names, queries, tree.search(queries, k, factor), strict=True):
            rows = rows[rows >= 0]
            best = sorted((-s, n) for s, r in zip(tree.scores(rows, query).tolist(), rows, strict=True) for n in ids[r])[:k]
            out += [(name, n, -s) for s, n in best]
        query, found, score = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(score)], ["query", "id", "score"])

    return run


def nearest_vectors(
    table: DataFrame, asks: Column, k: int = 5, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the k nearest other rows of each row where ``asks`` holds.

    ``score`` is the cosine of the original vectors in double precision; equal
    scores go to the smaller id. Rows whose id is null, or whose vector is
    null, zero or has null or non-finite components, take no part; vectors are
    compared with those of the same number of components. Equal vectors are
    searched once, whatever their number. A repeated row is a neighbour of its
    copy. A ``factor`` above one searches less and may miss some neighbours.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "nearest-vectors")
    rows = table.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), F.col(vector_col).alias("vector")
    )
    rows = scratch.keep(rows.mapInArrow(_usable, "id bigint, asks boolean, vector binary"), "rows")

    # One entry for each distinct vector. A query needs k other rows, so k + 1 ids are enough.
    first = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("turn", F.row_number().over(first)).where(F.col("turn") <= k + 1)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = scratch.keep(distinct.select(F.monotonically_increasing_id().alias("n"), "*"), "distinct")
    queries = rows.where("asks").select(F.monotonically_increasing_id().alias("row"), F.col("id").alias("query_id"), "vector")
    queries = scratch.keep(queries.join(distinct.select("n", "vector"), "vector"), "queries")
    asked = queries.groupBy("n").agg(F.first("vector").alias("vector"))

    shards = max(1, ceil(distinct.count() / SHARD_VECTORS))
    size = F.length("vector").alias("size")
    vectors = distinct.select(
        F.pmod(F.xxhash64("n"), F.lit(shards)).alias("shard"), size, F.lit(False).alias("asked"), "n", "ids", "vector"
    )
    every_shard = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard")
    sent = asked.select(every_shard, size, F.lit(True).alias("asked"), "n", F.lit(None).cast("array<bigint>").alias("ids"), "vector")
    # In the order of their ids, so that the first of equally near vectors has the smallest.
    dealt = vectors.unionByName(sent).repartition("shard").sortWithinPartitions("shard", "size", "asked", F.col("ids")[0])
    found = dealt.mapInArrow(_search_shards(k + 1, factor), "query bigint, id bigint, score double")
    order = [F.col("score").desc(), F.col("id")]
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    best = best.where(F.col("place") <= k + 1)
    # the query's own row is the first of its id
    best = best.withColumn("turn", F.row_number().over(Window.partitionBy("query", "id").orderBy("place")))
    others = queries.join(best, F.col("n") == F.col("query")).where("id != query_id or turn > 1")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy("place")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
