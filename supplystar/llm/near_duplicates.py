"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles. One hash function splits
the hash range into bins and keeps the smallest hash of each bin; a bin
without shingles takes over the value of another, chosen per bin by a fixed
random order (optimal densification). Bins are joined into bands; documents
that agree in a band share a bucket.

Within a bucket the candidate edges form a star around one hub, so their
number grows with the bucket, not with its square. Only edges between
documents not yet connected are tested, on the documents' full shingle sets.
A hub may be unlike a member that another member resembles: many edited copies
of one text resemble that text, but not each other. So buckets whose documents
are still apart are tried again, first around their most central document, the
one that shares its bands with most others, then with new hubs in several sets
of finer buckets (two bands agreeing).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.components import connected_components
from supplystar.llm.scratch import Scratch, checkpointed
from supplystar.llm.words import mix, row_key, shingle_set, text_bytes

BANDS, ROWS = 24, 4
BINS = BANDS * ROWS
_BOUNDS = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)
# For each bin, all bins in a random order: an empty bin copies the first full one.
_ORDER = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_ROW_FACTORS = np.array([3, 5, 7, 11], np.uint64)
# Share of equal bins below which a pair is not tested; at similarity 0.8 the
# share falls below it by chance about once in 100,000 pairs.
LEAST_EQUAL = 0.62
# The sets of buckets tried in each round: band alone, then with its neighbour this far on.
ROUNDS = ((0,), (1, 2, 3, 4), (5, 6, 7, 8))
# Hubs are the smallest node numbers after flipping these bits, so each set has others.
_FLIPS = [0, *(int(x) for x in np.random.default_rng(11).integers(0, 2**62, 64))]


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The densified bin values of a non-empty, sorted shingle set."""
    first = np.searchsorted(shingles, _BOUNDS)
    full = first < np.append(first[1:], len(shingles))
    values = np.zeros(BINS, np.uint64)
    values[full] = shingles[first[full]]
    if not full.all():
        order = _ORDER[~full]
        source = order[np.arange(len(order)), full[order].argmax(axis=1)]
        values[~full] = values[source]
    return values


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands, bits = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                if not len(shingles):
                    sets.append(None), bands.append(None), bits.append(None)
                    continue
                values = bin_minima(shingles)
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(mix((values.reshape(BANDS, ROWS) * _ROW_FACTORS).sum(axis=1)).view(np.int64))
                bits.append(mix(values).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], batch["k1"], batch["k2"],
                    pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary()),
                ],
                ["id", "k1", "k2", "n_shingles", "shingles", "bands", "bits"],
            )

    return run


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree in enough bins."""
    for batch in batches:
        if batch.num_rows:
            one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).mean(axis=1) >= LEAST_EQUAL))


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            keep = []
            for a, x, y in zip(batch["a"].to_pylist(), batch["x"], batch["y"], strict=True):
                if a != hub:
                    hub, hub_set = a, shingle_set(x.as_py(), width)
                other = shingle_set(y.as_py(), width)
                common = len(np.intersect1d(hub_set, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(hub_set) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _members(nodes: DataFrame, turns: Sequence[int], *columns: str) -> DataFrame:
    """(n, turn, bucket, *columns): each node in its buckets of each set."""
    bands = nodes.select("n", *columns, "bands", F.posexplode("bands").alias("i", "band"))
    each = bands.withColumn("turn", F.explode(F.array(*map(F.lit, turns))))
    neighbour = F.col("bands")[(F.col("i") + F.col("turn")) % BANDS]
    return each.select("n", "turn", *columns, F.xxhash64("turn", "i", "band", neighbour).alias("bucket"))


def _still_apart(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """The nodes that share a bucket with another component, with ``others``: how many nodes they meet there."""
    rooted = nodes.join(roots.withColumnRenamed("node", "n"), "n", "left").withColumn("root", F.coalesce("root", "n"))
    members = _members(rooted, (0,), "root")
    mixed = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    met = members.join(mixed.where("low != high"), "bucket").groupBy("n").agg(F.sum("size").alias("others"))
    return checkpointed(nodes.select("n", "bands").join(met, "n"))


def _central_edges(nodes: DataFrame) -> DataFrame:
    """(a, b): each bucket's most central node and its other members, without repeats."""
    members = _members(nodes, (0,), "others")
    hubs = members.groupBy("bucket").agg(F.max(F.struct("others", "n")).alias("hub")).select("bucket", F.col("hub.n").alias("a"))
    return members.join(hubs, "bucket").where("n != a").select("a", F.col("n").alias("b")).distinct()


def _star_edges(nodes: DataFrame, turns: Sequence[int]) -> DataFrame:
    """(a, b): the hub of each bucket of these sets and its other members, without repeats."""
    members = _members(nodes, turns)
    flip = F.array(*map(F.lit, _FLIPS[: max(turns) + 1]))[F.col("turn")]
    hubs = (
        members.groupBy("bucket")
        .agg(F.min(F.col("n").bitwiseXOR(flip)).alias("hub"), F.max("turn").alias("turn"), F.count("*").alias("size"))
        .where("size > 1")
        .select("bucket", F.col("hub").bitwiseXOR(flip).alias("a"))
    )
    return members.join(hubs, "bucket").where("n != a").select("a", F.col("n").alias("b")).distinct()


def _with_both(edges: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Edges with the value of their first node as x and of their second as y."""
    second = edges.join(table.select(F.col("n").alias("b"), F.col(value).alias("y")), "b")
    return second.join(table.select(F.col("n").alias("a"), F.col(value).alias("x")), "a")


def _apart(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Edges whose ends are not yet in one component."""
    one = roots.select(F.col("node").alias("a"), F.col("root").alias("ra"))
    two = roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
    joined = edges.join(one, "a", "left").join(two, "b", "left")
    return joined.where(F.coalesce("ra", "a") != F.coalesce("rb", "b")).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: (k1, k2, id, n_shingles, component_id, kept, chosen).

    Documents are linked when the intersection of their sets of ``words``-word
    shingles (lower-cased A-Z) has at least ``percent`` hundredths of the
    union. ``component_id`` is the smallest id reachable by links, the row's
    own included; ``kept`` marks the rows with that id. ``k1`` and ``k2`` are
    :func:`~supplystar.llm.words.row_key` of id and text; ``chosen`` marks one
    such key of each component, also where ids repeat or are null.

    A text without words has no shingles, links with nothing and is kept. A
    row without an id can be linked but gives its component no id; a component
    without any id has a null ``component_id``, and its rows are kept.
    Repeated rows give repeated result rows. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"), *row_key(id_col, text_col, names=("k1", "k2")),
        text_bytes(text_col).alias("text"),
    )
    sketches = scratch.keep(
        rows.mapInArrow(
            _sketches(words),
            "id bigint, k1 bigint, k2 bigint, n_shingles bigint, shingles binary, bands array<bigint>, bits binary",
        ),
        "sketches",
    )
    # One node per distinct set: copies meet in a pre-aggregated group, not in a bucket.
    nodes = scratch.keep(
        sketches.where("shingles is not null")
        .groupBy("shingles")
        .agg(
            F.min("id").alias("id"), F.min(F.struct("k1", "k2")).alias("key"), F.first("bands").alias("bands"),
            F.first("bits").alias("bits"),
        )
        .select(F.monotonically_increasing_id().alias("n"), "*"),
        "nodes",
    )
    texts = scratch.keep(_texts_of(rows, nodes), "texts")
    roots = None
    for turns in ROUNDS:
        if roots is None:
            edges = _star_edges(nodes, turns)
        else:
            apart = _still_apart(nodes, roots)
            edges = _apart(_central_edges(apart).unionByName(_star_edges(apart, turns)).distinct(), roots)
        alike = checkpointed(_with_both(edges, nodes, "bits").mapInArrow(_alike, "a bigint, b bigint"))
        links = _with_both(alike, texts, "text").mapInArrow(_confirmed(words, percent), "a bigint, b bigint")
        if roots is not None:
            links = links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = connected_components(links)
    scratch.drop("texts")
    return _labelled(sketches, nodes, roots)


def _texts_of(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The text of each node that shares a bucket with another."""
    first = _star_edges(nodes, (0,))
    needed = first.select(F.col("a").alias("n")).union(first.select("b")).distinct()
    keys = nodes.select("n", "key.k1", "key.k2").join(needed, "n")
    found = rows.select("k1", "k2", "text").join(keys, ["k1", "k2"])
    return found.dropDuplicates(["k1", "k2"]).select("n", "text")


def _labelled(sketches: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Each row with its component's smallest id and chosen row key; ids sort before null."""
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    members = nodes.select("n", "shingles", first.alias("first")).join(roots.withColumnRenamed("node", "n"), "n", "left")
    members = members.select("shingles", "first", F.coalesce("root", "n").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first").alias("first"))
    members = members.drop("first").join(smallest, "root")
    rows = sketches.join(members.select("shingles", "first"), "shingles", "left")
    alone = F.col("shingles").isNull()
    component = F.when(alone, F.col("id")).otherwise(F.col("first.id"))
    return rows.select(
        "k1", "k2", "id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
        (alone | (F.struct("k1", "k2") == F.col("first.key"))).alias("chosen"),
    )
