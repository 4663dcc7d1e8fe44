"""Removal of passages that occur more than once in a corpus.

A window is a run of consecutive words of one document. Windows are counted
by super-k-mers: every window has a minimiser, the smallest hash among its
short word runs (seeds), and consecutive windows with the same minimiser form
one run. Equal windows have equal minimisers, so

1. each document gives the minimisers of its runs, and only minimisers that
   occur again can belong to a repeated window;
2. those runs travel as packed strings of words to the minimiser's bucket;
3. each bucket sorts its windows and counts them exactly, word by word;
4. the repeated windows return to their documents, where the words that they
   cover are dropped.

A minimiser that occurs at very many places has no bucket of its own: its runs
travel as the 128-bit digests of their windows. Equal runs merge before the
shuffle, and only the windows of different runs are counted, spread over all
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from supplystar.llm.scratch import Scratch
from supplystar.llm.words import row_key, sliding_hashes, small_batches, text_bytes, word_hashes

SEED_WORDS = 8
# Occurrences from which a minimiser's runs travel as digests.
COMMON = 1000
DIGEST_BYTES = 16
# Longer runs (the same words over and over) travel in pieces of so many windows.
PIECE_WINDOWS = 64
RESULTS = ("n_words", "n_removed", "kept_text")
RESULT_TYPES = (LongType(), LongType(), StringType())


def runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, minimiser) of each run of a document."""
    seed = min(SEED_WORDS, window)
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    smallest = _sliding_minima(sliding_hashes(hashes, seed), window - seed + 1)
    starts = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    return starts, np.diff(np.append(starts, len(smallest))), smallest[starts]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by doubling the width covered."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - width + covered], values[width - covered :]) if covered < width else values


def _minimisers(window: int):
    """Each document's minimisers, with the number of places of that seed in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, places = [], []
            for text in batch["text"]:
                hashes = word_hashes(text.as_py())
                found = np.unique(runs(hashes, window)[2])
                seeds = np.sort(sliding_hashes(hashes, min(SEED_WORDS, window)))
                places.append(np.searchsorted(seeds, found, "right") - np.searchsorted(seeds, found))
                values.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["k1"], pa.array(values, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                ["k1", "minimisers", "places"],
            )

    return run


def _packed(window: int):
    """Packed strings of the runs whose minimiser occurs again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k1, k2, text, again, common in zip(*(batch[c] for c in ("k1", "k2", "text", "again", "common")), strict=True):
                words, hashes = text.as_py().split(), word_hashes(text.as_py())
                starts, sizes, minimisers = runs(hashes, window)
                again = np.array(again.as_py(), np.int64)
                chosen = np.isin(minimisers.view(np.int64), again)
                single = np.isin(minimisers.view(np.int64), again[np.array(common.as_py(), bool)])[chosen]
                bucket, at, size = minimisers[chosen], starts[chosen], sizes[chosen]
                pieces = [
                    range(i, min(i + PIECE_WINDOWS, a + n))
                    for a, n in zip(at[single].tolist(), size[single].tolist(), strict=True)
                    for i in range(a, a + n, PIECE_WINDOWS)
                ]
                bucket, at, size = bucket[~single].view(np.int64), at[~single].tolist(), size[~single].tolist()
                strings = [b" ".join(words[a : a + n + window - 1]) for a, n in zip(at, size, strict=True)]
                digests = [
                    b"".join(blake2b(b" ".join(words[i : i + window]), digest_size=DIGEST_BYTES).digest() for i in piece)
                    for piece in pieces
                ]
                n = len(at) + len(pieces)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([k1.as_py()] * n, pa.int64()), pa.array([k2.as_py()] * n, pa.int64()),
                        pa.array([*bucket.tolist(), *[None] * len(pieces)], pa.int64()), pa.array([*at, *(p[0] for p in pieces)], pa.int32()),
                        pa.array(strings + digests, pa.binary()),
                    ],
                    ["k1", "k2", "bucket", "at", "packed"],
                )

    return run


def _repeated(window: int):
    """The repeated windows of each run, as places in its document.

    Rows arrive sorted by bucket; one bucket is in memory at a time.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("bucket", "k1", "k2", "at", "packed")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for _, members in groupby(rows(batches), key=lambda r: r[0]):
            windows = []
            for _, k1, k2, at, packed in members:
                words = packed.split()
                windows += [(words[i : i + window], k1, k2, at + i) for i in range(len(words) - window + 1)]
            windows.sort(key=lambda w: w[0])
            hits: dict[tuple[int, int], list[int]] = {}
            for _, same in groupby(windows, key=lambda w: w[0]):
                same = list(same)
                if len(same) > 1:
                    for _, k1, k2, at in same:
                        hits.setdefault((k1, k2), []).append(at)
            out += [(*key, places) for key, places in hits.items()]
            if len(out) >= 10_000:
                yield _places(out)
                out = []
        yield _places(out)

    return run


def _places(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    types = (pa.int64(), pa.int64(), pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["k1", "k2", "places"])


def _cleaned(window: int, text_col: str):
    """Texts without the words that repeated windows cover."""

    def clean(text: str | None, hits: list[int] | None) -> tuple[int, int, str]:
        words = (text or "").encode().split()
        kept = words
        if hits:
            edges, at = np.zeros(len(words) + 1, np.int64), np.array(hits)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + window, -1)
            kept = [w for w, covered in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not covered]
        return len(words), len(words) - len(kept), b" ".join(kept).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [clean(*r) for r in zip(batch[text_col].to_pylist(), batch["__hits"].to_pylist(), strict=True)]
            n_words, n_removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            names = [n for n in batch.schema.names if n not in (*RESULTS, "__hits")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                [*names, *RESULTS],
            )

    return run


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(k1, k2, hits): the first words of each document's repeated windows, for documents that have any."""
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    rows = docs.select(*row_key(id_col, text_col, names=("k1", "k2")), text_bytes(text_col).alias("text"))
    seeds = scratch.keep(
        rows.select("k1", "text").mapInArrow(_minimisers(window), "k1 bigint, minimisers array<bigint>, places array<bigint>"),
        "minimisers",
    ).select("k1", F.explode(F.arrays_zip("minimisers", "places")).alias("seed"))
    seeds = seeds.select("k1", "seed.minimisers", "seed.places")
    again = seeds.groupBy("minimisers").agg(F.sum("places").alias("total")).where("total > 1")
    # A clash of k1 only adds minimisers that the other document doesn't have.
    wanted = seeds.join(again, "minimisers").groupBy("k1").agg(
        F.collect_set(F.struct("minimisers", (F.col("total") >= COMMON).alias("common"))).alias("seeds")
    )
    wanted = wanted.select("k1", F.col("seeds.minimisers").alias("again"), F.col("seeds.common").alias("common"))
    packed = scratch.keep(
        rows.join(wanted, "k1").mapInArrow(
            _packed(window), "k1 bigint, k2 bigint, bucket bigint, at int, packed binary"
        ),
        "packed",
    )
    inside = (
        packed.where("bucket is not null")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_repeated(window), "k1 bigint, k2 bigint, places array<int>")
    )
    common = packed.where("bucket is null").select("k1", "k2", "at", "packed")
    last = (F.length("packed") / DIGEST_BYTES).cast("int") - 1
    windows = common.groupBy("packed").agg(F.count("*").alias("n")).select("packed", "n", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    windows = windows.withColumn("digest", F.substr("packed", F.col("i") * DIGEST_BYTES + 1, F.lit(DIGEST_BYTES)))
    # Written first, so that the joins shuffle both sides and a hot key can be split.
    often = scratch.keep(windows.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1").select("digest"), "often")
    inner = scratch.keep(windows.join(often, "digest").groupBy("packed").agg(F.collect_set("i").alias("inner")), "inner")
    apart = common.join(inner, "packed").select("k1", "k2", F.transform("inner", lambda i: F.col("at") + i).alias("places"))
    found = inside.unionByName(apart).groupBy("k1", "k2").agg(F.collect_set("places").alias("places"))
    return found.select("k1", "k2", F.flatten("places").alias("hits"))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """The documents with n_words, n_removed and kept_text.

    Every word covered by a window whose words also occur at another place,
    in the same document or another, is removed, at all places. Words are runs
    of anything but ASCII white space and are compared unchanged.
    ``kept_text`` joins the remaining words with single spaces. Null, empty and
    short texts have no windows and lose nothing. Copies of a row count as
    places of their own. Columns of ``docs`` with the names of the results are
    replaced; all others are passed on.
    """
    hits = repeated_windows(docs, id_col, text_col, window)
    named = docs.select("*", *row_key(id_col, text_col))
    joined = named.join(
        hits.select(F.col("k1").alias("__k1"), F.col("k2").alias("__k2"), F.col("hits").alias("__hits")),
        ["__k1", "__k2"],
        "left",
    ).drop("__k1", "__k2")
    fields = [f for f in docs.schema.fields if f.name not in RESULTS]
    schema = StructType([*fields, *(StructField(n, t) for n, t in zip(RESULTS, RESULT_TYPES, strict=True))])
    return joined.mapInArrow(_cleaned(window, text_col), schema)
