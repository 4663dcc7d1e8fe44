"""Mixing sources to target weights, by systematic sampling.

Each source gets a target number of words. A document's expected copies are
its source's target over the source's size. Along each source these are
summed up, one random offset is added, and a document is emitted once for each
whole number that its part of the sum crosses. Documents are summed in the
order of their sizes, so the words taken miss the target by little more than
one large document.

A source may hold any share of all rows: its documents are dealt into cells of
similar size, small enough for one task, and only the cells' counts are summed
along the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplystar.llm.scratch import Scratch
from supplystar.llm.words import row_key

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source that are put in order by one task, on average.
CELL_ROWS = 2000


def word_count(text: str | Column) -> Column:
    """The number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Sources in the order of their keys take the weights in turn
    and divide ``share`` times the total size by them. No target exceeds
    ``most`` times its source's size; what is cut off is divided among the
    others in the same way. With the sources in the order of their limit for
    each unit of weight, the common level is the highest that any of them
    would set when all before it are full.
    """
    # one row per source: small enough to be numbered and summed in one place
    by_name = Window.orderBy("source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    weighted = sizes.select("source", "source_size", weight.alias("w"), (F.col("source_size") * F.lit(most)).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("w"), "source")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(share)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(after)
    levels = weighted.withColumn("level", level)
    target = F.least(F.col("cap"), F.max("level").over(everything) * F.col("w"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def sampled_copies(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per document: (k1, k2, id, size, source_size, target, copies, taken).

    ``taken`` is copies times size; ``k1`` and ``k2`` are
    :func:`~supplystar.llm.words.row_key` of id, text and source. Runs on the
    same rows agree, however the rows are partitioned. Null texts have size 0;
    rows without a source form a source of their own. A source without words
    has target 0 and no copies. Other columns are ignored.
    """
    # Keys sort as the names do, null last, and are never null.
    name = F.coalesce(F.concat(F.lit("a"), F.col(source_col).cast("string")), F.lit("b"))
    # The texts are read once; all that follows works on a few numbers per document.
    rows = Scratch(docs.sparkSession, "mixing").keep(
        docs.select(
            *row_key(id_col, text_col, source_col, names=("k1", "k2")), F.col(id_col).alias("id"),
            name.alias("source"), word_count(text_col).alias("size"),
        ),
        "sizes",
    )
    # sizes about a tenth apart share a class
    rows = rows.withColumn("kind", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8).cast("int"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "k1"))

    classes = rows.groupBy("source", "kind").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)

    # Cells: parts of a class, by the rows' hash. A cell is named by one column: partitioned by
    # several, its rows would stay where the join by source and kind left them, a whole class in one task.
    cells = classes.select("source", "kind", F.ceil(F.col("n") / CELL_ROWS).alias("cells"))
    dealt = rows.join(cells, ["source", "kind"]).withColumn("cell", F.pmod("order", "cells").cast("int"))
    dealt = dealt.select("k1", "k2", "id", "size", "order", F.struct("source", "kind", "cell").alias("cell"))
    earlier = Window.partitionBy("cell.source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("cell").agg(F.count("*").alias("n"))
    starts = counts.select("cell", "cell.source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).join(targets, "source")

    place = F.row_number().over(Window.partitionBy("cell").orderBy("size", "order", "k2"))
    placed = dealt.withColumn("place", place).join(starts, "cell")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    upto = F.col("start") + F.col("place")
    copies = F.floor(upto * rate + offset) - F.floor((upto - 1) * rate + offset)
    return placed.select(
        "k1", "k2", "id", "size", "source_size", "target", copies.cast("int").alias("copies"),
        (copies * F.col("size")).cast("bigint").alias("taken"),
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The documents as the mix takes them: each as often as :func:`sampled_copies` says.

    Rows that are equal in id, text and source share their copies evenly.
    """
    sampled = sampled_copies(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    # equal rows meet in one group here, so that each document below finds one row
    drawn = sampled.groupBy(F.col("k1").alias("__k1"), F.col("k2").alias("__k2")).agg(
        F.sum("copies").alias("__copies"), F.count("*").alias("__rows")
    )
    keyed = docs.select("*", *row_key(id_col, text_col, source_col)).join(drawn, ["__k1", "__k2"])
    turn = F.row_number().over(Window.partitionBy("__k1", "__k2").orderBy("__k1"))
    upto = F.floor(turn * F.col("__copies") / F.col("__rows"))
    copies = upto - F.floor((turn - 1) * F.col("__copies") / F.col("__rows"))
    repeated = keyed.withColumn("__times", copies.cast("int")).where("__times > 0")
    return repeated.withColumn("__time", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)
