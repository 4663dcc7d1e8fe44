"""Ordered operators that stay distributed: top-k per group, running totals
and trailing-window sums.

None of these puts a whole group or a whole table into one task:

* :func:`top_k_per_group` ranks inside salted sub-groups first and only then
  across the at most ``k * salt`` survivors of each group, so a group holding
  a third of all rows is spread over ``salt`` tasks.
* :func:`running_totals` computes ranks and prefix sums over a global order by
  range-partitioning the rows, summing each range locally and adding the
  totals of the ranges before it (one small row per range).
* :func:`running_by_group` does the same within groups, and finds each row's
  neighbours, also for a group that is spread over many ranges.
* :func:`trailing_sum` replaces a range window by an equi-join: each row is
  copied to the positions it contributes to, then grouped.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary
    folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="supplystar-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for one run's intermediate tables."""
    base = checkpoint_folder(spark)
    stamp = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return base.rstrip("/") + "/" + stamp


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 16,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), ranked 1..k.

    Rows are first ranked within (group, salt) sub-groups, where the salt is a
    hash of ``salt_col`` (or of the whole row); a row outside its
    sub-group's top k cannot be in its group's top k, so only the survivors
    are ranked per group.
    """
    salt_src = F.col(salt_col) if salt_col else F.struct(*[F.col(c) for c in df.columns])
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return ranked.drop("__salt", "__r1")


def _sum_of(one: str, other: str) -> Column:
    """The sum of two columns as an aggregate has it: NULL only where both are."""
    return F.coalesce(F.col(one) + F.col(other), one, other)


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    sums: Mapping[str, Column],
    rank_col: str | None = None,
    ranges: int = 64,
    grand_totals: bool = False,
) -> DataFrame:
    """Add prefix sums (and optionally a 1-based rank) over a global total order.

    With ``grand_totals`` each row also gets ``<name>_total``, the sum over
    all rows.

    The rows are range-partitioned on ``order`` and frozen with a checkpoint
    so every range keeps its rows; each range then sums locally, and the
    totals of earlier ranges (one row per range) are added back. ``order``
    must be a total order: ties would make a rank ambiguous.
    """
    checkpoint_folder(df.sparkSession)
    value_names = list(sums)
    staged = df.select("*", *[c.alias(f"__v_{n}") for n, c in sums.items()])
    ranged = staged.repartitionByRange(ranges, *order).withColumn("__range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select(
        "*",
        *[F.sum(f"__v_{n}").over(local).alias(f"__l_{n}") for n in value_names],
        F.count(F.lit(1)).over(local).alias("__l_rank"),
    )
    totals = ranged.groupBy("__range").agg(
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in value_names], F.count(F.lit(1)).alias("__t_rank")
    )
    # one row per range: a bounded table, so a single ordered window is cheap
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "__range",
        *[F.sum(f"__t_{n}").over(before).alias(f"__o_{n}") for n in value_names],
        F.coalesce(F.sum("__t_rank").over(before), F.lit(0)).alias("__o_rank"),
        *[F.sum(f"__t_{n}").over(everything).alias(f"__g_{n}") for n in value_names],
    )
    joined = with_local.join(F.broadcast(offsets), "__range")
    out = joined.select(
        *df.columns,
        *[_sum_of(f"__o_{n}", f"__l_{n}").alias(n) for n in value_names],
        *([(F.col("__o_rank") + F.col("__l_rank")).cast("bigint").alias(rank_col)] if rank_col else []),
        *([F.col(f"__g_{n}").alias(f"{n}_total") for n in value_names] if grand_totals else []),
    )
    return out


def running_by_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    sums: Mapping[str, Column],
    beside: Mapping[str, tuple[int, Column]] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add running sums within each group, and values of the row before (-1) or after (1).

    ``order`` must be a total order within a group. Values in ``beside`` are
    structs, null where there is no such row. The rows are split into ranges
    by group and order, so a large group is shared by many tasks; what its
    ranges owe each other is one row per range, and only groups cut by a range's
    edge have such rows.
    """
    beside = beside or {}
    checkpoint_folder(df.sparkSession)
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = [c.alias(f"__v_{n}") for n, c in sums.items()] + [c.alias(f"__v_{n}") for n, (_, c) in beside.items()]
    ranged = df.select("*", *values).repartitionByRange(ranges, group, *order).withColumn("__range", F.spark_partition_id())
    ranged = ranged.checkpoint()
    inside = Window.partitionBy("__range", group).orderBy(*order)
    up_to = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shift = {n: (F.lag if step < 0 else F.lead) for n, (step, _) in beside.items()}
    local = ranged.select(
        "*",
        *[F.sum(f"__v_{n}").over(up_to).alias(f"__l_{n}") for n in sums],
        *[shift[n](f"__v_{n}").over(inside).alias(f"__l_{n}") for n in beside],
    )
    place = F.struct(*order)
    pieces = ranged.groupBy(group, "__range").agg(
        *[F.sum(f"__v_{n}").alias(f"__v_{n}") for n in sums],
        *[(F.max_by if step < 0 else F.min_by)(f"__v_{n}", place).alias(f"__v_{n}") for n, (step, _) in beside.items()],
    )
    across = Window.partitionBy(group).orderBy("__range")
    edges = pieces.select(
        F.col(group).alias("__group"), F.col("__range").alias("__in"),
        F.count(F.lit(1)).over(Window.partitionBy(group)).alias("__pieces"),
        *[F.sum(f"__v_{n}").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__e_{n}") for n in sums],
        *[shift[n](f"__v_{n}").over(across).alias(f"__e_{n}") for n in beside],
    ).where("__pieces > 1")
    # at most two rows per range
    joined = local.join(F.broadcast(edges), (F.col("__range") == F.col("__in")) & F.col(group).eqNullSafe(F.col("__group")), "left")
    return joined.select(
        *df.columns,
        *[_sum_of(f"__e_{n}", f"__l_{n}").alias(n) for n in sums],
        *[F.coalesce(f"__l_{n}", f"__e_{n}").alias(n) for n in beside],
    )


def trailing_sum(
    df: DataFrame,
    position: str,
    width: int,
    values: Mapping[str, Column],
    step: str = "day",
) -> DataFrame:
    """For each row, sums over the rows whose position lies in the ``width``
    positions ending at its own (missing positions add nothing).

    ``position`` is a date column when ``step`` is 'day', else an integer
    column. Each row is copied to the ``width`` positions it contributes to,
    joined to the positions present, and grouped: no window, no single task.
    """
    if step == "day":
        targets = F.sequence(F.col(position), F.date_add(F.col(position), width - 1))
    else:
        targets = F.sequence(F.col(position), F.col(position) + F.lit(width - 1))
    spread = df.select(F.explode(targets).alias("__target"), *[c.alias(f"__v_{n}") for n, c in values.items()])
    present = df.select(F.col(position).alias("__target")).distinct()
    sums = spread.join(present, "__target").groupBy("__target").agg(
        *[F.sum(f"__v_{n}").alias(n) for n in values]
    )
    return df.join(sums.withColumnRenamed("__target", position), position, "left")
