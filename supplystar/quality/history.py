"""The check-results store and reports over it.

Results of every run are appended to a store of parts, each partitioned by
``run_id``. Nothing stored is written again by an append, so a stop loses no
earlier result. The store is read without exact repeats: retrying an append
changes nothing, and a run appended in pieces keeps every piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplystar.sources.parts import PartTable

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_time", T.TimestampNTZType()),
        T.StructField("suite", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
CHECK_KEY = ["suite", "table_name", "check_name", "column_name"]


def _store(spark: SparkSession, store: str) -> PartTable:
    return PartTable(spark, store, HISTORY_SCHEMA, partition_by=("run_id",))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored results, each once (none when nothing was stored yet)."""
    return _store(spark, store).read().distinct()


def store_results(results: DataFrame, store: str) -> None:
    """Append results to the store, partitioned by run id; stored ones don't double."""
    table = _store(results.sparkSession, store)
    incoming = results.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields]).distinct()
    table.append(incoming.repartition("run_id"))
    table.merge(lambda rows: rows.distinct())


def quality_summary(history: DataFrame) -> DataFrame:
    """Per run and table: checks run, passed, failed and errored."""
    rows = history.distinct()
    return rows.groupBy("run_id", "table_name").agg(
        F.min("run_time").alias("run_time"),
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("error").isNull() & F.col("success")).alias("passed"),
        F.count_if(F.col("error").isNull() & ~F.col("success")).alias("failed"),
        F.count_if(F.col("error").isNotNull()).alias("errored"),
    )


def check_failure_history(history: DataFrame) -> DataFrame:
    """Per check: runs, failures, the last failure and the current failing streak.

    A run's time is its earliest result time. The streak counts the runs
    after the check's latest passing run (by run time, then run id), so it
    is an aggregation per check rather than a scan of its whole history.
    """
    rows = history.distinct()
    run_times = rows.groupBy("run_id").agg(F.min("run_time").alias("__run_time"))
    per_run = (
        rows.groupBy(*CHECK_KEY, "run_id")
        .agg(F.bool_or(~F.col("success")).alias("__failed"))
        .join(run_times, "run_id")
        .withColumn("__at", F.struct(F.col("__run_time"), F.col("run_id")))
    )
    last_pass = (
        per_run.where(~F.col("__failed"))
        .groupBy(*CHECK_KEY)
        .agg(F.max("__at").alias("__last_pass"))
        .select(*[F.col(c).alias(f"__lp_{c}") for c in CHECK_KEY], "__last_pass")
    )
    same_check = [F.col(c).eqNullSafe(F.col(f"__lp_{c}")) for c in CHECK_KEY]
    joined = per_run.join(last_pass, same_check, "left")
    return joined.groupBy(*CHECK_KEY).agg(
        F.countDistinct("run_id").alias("runs"),
        F.count_if(F.col("__failed")).alias("failures"),
        F.max(F.when(F.col("__failed"), F.col("__run_time"))).alias("last_failure"),
        F.count_if(F.col("__last_pass").isNull() | (F.col("__at") > F.col("__last_pass"))).alias("current_streak"),
    )
