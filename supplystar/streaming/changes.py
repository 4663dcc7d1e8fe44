"""The order-item change feed: exactly-once changes, hourly counts, arrival lag,
and the state and history of the changed items.

The feed is read with Structured Streaming. Each micro-batch is appended once
to the change store, under a name made from the stream and the batch, so a
restart neither loses nor repeats changes and no stored row is written again.

A change may be delivered several times, and the copies may differ. Which copy
counts is settled when the store is read: the one that arrived first, of
equally early ones the one with the smallest lsn. Items follow lsn order, then
change id, not arrival. So no result depends on how the feed was batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from supplystar.functions.calendar import start_of_hour, wall_micros
from supplystar.operators.ordering import checkpoint_folder, running_by_group
from supplystar.sources.parts import PartTable

AFTER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("shipping_date", T.TimestampNTZType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.IntegerType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("order_item_total", T.DoubleType()),
    ]
)
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("commit_ts", T.TimestampNTZType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("after", AFTER_SCHEMA),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("changes", T.LongType()),
        T.StructField("items", T.LongType()),
        T.StructField("counted_at", T.TimestampType()),
    ]
)
AFTER_COLUMNS = AFTER_SCHEMA.names
LATE_SECONDS = 3600


def read_change_stream(
    spark: SparkSession, source: str, file_pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The change feed as a stream of the Parquet files landing in folder
    ``source`` (only names matching ``file_pattern`` when given)."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def change_store(spark: SparkSession, store: str) -> PartTable:
    return PartTable(spark, store, CHANGE_SCHEMA)


def first_copies(changes: DataFrame) -> DataFrame:
    """One row per change id: the copy that arrived first, of equally early ones that with the smallest lsn."""
    order = F.struct("arrival_ts", "lsn", "op", "order_item_id", "commit_ts", "after")
    first = F.min_by(F.struct(*CHANGE_SCHEMA.names), order)
    return changes.groupBy("change_id").agg(first.alias("first")).select("first.*")


def stored_changes(spark: SparkSession, store: str) -> DataFrame:
    """All changes of the store, each once."""
    return first_copies(change_store(spark, store).read())


def _hour() -> Column:
    return start_of_hour(F.col("commit_ts"))


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes and items per commit hour and operation."""
    return changes.groupBy(_hour().alias("window_start"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("order_item_id").alias("items")
    )


def arrival_lag(changes: DataFrame) -> DataFrame:
    """Per commit day: changes, changes arriving over an hour late, worst lag in seconds."""
    lag = wall_micros(F.col("arrival_ts")) - wall_micros(F.col("commit_ts"))
    return changes.groupBy(F.col("commit_ts").cast("date").alias("commit_day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(lag > LATE_SECONDS * 1_000_000).alias("late_changes"),
        F.floor(F.max(lag) / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def _all_copies(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored copies of the given changes. Ids rise with time, so their range spares most of the store."""
    least, most = ids.agg(F.min("change_id"), F.max("change_id")).first()
    return stored.where(F.col("change_id").between(least, most)).join(ids, "change_id", "left_semi")


def _recount(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """New counts of every hour that a batch touches, or from which it moves a change.

    An hour that loses its last change gets a row without changes.
    """
    copies = _all_copies(stored, batch.select("change_id").distinct())
    hours = copies.select(_hour().alias("window_start")).distinct().checkpoint()
    first, last = hours.agg(F.min("window_start"), F.max("window_start")).first()
    near = stored.where((F.col("commit_ts") >= F.lit(first)) & (F.col("commit_ts") < F.lit(last) + F.expr("interval 1 hour")))
    ids = near.join(hours, _hour() == F.col("window_start"), "left_semi").select("change_id").distinct().checkpoint()
    counts = hourly_counts(first_copies(_all_copies(stored, ids)))
    recounted = hours.join(counts, "window_start", "left").withColumn("counted_at", F.current_timestamp())
    return recounted.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("changes", "items")})


def start_change_store(
    stream: DataFrame, store: str, checkpoint: str, hourly: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append the stream's changes to ``store``, and the counts of the hours they touch to ``hourly``."""
    checkpoint_folder(stream.sparkSession)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # The query's id lives in its checkpoint: a new stream into an old store has other names.
        part = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"
        table = change_store(spark, store)
        table.append(first_copies(batch), part)
        if hourly is not None and not batch.isEmpty():
            counts = PartTable(spark, hourly, HOURLY_SCHEMA)
            counts.append(_recount(batch, table.read()), part)
            counts.merge(_last_counts)
        table.merge(first_copies)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _last_counts(counts: DataFrame) -> DataFrame:
    """For each hour the rows that were counted last."""
    last = counts.groupBy("window_start").agg(F.max("counted_at").alias("counted_at"))
    return counts.join(last, ["window_start", "counted_at"], "left_semi")


def stored_hourly_counts(spark: SparkSession, hourly: str) -> DataFrame:
    """The present counts of each commit hour and operation."""
    counts = _last_counts(PartTable(spark, hourly, HOURLY_SCHEMA).read())
    return counts.where("changes > 0").select("window_start", "op", "changes", "items")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each item's latest change: (order_item_id, op, after, last_lsn, change_count)."""
    latest = F.max_by(F.struct("op", "after", "lsn"), F.struct("lsn", "change_id"))
    grouped = changes.groupBy("order_item_id").agg(latest.alias("latest"), F.count(F.lit(1)).alias("change_count"))
    return grouped.select("order_item_id", "latest.op", "latest.after", F.col("latest.lsn").alias("last_lsn"), "change_count")


def current_items(changes: DataFrame) -> DataFrame:
    """Items whose latest change is not a delete, with that change's values."""
    live = latest_changes(changes).where("op != 'd'")
    return live.select("order_item_id", *[F.col(f"after.{c}").alias(c) for c in AFTER_COLUMNS], "last_lsn", "change_count")


def current_status_counts(items: DataFrame) -> DataFrame:
    """Live items and their sales per current order status."""
    return items.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("items"), F.sum("sales").alias("sales")
    )


def item_versions(changes: DataFrame) -> DataFrame:
    """Every version of each item with the time it was valid.

    A change that is not a delete begins a version, which lasts until the
    item's next change. ``new_stay`` marks versions whose status differs from
    the version before, or that follow a delete or nothing.
    """
    ordered = running_by_group(
        changes, "order_item_id", ["lsn", "change_id"],
        sums={"version": (F.col("op") != "d").cast("int")},
        beside={"before": (-1, F.struct("op", "after.order_status")), "next": (1, F.struct("commit_ts"))},
    )
    goes_on = (F.col("before.op") != "d") & F.col("before.order_status").eqNullSafe(F.col("after.order_status"))
    return ordered.where("op != 'd'").select(
        "order_item_id", F.col("version").cast("int").alias("version"), F.col("commit_ts").alias("valid_from"),
        F.col("next.commit_ts").alias("valid_to"), F.col("next").isNull().alias("is_current"),
        *[F.col(f"after.{c}").alias(c) for c in AFTER_COLUMNS], (~F.coalesce(goes_on, F.lit(False))).alias("new_stay"),
    )


def status_dwell_times(versions: DataFrame) -> DataFrame:
    """How long items stay in each order status, from their versions.

    A stay that still lasts counts among ``stays`` and ``open_stays`` but not
    in the mean and the longest duration.
    """
    numbered = running_by_group(versions, "order_item_id", ["version"], sums={"stay": F.col("new_stay").cast("int")})
    stays = numbered.groupBy("order_item_id", "stay").agg(
        F.min("order_status").alias("order_status"), F.bool_or("is_current").alias("open"),
        F.min_by("valid_from", "version").alias("first"), F.max_by("valid_to", "version").alias("last"),
    )
    hours = F.when(~F.col("open"), (wall_micros(F.col("last")) - wall_micros(F.col("first"))) / F.lit(3.6e9))
    return stays.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("open").alias("open_stays"),
        F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours"),
    )
