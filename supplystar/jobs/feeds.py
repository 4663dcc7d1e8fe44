"""Change-feed jobs: run the streams over the feed in the input folder to the
end of the available input, then read their tables.

Each run uses fresh sink and checkpoint folders under the session's
checkpoint folder; running a stream again on the same folders resumes from
its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplystar.jobs.warehouse import typed_staging
from supplystar.operators.ordering import scratch_folder
from supplystar.plans.pipeline import STAGING_LAYER, STAGING_TABLE
from supplystar.plans.staging import sync_staging
from supplystar.sources import publish
from supplystar.sources.tables import stream_source
from supplystar.streaming import changes

FEED = "line_changes"
ITEMS = "changed_items"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    source, pattern = stream_source(folder, FEED)
    return changes.read_change_stream(spark, source, pattern)


def _run_store(spark: SparkSession, folder: str, hourly: bool) -> tuple[str, str | None]:
    work = scratch_folder(spark, "change-store")
    store, counts = f"{work}/store", (f"{work}/hourly" if hourly else None)
    query = changes.start_change_store(
        _feed(spark, folder), store, f"{work}/checkpoint", counts
    )
    query.awaitTermination()
    return store, counts


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _run_store(spark, folder, hourly=False)
    return changes.stored_changes(spark, store)


def dedup_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of the feed once, as first delivered."""
    return _changes(spark, folder).select("change_id", "lsn", "op", "commit_ts", "arrival_ts", "order_item_id")


def changes_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Changes and changed items per commit hour and operation."""
    _, hourly = _run_store(spark, folder, hourly=True)
    return changes.stored_hourly_counts(spark, hourly)


def change_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per commit day: changes, late arrivals and the worst lag."""
    return changes.arrival_lag(_changes(spark, folder))


def apply_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every changed, not deleted order item, as a published table."""
    root = scratch_folder(spark, "item-state")
    publish.publish_tables({ITEMS: changes.current_items(_changes(spark, folder))}, root, ITEMS)
    return publish.read_published(spark, root, ITEMS, ITEMS)


def current_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live items and sales per current order status."""
    return changes.current_status_counts(apply_line_changes(spark, folder))


def order_item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each changed order item with the time it was valid."""
    return changes.item_versions(_changes(spark, folder)).drop("new_stay")


def status_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long order items stay in each order status before they move on."""
    return changes.status_dwell_times(changes.item_versions(_changes(spark, folder)))


def sync_staging_with_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staging table brought up to date with the change feed, as the next published version."""
    root = scratch_folder(spark, "staging")
    publish.publish_tables({STAGING_TABLE: typed_staging(spark, folder)}, root, STAGING_LAYER)
    staging = publish.read_published(spark, root, STAGING_LAYER, STAGING_TABLE)
    synced = sync_staging(staging, changes.latest_changes(_changes(spark, folder)))
    publish.publish_tables({STAGING_TABLE: synced}, root, STAGING_LAYER)
    return publish.read_published(spark, root, STAGING_LAYER, STAGING_TABLE)
