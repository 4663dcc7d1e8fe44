"""Layer builds and the gated warehouse refresh.

``build_core_layer`` and ``build_mart_layer`` write every table of a layer as
a new version and publish them together. ``refresh_warehouse`` runs the six
stages in order, load, gate, build, gate, build, gate, and stops at the
first failed stage: a layer is published only after its gate passed, so
readers keep the previous tables when a gate fails. Every gate's results
are appended to the results store under the run id.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplystar.operators.ordering import checkpoint_folder
from supplystar.plans import core, mart
from supplystar.plans.staging import retype_staging
from supplystar.quality import suites
from supplystar.quality.history import HISTORY_COLUMNS, store_results
from supplystar.sources import publish

STAGING_LAYER, CORE_LAYER, MART_LAYER = "staging", "core", "mart"
STAGING_TABLE = "order_lines"

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("stage_order", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_checks", T.IntegerType()),
    ]
)
STAGES = ["load_staging", "gate_staging", "build_core", "gate_core", "build_mart", "gate_mart"]


def _read_versions(spark: SparkSession, written: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in written.items()}


def write_layer(
    tables: dict[str, DataFrame], root: str, layer: str, version: str, concurrent: int = 4
) -> dict[str, str]:
    """Write every table of a layer as ``version`` without publishing it.

    The tables are independent, so up to ``concurrent`` writes run as
    simultaneous Spark jobs and small tables do not wait for large ones.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(concurrent, len(tables)))) as pool:
        futures = {name: pool.submit(publish.write_version, df, root, layer, name, version) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def build_core_layer(stg: DataFrame, root: str, version: str | None = None) -> dict[str, str]:
    """Build the ten core tables from typed staging and publish them together.

    Location is written first so orders read it back as a materialised,
    size-known table.
    """
    spark = stg.sparkSession
    version = version or publish.new_version()
    written = write_core(stg, root, version)
    publish.publish(spark, root, CORE_LAYER, written, version)
    return written


def write_core(
    stg: DataFrame, root: str, version: str, names: Collection[str] = core.CORE_TABLES, location: str | None = None
) -> dict[str, str]:
    """Write the named core tables. Orders read the location table written here, or else at ``location``."""
    first = {
        "location": core.location,
        "departments": core.departments,
        "categories": core.categories,
        "products": core.products,
        "customers": core.customers,
        "shipping_mode": core.shipping_mode,
        "delivery_status": core.delivery_status,
    }
    written = write_layer({n: build(stg) for n, build in first.items() if n in names}, root, CORE_LAYER, version)
    rest = {n: build(stg) for n, build in {"shipping": core.shipping, "order_items": core.order_items}.items() if n in names}
    if "orders" in names:
        places = stg.sparkSession.read.parquet(written.get("location", location))
        rest = {"orders": core.orders(stg, places, places), **rest}
    written.update(write_layer(rest, root, CORE_LAYER, version))
    return {name: written[name] for name in core.CORE_TABLES if name in names}


def write_mart(
    core_tables: dict[str, DataFrame], root: str, version: str, names: Collection[str] = mart.MART_TABLES
) -> dict[str, str]:
    return write_layer(mart.build(core_tables, names), root, MART_LAYER, version)


def build_mart_layer(core_tables: dict[str, DataFrame], root: str, version: str | None = None) -> dict[str, str]:
    """Build the nine mart tables from the core tables and publish them together."""
    spark = next(iter(core_tables.values())).sparkSession
    version = version or publish.new_version()
    written = write_mart(core_tables, root, version)
    publish.publish(spark, root, MART_LAYER, written, version)
    return written


def read_layer(spark: SparkSession, root: str, layer: str, tables: list[str]) -> dict[str, DataFrame]:
    """The latest published version of each table of a layer."""
    return {t: publish.read_published(spark, root, layer, t) for t in tables}


@dataclass
class StageResult:
    stage: str
    status: str
    failed_checks: int | None


def _failures(results: DataFrame) -> int:
    return results.where(~F.coalesce(F.col("success"), F.lit(False))).count()


def _evaluated(results: DataFrame) -> DataFrame:
    """A suite's results, evaluated once although they are both stored and counted."""
    checkpoint_folder(results.sparkSession)
    return results.checkpoint()


def record_results(results: DataFrame, run_id: str, run_time: dt.datetime, store: str | None) -> None:
    """Add a suite's results to the results store under the run's id."""
    if store is None:
        return
    stamped = results.select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_time).cast("timestamp_ntz").alias("run_time"),
        *[c for c in HISTORY_COLUMNS if c not in ("run_id", "run_time")],
    )
    store_results(stamped, store)


def refresh_warehouse(
    raw: DataFrame,
    rules: DataFrame,
    root: str,
    as_of: dt.date | dt.datetime,
    results_store: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the six refresh stages, stopping at the first failed one.

    Returns one row per stage: its status ('passed', 'failed' or 'skipped')
    and, for gates, the number of unsuccessful checks.
    """
    spark = raw.sparkSession
    run_id = run_id or publish.new_version()
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    outcomes: list[StageResult] = []
    state: dict[str, dict[str, str]] = {}

    def load() -> int:
        state["staging"] = write_layer({STAGING_TABLE: retype_staging(raw)}, root, STAGING_LAYER, run_id)
        return 0

    def gate_staging() -> int:
        stg = spark.read.parquet(state["staging"][STAGING_TABLE])
        results = _evaluated(suites.validate_suite(stg, rules, as_of))
        record_results(results, run_id, run_time, results_store)
        failed = _failures(results)
        if failed == 0:
            publish.publish(spark, root, STAGING_LAYER, state["staging"], run_id)
        return failed

    def build_core() -> int:
        stg = spark.read.parquet(state["staging"][STAGING_TABLE])
        state["core"] = write_core(stg, root, run_id)
        return 0

    def gate_core() -> int:
        results = _evaluated(suites.validate_core_keys(_read_versions(spark, state["core"])))
        record_results(results, run_id, run_time, results_store)
        failed = _failures(results)
        if failed == 0:
            publish.publish(spark, root, CORE_LAYER, state["core"], run_id)
        return failed

    def build_mart() -> int:
        state["mart"] = write_mart(_read_versions(spark, state["core"]), root, run_id)
        return 0

    def gate_mart() -> int:
        results = _evaluated(suites.validate_mart_keys(_read_versions(spark, state["mart"])))
        record_results(results, run_id, run_time, results_store)
        failed = _failures(results)
        if failed == 0:
            publish.publish(spark, root, MART_LAYER, state["mart"], run_id)
        return failed

    steps: list[tuple[str, Callable[[], int]]] = list(
        zip(STAGES, [load, gate_staging, build_core, gate_core, build_mart, gate_mart])
    )
    stopped = False
    for name, step in steps:
        if stopped:
            outcomes.append(StageResult(name, "skipped", None))
            continue
        try:
            failed = step()
        except PySparkException:
            if not name.startswith("load"):
                raise
            outcomes.append(StageResult(name, "failed", 0))
            stopped = True
            continue
        status = "passed" if failed == 0 else "failed"
        outcomes.append(StageResult(name, status, failed))
        stopped = status == "failed"
    rows = [(i + 1, o.stage, o.status, o.failed_checks) for i, o in enumerate(outcomes)]
    return spark.createDataFrame(rows, STAGE_SCHEMA)
