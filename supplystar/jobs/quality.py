"""Quality jobs over the warehouse: single checks, suites, gates and checkpoints.

The staging rules come from the rule table in the input folder; the key
suites follow the layers' declared keys. ``as_of`` is the run's date: an
order time after its midnight is in the future.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from supplystar.jobs import pipeline
from supplystar.jobs.common import AS_OF, HISTORY_TABLE, rules
from supplystar.jobs.warehouse import raw_export, typed_staging
from supplystar.plans.mart import MART_TABLES
from supplystar.plans.pipeline import record_results
from supplystar.plans.staging import RETYPED, STAGING_COLUMNS
from supplystar.operators.ordering import scratch_folder
from supplystar.quality import details, history, suites
from supplystar.quality.checks import Check, check_columns, column_types, evaluate
from supplystar.quality.profile import profile_columns
from supplystar.sources.publish import new_version
from supplystar.sources.tables import read_table

STAGING_SUITE = "staging_suite"

# The time layout a raw order time must match to count as ISO text.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MIN_DESCRIPTION_LENGTH = 100

# Child id columns of staging and the staging column holding their parents.
STAGING_RELATIONSHIPS = [
    ("order_customer_id", "customer_id"),
    ("order_item_cardprod_id", "product_card_id"),
    ("product_category_id", "category_id"),
]


def _staging_checks(spark: SparkSession, folder: str, checks: list[Check]) -> DataFrame:
    return check_columns(evaluate(typed_staging(spark, folder), checks, STAGING_SUITE, "order_lines"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every staging column, one fused scan."""
    return _staging_checks(spark, folder, [Check("not_null", c) for c in STAGING_COLUMNS])


def check_unique_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose order item id repeats, every such row counted."""
    return _staging_checks(spark, folder, [Check("unique_rows", "order_item_id")])


def check_unique_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order item id values that repeat, each counted once."""
    return _staging_checks(spark, folder, [Check("unique_values", "order_item_id")])


def _rule_checks(spark: SparkSession, folder: str, check_type: str) -> DataFrame:
    checks = suites.rules_to_checks(rules(spark, folder, check_type), AS_OF)
    return _staging_checks(spark, folder, checks)


def check_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Coded columns against their allowed value sets (exact text)."""
    return _rule_checks(spark, folder, "in_set")


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns against inclusive bounds."""
    return _rule_checks(spark, folder, "between")


def check_not_future(spark: SparkSession, folder: str) -> DataFrame:
    """No order time after the run date's midnight."""
    return _staging_checks(spark, folder, [Check("not_future", "order_date", as_of=AS_OF)])


def check_pair_order(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping time not before order time."""
    return _staging_checks(spark, folder, [Check("pair_order", "shipping_date", other="order_date", or_equal=True)])


def check_column_type(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen retyped columns carry their declared types (schema only)."""
    return column_types(typed_staging(spark, folder), RETYPED)


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Child ids in staging without a parent id in staging."""
    stg = typed_staging(spark, folder)
    checks = [Check("relationship", child, parent=stg, parent_column=parent) for child, parent in STAGING_RELATIONSHIPS]
    return check_columns(evaluate(stg, checks, STAGING_SUITE, "order_lines"))


def check_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order-time text against the ISO layout."""
    checks = [Check("regex", "order_date", pattern=ISO_TIME_PATTERN)]
    return check_columns(evaluate(raw_export(spark, folder), checks, STAGING_SUITE, "order_lines"))


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Product descriptions of at least a hundred characters."""
    checks = [Check("length", "product_description", min_value=MIN_DESCRIPTION_LENGTH)]
    return check_columns(evaluate(raw_export(spark, folder), checks, STAGING_SUITE, "order_lines"))


def validate_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule of the rule table against typed staging; one row per rule."""
    return suites.validate_suite(typed_staging(spark, folder), rules(spark, folder), AS_OF)


def validate_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Gate verdict of the staging suite, from its results as stored under a run id."""
    store = scratch_folder(spark, "check-results")
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record_results(validate_suite(spark, folder), new_version(), run_time, store)
    return suites.gate_verdict(history.read_store(spark, store), STAGING_SUITE)


def validate_core_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 35 key checks over the built core tables."""
    return suites.validate_core_keys(pipeline.core_of(pipeline.layers(spark, folder, pipeline.CORE_NAMES)))


def validate_mart_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 key checks over the built mart tables."""
    return suites.validate_mart_keys(pipeline.layers(spark, folder, MART_TABLES))


def validate_mart_values(spark: SparkSession, folder: str) -> DataFrame:
    """The 52 corrected value checks over the built mart tables."""
    return suites.validate_mart_values(pipeline.layers(spark, folder, MART_TABLES), AS_OF)


def run_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Staging, core and mart suites together: a verdict per suite and overall.

    Unlike the refresh, every suite runs even when an earlier one fails. All
    three read the layers built once for the session, staging included.
    """
    tables = pipeline.layers(spark, folder)
    cols = ["suite", "success"]
    results = reduce(
        lambda a, b: a.unionByName(b),
        [
            suites.validate_suite(tables[pipeline.pipeline.STAGING_TABLE], rules(spark, folder), AS_OF).select(*cols),
            suites.validate_core_keys(pipeline.core_of(tables)).select(*cols),
            suites.validate_mart_keys(pipeline.mart_of(tables)).select(*cols),
        ],
    )
    return suites.gate_verdict(results, overall="ALL")


def profile_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Type, NULLs, distinct values and range of every staging column."""
    return profile_columns(typed_staging(spark, folder))


def violation_details(spark: SparkSession, folder: str) -> DataFrame:
    """For each failed staging rule, its twenty commonest offending values."""
    checks = suites.rules_to_checks(rules(spark, folder), AS_OF)
    return details.violation_details(typed_staging(spark, folder), checks)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Checks run, passed, failed and errored per stored run and table."""
    return history.quality_summary(read_table(spark, folder, HISTORY_TABLE))


def check_failure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per check over all stored runs: failures, last failure and current streak."""
    return history.check_failure_history(read_table(spark, folder, HISTORY_TABLE))


def store_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Append the stored history into a fresh results store twice and read it back.

    The second append is a retry of the first; the store holds each distinct
    result once.
    """
    store = scratch_folder(spark, "check-results")
    results = read_table(spark, folder, HISTORY_TABLE)
    history.store_results(results, store)
    history.store_results(results, store)
    return history.read_store(spark, store)
