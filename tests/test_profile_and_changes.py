"""Column profiles, change reports and verdicts against answers counted in Python."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from supplystar.jobs import extract as extract_jobs
from supplystar.jobs import quality
from supplystar.jobs.warehouse import typed_staging
from supplystar.plans.staging import RETYPED, STAGING_COLUMNS
from supplystar.quality.checks import column_types
from supplystar.quality.suites import gate_verdict
from supplystar.sources.extract import parse_extract
from supplystar.sources.tables import read_table


def test_profile_of_the_odd_export(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [r.asDict() for r in typed_staging(spark, folder).collect()]
    found = {r.column_name: r for r in quality.profile_staging(spark, folder).collect()}
    assert list(found) == STAGING_COLUMNS and found["sales"].data_type == "decimal(10,5)"
    for name, row in found.items():
        values = [r[name] for r in rows if r[name] is not None]
        assert row.null_count == len(rows) - len(values)
        assert abs(row.distinct_count - len(set(values))) <= 0.05 * len(set(values))
        numbers = values and isinstance(values[0], (int, float, Decimal))
        texts = values and isinstance(values[0], str)
        times = values and not numbers and not texts
        assert (row.min_number, row.max_number) == ((float(min(values)), float(max(values))) if numbers else (None, None))
        assert math.isclose(row.mean_number, sum(map(float, values)) / len(values), rel_tol=1e-9) if numbers else row.mean_number is None
        assert (row.min_time, row.max_time) == ((min(values), max(values)) if times else (None, None))
        lengths = [len(v) for v in values] if texts else []
        assert (row.min_length, row.max_length) == ((min(lengths), max(lengths)) if texts else (None, None))


def test_changes_that_the_extract_would_make(spark, data_root):
    folder = f"{data_root}/odd"
    held, incoming = {}, {}
    for row in typed_staging(spark, folder).collect():
        held.setdefault(row.order_item_id, []).append(row)
    good, _ = parse_extract(read_table(spark, folder, "extract_lines"))
    for row in sorted(good.collect(), key=lambda r: (r.source_file, r.source_line)):
        incoming[row.order_item_id] = row
    incoming.pop(None, None)
    matched = incoming.keys() & held.keys()
    report = extract_jobs.extract_change_report(spark, folder).collect()
    assert [r.column_name for r in report] == [c for c in STAGING_COLUMNS if c != "order_item_id"]
    for row in report:
        changed = [i for i in matched if all(h[row.column_name] != incoming[i][row.column_name] for h in held[i])]
        emptied = [i for i in changed if incoming[i][row.column_name] is None]
        assert tuple(row)[1:] == (len(matched), len(incoming) - len(matched), len(changed), len(emptied)), row.column_name
    assert any(r.changed_items for r in report) and len(matched) < len(incoming)


def test_verdicts_count_failures_and_errors(spark):
    results = spark.createDataFrame(
        [("staging", True), ("staging", False), ("staging", None), ("core", True), ("mart", False)], "suite string, success boolean"
    )
    assert {tuple(r) for r in gate_verdict(results, overall="ALL").collect()} == {
        ("staging", 3, 2, False), ("core", 1, 0, True), ("mart", 1, 1, False), ("ALL", 5, 3, False),
    }
    assert gate_verdict(results, "core").collect() == [("core", 1, 0, True)]


def test_checkpoint_runs_all_suites_although_one_fails(spark, data_root):
    verdicts = {r.suite: r for r in quality.run_checkpoint(spark, f"{data_root}/odd").collect()}
    parts = [verdicts[s] for s in verdicts if s != "ALL"]
    assert [verdicts["ALL"].checks, len(parts)] == [49 + 35 + 25, 3]
    assert verdicts["ALL"].failed == sum(p.failed for p in parts) > 0 and not verdicts["ALL"].success


def test_a_column_of_another_type_fails_its_type_check(spark, data_root):
    staging = typed_staging(spark, f"{data_root}/odd").withColumn("sales", F.col("sales").cast("double")).drop("latitude")
    found = {r.column_name: tuple(r)[1:] for r in column_types(staging, RETYPED).collect()}
    assert len(found) == 19
    assert found.pop("sales") == ("decimal(10,5)", "double", False)
    assert found.pop("latitude") == ("double", None, False)
    assert all(ok for *_, ok in found.values())
