"""The change store fed in several files and restarted, against plain Python over the same changes."""

import os
import tempfile
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq

from supplystar.streaming import changes


def land_in_chunks(source: str, landing: str, chunks: int) -> list[str]:
    """Write the feed as files ordered by arrival, one per chunk; returns their names."""
    table = pq.read_table(source).sort_by("arrival_ts")
    size = -(-table.num_rows // chunks)
    names = []
    for i in range(chunks):
        name = f"chunk_{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), os.path.join(landing, name))
        names.append(name)
    return names


def run_in_two_parts(spark, source, start, chunks=4):
    """Land half the files, run, land the rest, run again from the same checkpoint."""
    work = tempfile.mkdtemp(prefix="streams-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    names = land_in_chunks(source, staging, chunks)
    for part in (names[: chunks // 2], names[chunks // 2 :]):
        for n in part:
            os.rename(os.path.join(staging, n), os.path.join(landing, n))
        start(changes.read_change_stream(spark, landing, files_per_batch=1), work).awaitTermination()
    return work


def counted_changes(data_root) -> list[dict]:
    """Each change once: the copy that arrived first, then the one with the smallest lsn."""
    rows = pq.read_table(f"{data_root}/odd/line_changes.parquet").to_pylist()
    first = {}
    for row in sorted(rows, key=lambda r: (r["arrival_ts"], r["lsn"])):
        first.setdefault(row["change_id"], row)
    return list(first.values())


def test_batches_and_restarts_leave_no_trace_in_the_results(spark, data_root):
    source = f"{data_root}/odd/line_changes.parquet"
    work = run_in_two_parts(
        spark, source, lambda s, w: changes.start_change_store(s, f"{w}/store", f"{w}/checkpoint", f"{w}/hourly")
    )
    parts = changes.change_store(spark, f"{work}/store").parts()
    assert len(parts) == 4 and len({p.part.rsplit("-", 1)[0] for p in parts}) == 1 and "None" not in parts[0].part
    expected = counted_changes(data_root)
    stored = changes.stored_changes(spark, f"{work}/store")
    columns = ["change_id", "lsn", "op", "commit_ts", "arrival_ts", "order_item_id"]
    assert {tuple(r) for r in stored.select(*columns).collect()} == {tuple(r[c] for c in columns) for r in expected}
    assert stored.count() == len(expected)

    hours = defaultdict(list)
    for row in expected:
        hours[row["commit_ts"].replace(minute=0, second=0, microsecond=0), row["op"]].append(row["order_item_id"])
    counts = changes.stored_hourly_counts(spark, f"{work}/hourly").collect()
    assert {tuple(r) for r in counts} == {(*k, len(v), len(set(v))) for k, v in hours.items()}
    assert len(counts) == len(hours)

    items = defaultdict(list)
    for row in sorted(expected, key=lambda r: (r["lsn"], r["change_id"])):
        items[row["order_item_id"]].append(row)
    live = {
        (item, *((rows[-1]["after"] or {}).get(c) for c in changes.AFTER_COLUMNS), rows[-1]["lsn"], len(rows))
        for item, rows in items.items()
        if rows[-1]["op"] != "d"
    }
    assert {tuple(r) for r in changes.current_items(stored).collect()} == live


def test_arrival_lag(spark, data_root):
    first = pd.DataFrame(counted_changes(data_root))
    df = spark.createDataFrame(first[["change_id", "commit_ts", "arrival_ts", "order_item_id", "op", "lsn"]])
    got = {r["commit_day"]: (r["changes"], r["late_changes"], r["max_lag_seconds"]) for r in changes.arrival_lag(df).collect()}
    lag = (first["arrival_ts"] - first["commit_ts"]).dt.total_seconds()
    first = first.assign(day=first["commit_ts"].dt.date, lag=lag)
    want = {
        d: (len(g), int((g["lag"] > 3600).sum()), int(g["lag"].max() // 1)) for d, g in first.groupby("day")
    }
    assert got == want
