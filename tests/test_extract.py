"""The extract parser against Python's csv module, plus made-up edge records."""

import csv
import io

from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.classic.dataframe import DataFrame

from supplystar.plans.staging import STAGING_COLUMNS
from supplystar.sources import extract
from supplystar.sources.tables import read_table


def python_records(lines):
    """(file, first line, fields) per record, parsed by the csv module."""
    out = []
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    for f, rows in by_file.items():
        rows.sort()
        text = "\n".join(line for _, line in rows).lstrip("﻿")
        reader = csv.reader(io.StringIO(text, newline=""))
        start = 1
        for fields in reader:
            out.append((f, start, fields))
            start = reader.line_num + 1
    return out


def test_records_and_fields_match_csv_module(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "extract_lines").distinct()
    expected = python_records([tuple(r) for r in lines.collect()])
    recs = extract.assemble_records(lines).select(
        "source_file", "source_line", F.size(extract.split_fields(F.col("record"))).alias("n")
    )
    got = {(r[0], r[1]): r[2] for r in recs.collect()}
    assert got == {(f, s): len(fields) for f, s, fields in expected}


def test_values_by_header_and_quarantine(spark):
    header = ",".join(reversed(STAGING_COLUMNS))
    base = {c: "" for c in STAGING_COLUMNS}
    good = dict(base, order_item_id="7", order_date="1/3/2024 2:56", sales="18.040000915527344",
                order_item_quantity="3", product_name='"Tent, ""big""\nsecond line"', market='"NA"', customer_lname="NA")
    bad_int = dict(base, order_item_id="8", order_item_quantity="3.0")
    bad_date = dict(base, order_item_id="9", order_date="2/30/2024 2:56")

    def line(values):
        return ",".join(values[c] for c in reversed(STAGING_COLUMNS))

    # made-up extract: a quoted field spanning two lines, quoted NA, bad values, a short record
    text = "﻿" + header + "\n" + line(good) + "\n" + line(bad_int) + "\n" + line(bad_date) + "\n1,2,3"
    rows = [("f.csv", i + 1, l) for i, l in enumerate(text.split("\n"))]
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, line string")
    parsed, quarantine = extract.parse_extract(lines)
    out = parsed.collect()
    assert len(out) == 1
    row = out[0]
    assert row["order_item_id"] == 7 and row["order_item_quantity"] == 3
    assert str(row["sales"]) == "18.04000"
    assert row["product_name"] == 'Tent, "big"\nsecond line'
    assert row["market"] == "NA" and row["customer_lname"] is None
    assert (row["source_file"], row["source_line"]) == ("f.csv", 2)
    reasons = {r["source_line"]: r["reason"] for r in quarantine.collect()}
    assert reasons[4] == "bad value: order_item_quantity"
    assert reasons[5] == "bad value: order_date"
    assert reasons[6].startswith("expected 53 fields")


def test_upsert_replaces_and_adds(spark):
    from supplystar.plans.staging import STAGING_SCHEMA

    names = [f.name for f in STAGING_SCHEMA.fields]

    def row(item, status):
        return tuple({"order_item_id": item, "order_status": status}.get(n) for n in names)

    staging = spark.createDataFrame([row(1, "OLD"), row(1, "OLD"), row(2, "KEEP"), row(None, "NULL")], STAGING_SCHEMA)
    schema = T.StructType(
        [*STAGING_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType())]
    )
    parsed = spark.createDataFrame(
        [row(1, "A") + ("a.csv", 5), row(1, "B") + ("b.csv", 2), row(3, "NEW") + ("a.csv", 9)], schema
    )
    merged = extract.upsert_staging(staging, parsed)
    got = sorted((r["order_item_id"] or 0, r["order_status"]) for r in merged.collect())
    assert got == [(0, "NULL"), (1, "B"), (2, "KEEP"), (3, "NEW")]
    again = extract.upsert_staging(merged, parsed)
    assert sorted((r["order_item_id"] or 0, r["order_status"]) for r in again.collect()) == got


def made_up_lines(spark, text):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_no_line_is_lost_however_lines_are_blocked(spark):
    # made-up records: a stray quote, breaks in quotes over several blocks, text after a quote, an open quote
    text = 'a,b\n5" pipe,1\nx,2\n"one\ntwo\n\n""three"",\nfour\nfive",3\n"abc"def,4\ny,"5"\n,\n"a ""b""\nc","d\ne"\nz,6\n"open,7\nlast'
    starts = {2: 1, 3: 1, 4: 6, 10: 1, 11: 1, 12: 1, 13: 3, 16: 1, 17: 2}
    for size in (1, 2, 4, 100):
        records = extract.assemble_records(made_up_lines(spark, text), lines_per_block=size).collect()
        found = {r["source_line"]: r["record"].count("\n") + 1 for r in records}
        assert found == {1: 1, **starts}, size
        assert "\n".join(r["record"] for r in sorted(records, key=lambda r: r["source_line"])) == text
    whole = {r["source_line"]: r["w"] for r in extract.assemble_records(made_up_lines(spark, text)).select(
        "source_line", extract.well_formed(F.col("record")).alias("w")).collect()}
    assert [k for k, w in whole.items() if not w and k != 1] in ([10, 17], [17, 10])


def test_long_quoted_field_and_exact_numbers(spark):
    schema = T.StructType([T.StructField("t", T.StringType()), T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType())])
    long = '"' + 'ab""\n,' * 200_000 + '"'
    text = "t,n,x\n" + long + ",1,2.5\na,+1,1\na, 3 ,1\na,3,10.5d\na,-4,1e3\n"
    good, bad = extract.parse_extract(made_up_lines(spark, text.removesuffix("\n")), schema)
    rows = sorted((r["n"], r["x"], len(r["t"])) for r in good.collect())
    assert rows == [(-4, 1000.0, 1), (1, 2.5, 1_000_000)]
    assert sorted(r["reason"] for r in bad.collect()) == ["bad value: n", "bad value: n", "bad value: x"]


def test_odd_headers_and_open_quotes_concern_their_own_file_only(spark):
    """Unnamed and repeated columns, and a quote that is never closed; all files are made up."""
    names, values = ",".join(STAGING_COLUMNS), ["5" if c == "order_item_id" else "" for c in STAGING_COLUMNS]
    row = ",".join(values)
    files = {
        "unnamed.csv": [f",{names},,note,note", f"x,{row},y,n1,n2", f"x,{row}"],
        "repeated.csv": [f"{names},market", f"{row},EU"],
        "open.csv": [names, row, f'"never closed{row}', row, row],
        "plain.csv": [names, row],
    }
    lines = [(name, i + 1, line) for name, rows in files.items() for i, line in enumerate(rows)]
    good, bad = extract.parse_extract(spark.createDataFrame(lines, "file_name string, line_number bigint, line string"))
    found = {(r.source_file, r.source_line, r.order_item_id) for r in good.collect()}
    assert found == {("unnamed.csv", 2, 5), ("open.csv", 2, 5), ("plain.csv", 2, 5)}
    reasons = {(r.source_file, r.source_line): r.reason for r in bad.collect()}
    assert reasons == {
        ("unnamed.csv", 3): "expected 57 fields, found 54",
        ("repeated.csv", 2): "repeated column: market",
        ("open.csv", 3): "quotes don't match",
    }


def test_only_quarantined_records_are_stored_with_their_text(spark, monkeypatch):
    # made-up extract: one good record, one with a bad number
    lines = [("f", 1, "order_item_id,market"), ("f", 2, "1,Europe"), ("f", 3, "x,Africa")]
    stored, store = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df: stored.append(store(df)) or stored[-1])
    schema = T.StructType([T.StructField("order_item_id", T.LongType()), T.StructField("market", T.StringType())])
    extract.parse_extract(spark.createDataFrame(lines, "file_name string, line_number bigint, line string"), schema)
    assert {(r.source_line, r.reason, r.record) for r in stored[-1].collect()} == {(2, None, None), (3, "bad value: order_item_id", "x,Africa")}
