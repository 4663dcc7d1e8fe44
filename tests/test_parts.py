"""Tables that grow by appends: replays, stops and merges."""

import pytest
from pyspark.sql import types as T

from supplystar.sources.parts import PartTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def rows_of(table):
    return sorted(map(tuple, table.read().collect()))


def test_an_append_is_seen_whole_once_or_not_at_all(spark, tmp_path, monkeypatch):
    table = PartTable(spark, str(tmp_path / "t"), SCHEMA)
    assert rows_of(table) == [] and not table.merge()
    one = spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA)
    table.append(one, "batch-1")
    table.append(one, "batch-1")
    assert rows_of(table) == [(1, "a"), (1, "a")]

    def stop(*_, **__):
        raise KeyboardInterrupt

    # Stopped after the rows were written and before the log names them.
    two = spark.createDataFrame([(2, "b")], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(spark, "createDataFrame", stop)
        table.append(two, "batch-2")
    assert rows_of(table) == [(1, "a"), (1, "a")]
    table.append(two, "batch-2")
    assert rows_of(table) == [(1, "a"), (1, "a"), (2, "b")]


def test_merged_parts_keep_their_rows_and_names(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "t"), SCHEMA, partition_by=("v",))
    for k in range(5):
        table.append(spark.createDataFrame([(k // 2, "x"), (k, None)], SCHEMA), f"batch-{k}")
    expected = {tuple(r) for r in table.read().collect()}
    while table.merge(lambda rows: rows.distinct(), parts=2):
        pass
    assert len(table.parts()) == 2 and len(table.unread()) == 6
    assert {tuple(r) for r in table.read().collect()} == expected
    table.append(spark.createDataFrame([(9, "x")], SCHEMA), "batch-0")
    assert {tuple(r) for r in table.read().collect()} == expected
