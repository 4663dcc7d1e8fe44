"""Files landing in a watched folder."""

from supplystar.streaming.extract_watch import file_lines, read_extract_files


def test_lines_of_a_file_in_several_splits_keep_their_numbers(spark, tmp_path):
    lines = {name: [f"{name} {i} " + "x" * (i % 50) for i in range(3000)] for name in ("a.csv", "b.csv")}
    lines["a.csv"][7] = ""
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes("\n".join(lines["a.csv"]).encode())
    (tmp_path / "in/b.csv").write_bytes("".join(f"{x}\r\n" for x in lines["b.csv"]).encode())
    found, splits = [], []

    def take(batch, _):
        splits.append(batch.select("file_path", "split").distinct().count())
        found.extend(map(tuple, file_lines(batch).collect()))

    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        stream = read_extract_files(spark, str(tmp_path / "in")).writeStream.foreachBatch(take)
        stream.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sum(splits) > 4
    assert sorted(found) == sorted((name, i + 1, line) for name, rows in lines.items() for i, line in enumerate(rows))
