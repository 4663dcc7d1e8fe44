"""Input tables are dealt over the tasks that work on their rows."""

from pyspark.sql import functions as F

from supplystar.sources.tables import read_table


def test_rows_of_one_row_group_are_spread_though_the_file_has_many_splits(spark, tmp_path):
    rows = spark.range(20000).select("id", (F.col("id") % 7).alias("n"), F.lit(None).cast("string").alias("note"))
    rows.coalesce(1).write.parquet(str(tmp_path / "items"))
    sizes = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        slots = spark.sparkContext.defaultParallelism
        assert spark.read.parquet(str(tmp_path / "items")).rdd.getNumPartitions() >= slots
        found = read_table(spark, str(tmp_path), "items")
        parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert len(parts) == slots and max(parts) * slots < 2 * 20000
        assert found.columns == rows.columns
        assert sorted(found.select("id", "n").collect()) == [(i, i % 7) for i in range(20000)]
    finally:
        for name in sizes:
            spark.conf.unset(name)
