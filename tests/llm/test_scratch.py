"""Steps of an operator leave their tables behind, not the files they were shuffled through."""

import time

import pytest
from pyspark.sql import functions as F

from supplystar.llm.scratch import CLEANUP, Scratch, checkpointed


def shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


@pytest.mark.parametrize("step", [lambda df: Scratch(df.sparkSession, "counts").keep(df, "counts"), checkpointed])
def test_a_step_removes_its_shuffle_files(spark, step):
    counts = spark.range(10000).groupBy((F.col("id") % 100).alias("k")).count()
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP)
    made = step(counts)
    for _ in range(100):  # they go shortly after the step
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(CLEANUP) == setting
    assert made.count() == 100
