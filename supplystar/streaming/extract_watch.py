"""Ingesting extract files as they land in a folder.

The folder is read with Structured Streaming's file source, which records in
its checkpoint which files it has taken, so each file is processed once even
across restarts. Files are read line by line, a large one in several splits.
Its lines are numbered from the number of lines in the splits before, then
parsed exactly as the batch reader parses extract lines. Each micro-batch appends
its rows and its quarantine under the batch's name, so a replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from supplystar.operators.ordering import checkpoint_folder
from supplystar.plans.staging import STAGING_SCHEMA
from supplystar.sources.extract import QUARANTINE_SCHEMA, parse_extract
from supplystar.sources.parts import PartTable

ROW_SCHEMA = T.StructType(
    [
        *STAGING_SCHEMA.fields,
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.LongType()),
    ]
)


def read_extract_files(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the files landing in ``landing``, as a stream of (file_name, file_path, split, line)."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"),
    )


def file_lines(batch: DataFrame) -> DataFrame:
    """(file_name, line_number, line) of one batch of the stream; a line ends with LF or CR LF."""
    checkpoint_folder(batch.sparkSession)
    # A split is read in order by one task, so its rows have consecutive ids. They are stored, as reading again may deal splits anew.
    rows = batch.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    splits = rows.groupBy("file_path", "split").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("file_path", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(F.broadcast(shifts), ["file_path", "split"]).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_number"), F.regexp_replace("line", r"\r$", "").alias("line")
    )


def start_extract_watch(files: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse every landed file into ``out/rows`` and ``out/quarantine``."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        part = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"
        good, bad = parse_extract(file_lines(batch))
        for rows, name, schema in ((good, "rows", ROW_SCHEMA), (bad, "quarantine", QUARANTINE_SCHEMA)):
            table = PartTable(spark, f"{out}/{name}", schema)
            table.append(rows, part)
            table.merge()

    writer = files.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """All rows ingested so far."""
    return PartTable(spark, f"{out}/rows", ROW_SCHEMA).read()


def quarantined_records(spark: SparkSession, out: str) -> DataFrame:
    return PartTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).read()
