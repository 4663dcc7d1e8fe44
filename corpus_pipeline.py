"""Preparation of a training corpus from a table of documents.

``run`` applies the stages in turn. Each stage takes all that its predecessor
kept and is written before the next one starts, so a lost executor repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar.llm.decontamination import find_benchmark_words
from supplystar.llm.language_id import UNKNOWN, fit_language_filters, identify_languages
from supplystar.llm.mixing import mix_sources
from supplystar.llm.near_duplicates import near_duplicates
from supplystar.llm.repeated_passages import remove_repeated_passages
from supplystar.llm.scratch import Scratch
from supplystar.llm.words import row_key
from supplystar.sources.tables import read_table

# Share of a text's letter groups that its language must know.
LEAST_LANGUAGE_SCORE = 0.2
# Consecutive words of a benchmark item that give a document away.
WINDOW = 10


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that ``lang`` names.

    Without any labelled document there is nothing to judge by, and all stay.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return identify_languages(docs, filters).where(known).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles, the one with the smallest id."""
    chosen = near_duplicates(docs).where("chosen").select(F.col("k1").alias("__k1"), F.col("k2").alias("__k2"))
    found = docs.select("*", *row_key("doc_id", "text")).join(chosen.distinct(), ["__k1", "__k2"])
    # rows with one id and text may differ elsewhere; reruns keep the same one
    one = F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns))
    return found.groupBy("__k1", "__k2").agg(one.alias("row")).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go."""
    cut = F.col("n_removed") > 0
    cleaned = remove_repeated_passages(docs).where(~cut | (F.col("n_removed") < F.col("n_words")))
    changed = {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumns(changed).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    An item of fewer words is common speech inside a longer text. It counts only
    where it is more than half of the document.
    """
    words = F.size(F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
    # Named by their length, items found tell how many words of them matched at once.
    benchmark = read_table(spark, folder, "benchmark", spread_rows=False).select(F.least(words, F.lit(WINDOW)).alias("item_id"), "text")
    found = find_benchmark_words(docs, benchmark, window=WINDOW)
    leaked = F.exists("items", lambda n: (n.cast("int") == WINDOW) | (2 * n.cast("int") > F.col("n_words")))
    return found.where(~leaked).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark texts", drop_benchmark_texts),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus of the folder's ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, folder, "documents", spread_rows=False)
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
