"""Jobs over the tables of a text corpus: each takes a session and the input folder.

``documents`` has doc_id, text, lang and source; ``benchmark`` has item_id and
text; ``embeddings`` has vec_id and embedding; ``labels`` has doc_id and quality.
Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar.llm.decontamination import find_benchmark_words
from supplystar.llm.language_id import fit_language_filters, identify_languages
from supplystar.llm.language_model import score_texts
from supplystar.llm.licenses import scan_licenses
from supplystar.llm.mixing import sampled_copies
from supplystar.llm.near_duplicates import near_duplicates
from supplystar.llm.nearest_vectors import nearest_vectors
from supplystar.llm.quality import fit_quality_model, score_quality
from supplystar.llm.repeated_passages import remove_repeated_passages
from supplystar.llm.token_counts import count_tokens
from supplystar.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", spread_rows=False)


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mix = sampled_copies(documents(spark, folder))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(documents(spark, folder), tokenizer, limit=2048)
    return counts.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages of 35 words that occur elsewhere are removed."""
    cleaned = remove_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents, with their places."""
    return scan_licenses(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model that learns from four of five documents."""
    return score_texts(documents(spark, folder), held_out=fold(5) == 1).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    table = read_table(spark, folder, "embeddings", spread_rows=False)
    return nearest_vectors(table, asks=F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that also stand in benchmark items."""
    items = read_table(spark, folder, "benchmark", spread_rows=False)
    found = find_benchmark_words(documents(spark, folder).select("doc_id", "text"), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three of four labelled documents."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"))
    filters = fit_language_filters(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), filters).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word pairs agree by at least four fifths."""
    groups = near_duplicates(documents(spark, folder), words=2, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learnt from two of three labelled documents."""
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    docs = documents(spark, folder).select("doc_id", "text")
    labels = read_table(spark, folder, "labels", spread_rows=False).where(~held_out)
    scores = score_quality(docs, fit_quality_model(docs, labels)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
