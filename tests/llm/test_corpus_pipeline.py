"""The stages of the corpus preparation, one by one and together, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "ing", "ow", "sh", "and"], "fr": ["eau", "ré", "ou", "çon", "elle"]}


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", usual)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two languages; exact and near copies; a shared passage; a benchmark text; odd rows."""
    rnd = random.Random(6)

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randint(1, 4))) for _ in range(n))

    rows = []
    for i in range(120):
        lang = "fr" if i % 3 == 0 else "en"
        rows.append([i, text(lang, 80), lang if i % 5 else None, f"s{i % 4}"])
    passage, item = text("en", 60), text("en", 30)
    rows[1][1] += " " + passage
    rows[2][1] += " " + passage
    rows[4][1] = f"{rows[4][1]} {item} tail"
    rows += [[200, rows[5][1], "en", "s1"], [201, rows[7][1] + " more", "en", "s2"], [200, rows[5][1], "en", "s3"]]
    rows += [[202, None, None, None], [203, "", "en", "s0"], [204, "12 345 !?", "en", "s0"]]
    path = tmp_path_factory.mktemp("corpus")
    table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    table.repartition(3).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path), passage


def kept(spark, stage, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return found.collect()


def test_each_stage_on_its_own(spark, folder):
    path, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    every = Counter(r.doc_id for r in docs.collect())

    ids = Counter(r.doc_id for r in kept(spark, pipeline.keep_known_languages, docs, path))
    assert every - ids == Counter([202, 203, 204])

    rows = kept(spark, pipeline.keep_one_of_near_duplicates, docs, path)
    assert every - Counter(r.doc_id for r in rows) == Counter([200, 200, 201])
    again = kept(spark, pipeline.keep_one_of_near_duplicates, docs.repartition(7), path)
    assert Counter(rows) == Counter(again)

    texts = {r.doc_id: r for r in kept(spark, pipeline.cut_repeated_passages, docs.where("doc_id < 120 and doc_id not in (5, 7)"), path)}
    assert len(texts) == 118 and all(r.n_chars == len(r.text) for r in texts.values())
    assert not any(passage in texts[i].text for i in (1, 2)) and passage in docs.where("doc_id = 1").first().text
    assert texts[3] == docs.where("doc_id = 3").first()

    ids = Counter(r.doc_id for r in kept(spark, pipeline.drop_benchmark_texts, docs, path))
    assert every - ids == Counter([4])

    words = sum(len((r.text or "").split()) for r in kept(spark, pipeline.mix_by_weight, docs, path))
    assert words == pytest.approx(1.5 * sum(len((r.text or "").split()) for r in docs.collect()), rel=0.05)


def test_all_stages_together(spark, folder):
    path, passage = folder
    rows = pipeline.run(spark, path).collect()
    ids = {r.doc_id for r in rows}
    assert ids <= {*range(120)} - {4} and len(ids) > 60
    assert not any(passage in r.text for r in rows)


def test_no_documents(spark, folder):
    path, _ = folder
    empty = spark.createDataFrame([], SCHEMA)
    assert all(stage(spark, empty, path).count() == 0 for _, stage in pipeline.STAGES)
