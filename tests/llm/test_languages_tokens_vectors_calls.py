"""Languages, token counts, vector search and tool calls on small tables."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.texts import make_documents
from supplystar.llm.components import connected_components
from supplystar.llm.language_id import fit_language_filters, identify_languages
from supplystar.llm.nearest_vectors import nearest_vectors
from supplystar.llm.token_counts import count_tokens, counter
from supplystar.llm.tool_calls import link_tool_calls


def test_languages_of_texts_not_learnt_from(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).withColumn("held_out", F.col("doc_id") % 3 == 0)
    filters = fit_language_filters(docs.where("not held_out"))
    found = identify_languages(docs, filters).where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_or_labels(spark):
    docs = spark.createDataFrame([(None, "en"), ("", "en"), ("12 !?", "en"), ("hello there", "en")], "text string, lang string")
    found = identify_languages(docs, fit_language_filters(docs)).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en"]
    unlabelled = fit_language_filters(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_languages(docs, unlabelled).collect()} == {"und"}


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_librarys(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    docs = make_documents(spark)
    found = count_tokens(docs, tokenizer).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted(r.n_tokens for r in found) == sorted(len(library.encode(t, add_special_tokens=False).ids) for t in texts)
    rnd = random.Random(2)
    letters = "aAbtheEé'sİΣσ 日本　\n09!?<|endoftext|>"
    for _ in range(500):
        text = "".join(rnd.choice(letters) for _ in range(30)) + rnd.choice(["", "<|endoftext|>", "<|startoftext|>x"])
        assert counter(tokenizer).count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_factor_one_finds_the_nearest_vectors(spark):
    rnd = np.random.default_rng(1)
    vectors = rnd.normal(size=(900, 8))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # made-up vectors that can't take part, and a repeated row
    odd = [(1000, None), (1010, [0.0] * 8), (1020, [None] * 8), (1030, [float("nan")] * 8), (None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5, factor=1.0).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for query in range(10, 900, 10):
        cosines = np.round(units @ units[query], 12)
        expected = [i for i in np.lexsort((np.arange(900), -cosines)) if i != query][:5]
        got = sorted((r.rank, r.id) for r in found if r.query_id == query)
        if 0 not in expected:  # row 0 stands there twice
            assert [i for _, i in got] == expected
    own = [r for r in found if r.query_id == 0 and r.rank == 1]
    assert [r.id for r in own] == [0, 0]


def test_equal_scores_go_to_the_smallest_ids(spark):
    """Different vectors with one cosine to the query, far more than are asked for."""
    rnd = np.random.default_rng(5)
    signs = np.where(rnd.random((700, 12)) < 0.5, -1.0, 1.0)
    vectors = np.hstack([np.full((700, 1), 2.0), signs]) * 2.0 ** rnd.integers(-3, 4, 700)[:, None]
    order = rnd.permutation(700)
    rows = [(int(i) + 1, vectors[i].tolist()) for i in order] + [(0, [1.0] + [0.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 0, k=5).collect()
    assert sorted((r.rank, r.id) for r in found) == [(i, i) for i in range(1, 6)]
    assert {r.score for r in found} == {0.5}


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_tool_calls(spark):
    # calls, results and declarations made up for the test
    calls = [
        (1, "a", 1, "find", '{"q": "x", "n": {"z": 1, "b": 2}}', None), (1, "b", 2, "find", '{"q": 3}', "a"),
        (1, "c", 3, "find", "no json", "b"), (1, "d", 4, "find", None, "e"), (1, "e", 5, "other", "{}", "d"),
        (1, "a", 9, "find", "{}", None), (None, "x", 1, "find", "{}", None), (2, "a", 1, "find", '{"q": "y", "w": 1}', "zz"),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string, uses string")
    results = spark.createDataFrame(
        [(1, "a", 2, "found"), (1, "a", 3, "later"), (9, "a", 1, "no call")], "conv_id long, call_id string, turn long, content string"
    )
    schemas = spark.createDataFrame(
        [("find", "q", "string", True), ("find", "n", "object", None)], "tool string, parameter string, type string, required boolean"
    )
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.level for k, r in found.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None, (2, "a"): 0}
    assert found[1, "a"].message == '{"arguments":{"n":{"b":2,"z":1},"q":"x"},"id":"a","name":"find","result":"found"}'
    assert found[1, "a"].faults == [] and found[1, "a"].answered and not found[1, "b"].answered
    assert found[1, "b"].faults == ["type of q"]
    assert found[1, "c"].faults == ["not a JSON object"]
    assert found[1, "d"].faults == ["missing q"]
    assert found[1, "e"].faults == ["unknown tool"]
    assert found[2, "a"].faults == ["unknown w"]
    assert json.loads(found[1, "c"].message)["arguments"] == "no json"
    assert json.loads(found[1, "d"].message)["arguments"] == {}


def test_tool_arguments_of_any_name_and_kind(spark):
    """Arguments and declarations are made up for the test."""
    names = ["it's", "a.b", "$['x']", 'quo"te', "", "été"]
    texts = [json.dumps(dict.fromkeys(names, 1)), json.dumps({n: "1" for n in names}), '{"a":1,"a":2}', "[1]", "3", '{"it\'s": null}', "", "{"]
    calls = spark.createDataFrame(
        [(1, str(i), i, "t", t, None) for i, t in enumerate(texts)],
        "conv_id long, call_id string, turn long, tool string, arguments string, uses string",
    )
    schemas = spark.createDataFrame([("t", n, "integer", False) for n in names], "tool string, parameter string, type string, required boolean")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    found = {int(r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert found[0].faults == [] and found[1].faults == sorted(f"type of {n}" for n in names)
    assert [found[i].faults for i in (2, 3, 4, 6)] == [["not a JSON object"]] * 4 and found[5].faults == ["type of it's"]
    written = {i: json.loads(r.message)["arguments"] for i, r in found.items()}
    assert written[0] == json.loads(texts[0]) and [written[i] for i in (2, 3, 4, 6)] == ['{"a":1,"a":2}', [1], 3, ""]
