"""Operators over documents against brute-force versions on small tables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_texts
from llm.texts import SCHEMA, make_documents, words_of
from supplystar.llm.decontamination import find_benchmark_words, plain_words
from supplystar.llm.language_model import score_texts, seat
from supplystar.llm.licenses import BAND, MIT_OPENING, TEMPLATES, LicenseIndex, align, scan_licenses
from supplystar.llm.mixing import mix_sources, sampled_copies
from supplystar.llm.near_duplicates import near_duplicates
from supplystar.llm.repeated_passages import remove_repeated_passages


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_are_cut_everywhere(docs):
    rows = [(r.doc_id, words_of(r.text)) for r in docs.collect()]
    places = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, words in rows:
        covered = {j for i in range(len(words) - 34) if places[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        expected[doc_id, len(words), len(covered), kept] += 1
    found = remove_repeated_passages(docs)
    assert Counter(tuple(r) for r in found.select("doc_id", "n_words", "n_removed", "kept_text").collect()) == expected
    assert sum(n for _, _, n, _ in expected) > 300
    assert set(docs.columns) <= set(found.columns)


def test_very_common_passages_are_cut_like_others(spark, monkeypatch):
    """Runs that travel as digests give the same result as runs in buckets."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"a{n} b{n} {passage} c{n} d{n}" for n in range(12)] + ["again " * 300, passage[:-4], None, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["doc_id", "n_words", "n_removed", "kept_text"]
    usual = sorted(map(tuple, remove_repeated_passages(docs).select(*columns).collect()))
    monkeypatch.setattr("supplystar.llm.repeated_passages.COMMON", 2)
    assert sorted(map(tuple, remove_repeated_passages(docs).select(*columns).collect())) == usual
    assert usual[0] == (0, 64, 60, "a0 b0 c0 d0")
    assert usual[12] == (12, 300, 300, "")
    assert usual[13][1:] == (59, 59, "")


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_are_linked_as_by_comparing_all(docs, width):
    def shingles(text):
        words = words_of((text or "").encode().lower().decode())
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = defaultdict(lambda: math.inf)
    for g, (doc_id, _) in zip(group, rows, strict=True):
        smallest[g] = min(smallest[g], math.inf if doc_id is None else doc_id)
    expected = Counter((doc_id, len(s), smallest[g]) for g, (doc_id, s) in zip(group, rows, strict=True))
    found = near_duplicates(docs, words=width).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in found) == expected
    filled = {g for g, (_, s) in zip(group, rows, strict=True) if s}
    assert len({(r.k1, r.k2) for r in found if r.chosen and r.n_shingles}) == len(filled)


def test_edited_copies_unlike_each_other_meet_through_their_original(spark):
    # made-up texts: each copy has 10 of 200 words replaced, so it resembles the original only
    rnd = random.Random(5)
    original = [f"w{i}" for i in range(200)]
    texts = [list(original) for _ in range(80)]
    for copy, text in enumerate(texts[:-1]):
        for i in rnd.sample(range(1, 199, 2), 10):
            text[i] = f"edit{copy}at{i}"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs, words=2).collect()} == {0}


def test_benchmark_words_are_found_as_by_comparing_all(spark, docs):
    long = next(r.text for r in docs.collect() if r.doc_id == 4)
    items = [(1, long), (2, "w1"), (3, "W2, w3"), (4, None), (5, ""), (6, "nowhere at all"), (None, "one"), (2, "w9 w8")]
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    found = find_benchmark_words(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == docs.count()
    for row in found:
        words, covered, names = plain_words(row.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    covered |= {*range(i, i + len(window))}
                    names |= {str(o) for o in owners if o is not None}
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(covered), sorted(names))


def test_short_benchmark_items_drop_only_documents_they_make_up(spark, tmp_path):
    long = "one two three four five six seven eight nine ten été"
    items = [(1, "yes"), (2, "Blue, whale!"), (3, long), (None, "forty two"), (5, None), (6, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = ["yes we saw it", "a blue whale is here", "one two three four five six", None, ""]
    dropped = ["Yes.", "the blue whale", f"so {long} and many more words " * 3, "forty two"]
    docs = spark.createDataFrame(list(enumerate(kept + dropped)), "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_benchmark_texts(spark, docs, str(tmp_path)).collect()) == list(range(len(kept)))


def test_mix_reaches_its_targets(docs):
    rows = sampled_copies(docs).collect()
    assert Counter(rows) == Counter(sampled_copies(docs.repartition(7)).collect())
    sizes = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in sizes) == pytest.approx(1.5 * sum(s for s, _ in sizes))
    taken = defaultdict(int)
    for r in rows:
        taken[r.source_size, r.target] += r.taken
        assert r.taken == r.copies * r.size <= 2 * r.size
    largest = max(r.size for r in rows)
    assert all(abs(taken[k] - k[1]) <= largest for k in sizes)
    assert mix_sources(docs).count() == sum(r.copies for r in rows)


def test_scores_of_single_words_are_exact_and_contexts_help(docs):
    rows = [(r.doc_id, [*words_of((r.text or "").encode().lower().decode()), None]) for r in docs.collect()]
    learnt = [w for doc_id, words in rows if doc_id is None or doc_id % 5 for w in words]
    counts = Counter(learnt)
    total = len(learnt) + 0.5 * (len(counts) + 1)
    expected = sorted(sum(math.log10((counts[w] + 0.5) / total) for w in words) for _, words in rows)
    found = score_texts(docs, held_out=F.col("doc_id") % 5 == 0).collect()
    assert sorted(r.base_score for r in found) == pytest.approx(expected)
    assert sorted(r.n_known for r in found) == sorted(sum(w in counts for w in words) for _, words in rows)
    assert {r.train_tokens for r in found} == {len(learnt)}
    assert all(r.score < 0 for r in found)


def test_rare_words_are_contexts_of_their_own(spark):
    """The words differ only before their common ending, and all are rarer than 1,100 others."""
    texts = [" ".join(f"w{i}" for i in range(1100))] * 12 + [f"first{i}xyz second{i}xyz" for i in range(30) for _ in range(6)]
    asked = ["first3xyz second3xyz", "first3xyz second8xyz"]
    docs = spark.createDataFrame(list(enumerate(texts + asked)), "doc_id long, text string")
    scores = {r.id: r.score for r in score_texts(docs, held_out=F.col("doc_id") >= len(texts)).where("held_out").collect()}
    assert scores[len(texts)] > scores[len(texts) + 1] + 1


def test_language_model_keeps_few_bytes_for_each_token(spark):
    """Made-up words, most of whose pairs are seen once: the case with the most to store."""
    random = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in random.integers(0, 20000, 400)) for _ in range(250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))

    def stored() -> int:
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored()
    score_texts(docs, held_out=F.lit(False))
    assert stored() - before < 20 * 250 * 401


def test_tables_follow_the_seating_rule():
    random = np.random.default_rng(0)
    customers, base = np.full(4000, 60), np.full(4000, 0.3)
    tables = seat(customers, np.full(4000, 5.0), base, random)

    def one_by_one():
        t = 1
        for seated in range(1, 60):
            new = (1 + 0.5 * (5 + t)) * 0.3
            t += random.random() * (seated - 0.5 * t + new) < new
        return t

    assert tables.mean() == pytest.approx(np.mean([one_by_one() for _ in range(4000)]), rel=0.03)


def test_license_notices(spark):
    texts = [
        "w1 w2 Released under the MIT License. w3",
        "licensed under the Apache software License, Version 2.0",
        "under the license of the moon",
        None,
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.id, r.license, r.first_word, r.end_word) for r in found] == [(0, "MIT", 2, 7), (1, "Apache-2.0", 0, 9)]


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License", "CC-BY-ND-3.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 7.", None),
        ("subject to the terms of the Mozilla Public License, v. 2.0. If a copy", "MPL-2.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("Released under the ISC License.", "ISC"),
        ("Released under the Moon License.", None),
        ("Licensed under the Apache License, Version 2", "Apache-2.0"),
        ("This project is licensed under the MIT License", "MIT"),
        ("Licensed under the MIT license", "MIT"),
        ("MIT License", "MIT"),
        ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("SPDX-License-Identifier: LGPL-3.0-only", "LGPL-3.0"),
        ("GNU General Public License v3", "GPL-3.0"),
        ("GNU Lesser General Public License v3", "LGPL-3.0"),
        ("released under the GNU General Public License (GPL) version 3", "GPL-3.0"),
    ],
)
def test_license_variants_are_told_apart(text, license):
    found = [name for name, *_ in LicenseIndex(TEMPLATES).scan(f"One two. {text} and more words")]
    assert found == ([license] if license else [])


def test_each_notice_is_its_own_license():
    index = LicenseIndex(TEMPLATES)
    assert [[name for name, *_ in index.scan(text)] for _, text in TEMPLATES] == [[name] for name, _ in TEMPLATES]


def test_adjacent_notices_give_a_row_each_and_whole_texts_one():
    index = LicenseIndex(TEMPLATES)
    assert [hit[2:] for hit in index.scan("Released under the MIT License. " * 3)] == [(0, 5), (5, 10), (10, 15)]
    for name, text in TEMPLATES:
        words = len(plain_words(text))
        assert index.scan(f"so {text} {text} so") == [(name, 1.0, 1, words + 1), (name, 1.0, words + 1, 2 * words + 1)], text


def test_alignment_matches_as_many_words_as_any_in_order():
    """Against the longest common subsequence, with a few words changed, added or left out."""
    rnd = np.random.default_rng(3)
    template = plain_words(MIT_OPENING)
    for _ in range(60):
        words = template[:]
        for _ in range(3):
            at = int(rnd.integers(len(words)))
            words[at : at + int(rnd.integers(2))] = [b"other"] * int(rnd.integers(2))
        longest = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
        for i, a in enumerate(template):
            for j, b in enumerate(words):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        assert align(template, [b""] * BAND + words + [b""] * BAND)[0] == longest[-1][-1]


def test_empty_tables(empty, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeated_passages(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    assert find_benchmark_words(empty, none).count() == 0
    assert mix_sources(empty).count() == 0
    assert score_texts(empty, held_out=F.lit(False)).count() == 0
    assert scan_licenses(empty).count() == 0


def test_sources_share_the_mix_by_weight_up_to_their_limits(spark):
    """Targets filled one by one: what a full source can't take is shared again among the others."""
    sizes = {None: 4000, "a": 1000, "b": 9000, "c": 100, "d": 0, "é": 2500}
    rows = [(i, "w " * (n // 20) or None, s) for s, n in sizes.items() for i in range(20)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = sorted((s for s in sizes if s), key=lambda s: s) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_sources, expected = 1.5 * sum(sizes.values()), set(order), {}
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        if not full:
            expected |= share
            break
        expected |= {s: 2.0 * sizes[s] for s in full}
        left, open_sources = left - sum(2 * sizes[s] for s in full), open_sources - full
    found = {(r.source_size, round(r.target, 6)) for r in sampled_copies(rows).collect()}
    assert found == {(sizes[s], round(t, 6)) for s, t in expected.items()}
