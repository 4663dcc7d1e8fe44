"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from supplystar.llm import spelling
from supplystar.llm.spelling import count_words, spelling_variants


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def by_comparing_all(counts: dict[str, int], times: int) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, rows = {}, []
    for word, n in words.items():
        others = sorted((-m, other) for other, m in words.items() if near(word, other))
        if others and -others[0][0] >= times * n:
            forms[word] = others[0][1]
        rows.append((word, len(others)))
    found = set()
    for word, n_near in rows:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.add((word, form, root, words[word], n_near, words.get(form)))
    return found


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]


@pytest.mark.parametrize("written_out", [64, 3])
def test_variants_are_those_found_by_comparing_all(spark, monkeypatch, written_out):
    """Both ways of writing rotations give the same; the words are made up."""
    monkeypatch.setattr(spelling, "WRITTEN_OUT", written_out)
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abé") for _ in range(rnd.randint(5, 8))) for _ in range(300)]
    words += ["letters", "leters", "lettters", "letterss", "lettres", "aaaaaa", "aaaaaaa", "aaaaaaaa", "x" * 200, "x" * 199]
    counts = {w: rnd.choice([4, 5, 6, 30, 31, 200, 1000, 6000]) for w in words}
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 50)]
    found = rows_of(spelling_variants(spark.createDataFrame(rows, "word string, n long"), times=5))
    expected = by_comparing_all(counts, 5)
    assert set(found) == expected and len(found) == len(expected)
    assert any(form and root != form for _, form, root, *_ in expected)


def test_words_are_counted_in_whole_texts(spark):
    long = "Été " * 400_000 + "end"
    texts = ["Naïve naïve-NAÏVE x1y", None, "", "12 !?", long, "straße STRASSE", "straße STRASSE"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in " ".join(t or "" for t in texts))
    assert dict(count_words(docs).collect()) == Counter(re.findall("[a-zÀ-ÿ]+", folded))


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "text string")
    assert rows_of(spelling_variants(count_words(empty))) == []
    with pytest.raises(ValueError):
        spelling_variants(count_words(empty), times=1)
