"""Small document tables, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, k1 long, size string, n_words int"


def make_documents(spark, n: int = 60, seed: int = 5):
    """Documents of common and rare words, with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["The", "of,", "été", "日本"]
    passage = " ".join(rnd.choice(words) for _ in range(60))
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 150))) for _ in range(n)]
    for i in range(0, 20, 4):
        texts[i] += "\n" + passage + "\t tail"
    texts += [texts[1], texts[1], texts[2].upper(), texts[3].replace("w1 ", "w2 ")]
    texts += [t.rsplit(" ", 2)[0] for t in texts[:10]]
    texts += [None, "", " \n\t ", "one", "a b " * 60, "x" * 5000, "12 34 !?"]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 7, "x", None) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (5, "another text with a used id", None, "s1", 1, "", 3), (None, texts[7], "en", "s0", 1, "", 3)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
