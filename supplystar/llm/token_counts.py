"""Token counts of texts under a byte-pair vocabulary with word ends.

Each piece of text (word, digit or run of signs) starts as one symbol per
byte. The adjacent pair with the lowest merge rank is taken from a heap and
merged in a linked list of symbols, until no pair has a rank. The number of
tokens is the number of symbols minus the number of merges; no token id is
looked up. Counts of pieces are kept per Python worker, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEPT_PIECES = 1_000_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves; the others take the characters from
    256 on, in byte order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when every ranked pair has been merged, lowest rank first."""
    n = left = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)) if p in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        left -= 1
        k = after[i] = after[j]
        after[j] = n
        if k < n:
            before[k] = i
            if (new := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[new], i, new))
        if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[new], h, new))
    return left


class PieceCounts(dict):
    """Tokens of each piece, counted when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int], word_end: str):
        super().__init__()
        self.ranks, self.word_end, self.letters = ranks, word_end, byte_letters()

    def __missing__(self, piece: str) -> int:
        symbols = [self.letters[b] for b in piece.encode()]
        symbols[-1] += self.word_end
        count = merged_length(symbols, self.ranks)
        if len(self) >= KEPT_PIECES:
            self.clear()
        self[piece] = count
        return count


class TokenCounter:
    """Counts tokens as a tokenizer file of this kind defines them.

    The file's settings that matter here are read from it: the merges, the
    word-end mark, the special strings and the pattern of pieces.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        merges = settings["model"]["merges"]
        self.pieces = PieceCounts(
            {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(merges)},
            settings["model"]["end_of_word_suffix"],
        )
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(split)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]))

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            # lower-case letter by letter: a capital sigma has one small form here
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.pieces.__getitem__, self.pattern.findall(part)))
        return total


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for each document's whole text.

    ``tokenizer`` is the path of the vocabulary file, which every executor can
    read. Special strings inside a text count as one token each; nothing is
    added at its ends. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer).count
        for batch in batches:
            tokens = pa.array([count(t) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], tokens], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
