"""Spelling variants of a corpus's words, found with permuterm rotations.

A word with its end marked is written in all its rotations. Two words that
differ in one replaced letter then have rotations that are equal up to their
last letter, and a word that lacks one letter of another is such a beginning
itself. So each rotation is sorted by what stands before its last letter, and
one pass over the sorted rotations meets all near words side by side. A group
holds one word for each letter of the alphabet and one without, however large
the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplystar.llm.scratch import Scratch
from supplystar.llm.words import LOWER, small_batches, text_bytes, word_blocks

LETTERS = re.compile("[a-zÀ-ÿ]+")
END = "\0"
# Distinct words that a task counts before it passes them on.
COUNTED = 500_000
# Rotations of longer words stand as digests of their two parts, as writing them out takes the length squared.
WRITTEN_OUT = 64


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in small_batches(batches):
        for text in batch["text"]:
            for block in word_blocks(text.as_py()):
                counts.update(LETTERS.findall(block.translate(LOWER).decode()))
            if len(counts) >= COUNTED:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    if counts:
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): the runs of letters in whole texts, with A-Z folded, and how often each occurs.

    Null and empty texts have no words; repeated rows count each time.
    """
    counts = docs.select(text_bytes(text_col).alias("text")).mapInArrow(_counts, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _part_digests(letters: str) -> list[bytes]:
    """Digests of the first 0, 1, 2, ... letters."""
    state = blake2b(digest_size=16)
    digests = [state.digest()]
    for letter in letters:
        state.update(letter.encode("utf-32-le"))
        digests.append(state.digest())
    return digests


def rotations(word: str) -> Iterator[tuple[bytes, bool, bool]]:
    """(rotation, whole, counts) for all rotations of a word, whole and without their last letter.

    Where a letter repeats its predecessor, leaving out either gives the same
    word; only the first ``counts`` towards the words that lack a letter.
    """
    size = len(word)
    if size <= WRITTEN_OUT:
        turned = (word + END + word).encode("utf-32-le")
        parts = [turned[4 * i : 4 * (i + size + 1)] for i in range(size + 1)]
        skipped = [turned[4 * (i + 1) : 4 * (i + size + 1)] for i in range(size)]
    else:
        before, after = _part_digests(word), _part_digests(word[::-1])[::-1]
        parts = [after[i] + before[i] for i in range(size + 1)]
        skipped = [after[i + 1] + before[i] for i in range(size)]
    for part in parts:
        yield part, True, False
    for i, part in enumerate(skipped):
        yield part, False, i == 0 or word[i] != word[i - 1]


def _rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["rotation", "whole", "counts", "place"]
    for batch in small_batches(batches):
        rows = []
        for place, word in zip(batch["place"].to_pylist(), batch["word"].to_pylist(), strict=True):
            for row in rotations(word):
                rows.append((*row, place))
                if len(rows) == 50_000:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)))
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)))


def _near_words(words: DataFrame) -> DataFrame:
    """(place, n_near, best): how many words are near each word, and the place of the first."""
    turned = words.select("place", "word").mapInArrow(_rotated, "rotation binary, whole boolean, counts boolean, place bigint")
    group = Window.partitionBy("rotation")
    ordered = group.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = turned.select(
        "place", "whole", "counts",
        F.min("place").over(ordered).alias("first"), F.nth_value("place", 2).over(ordered).alias("second"),
        F.count_if(~F.col("whole")).over(ordered).alias("skipped"), F.count_if("counts").over(ordered).alias("counted"),
        F.bool_or("whole").over(ordered).alias("with_whole"),
    ).where("second is not null")
    longer = F.when(F.col("with_whole") & F.col("counts"), 1).otherwise(0)
    near = F.when(F.col("whole"), F.col("counted")).otherwise(F.col("skipped") - 1 + longer)
    other = F.when(F.col("place") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return met.groupBy("place").agg(F.sum(near).alias("n_near"), F.min(other).alias("best"))


def spelling_variants(words: DataFrame, times: int = 5, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of ``words(word, n)``.

    Words with fewer than ``least_letters`` code points or ``least_count``
    occurrences are left out, as are null words; rows of one word are summed.
    Two words are near if one inserted, deleted or replaced code point turns
    one into the other. ``n_near`` counts a word's near words. ``form`` is the
    most frequent of them (of equally frequent ones the first in code-point
    order) if it occurs at least ``times`` as often as the word, else null.
    ``root`` follows forms to their end; a word without a form is its own root.
    """
    if times < 2:
        raise ValueError("times must be 2 at least, so that forms lead to ever more frequent words")
    scratch = Scratch(words.sparkSession, "spelling")
    counted = words.where("word is not null").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    counted = counted.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))
    # Places follow frequency, then the word, so the smallest place is the best form.
    placed = scratch.keep(counted.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("place"), "*"), "words")
    form = placed.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = placed.join(_near_words(placed), "place", "left").join(form, "best", "left")
    has_form = F.col("form_n") >= times * F.col("n")
    found = scratch.keep(
        near.select(
            "place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            *[F.when(has_form, F.col(c)).alias(c) for c in ("best", "form", "form_n")],
        ),
        "forms",
    )
    roots = _roots(scratch, found, times, least_count)
    root_words = placed.select(F.col("place").alias("end"), F.col("word").alias("root"))
    rooted = found.join(roots.join(root_words, "end"), "place", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(scratch: Scratch, found: DataFrame, times: int, least_count: int) -> DataFrame:
    """(place, end) of the words with a form: each round doubles the forms followed."""
    most = found.agg(F.max("n")).first()[0] or 1
    longest = max(1, int(math.log(max(1, most / least_count), times)) + 1)
    roots = found.where("best is not null").select("place", F.col("best").alias("end"))
    for turn in range(math.ceil(math.log2(longest))):
        onward = roots.select(F.col("place").alias("end"), F.col("end").alias("further"))
        roots = roots.join(onward, "end", "left").select("place", F.coalesce("further", "end").alias("end"))
        roots = scratch.keep(roots, f"roots-{turn}")
    return roots
