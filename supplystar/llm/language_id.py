"""Language identification by n-gram filters with one bit per language.

The common letter n-grams of each language are put into Bloom filters that
share one table: every position holds a mask with one bit per language, so the
masks at an n-gram's positions, combined by "and", name all languages that
have it. A text counts, for each language, its n-grams found there; the number
expected from false positives alone is taken off, and the language with the
largest share left is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from supplystar.llm.words import mix, small_batches

UNKNOWN = "und"
GRAM = 4
# The filter's positions, and the positions set for each n-gram.
POSITIONS = 1 << 21
HASHES = 3
# Labelled documents of each language that the filters learn from.
SAMPLE_PER_LANGUAGE = 2000
# An n-gram belongs to a language if it makes up this share of its n-grams;
# so no language has more than 100,000.
LEAST_SHARE = 1e-5
LETTERS_AT_ONCE = 1 << 20
_GRAM_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def gram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of a text's letters, in pieces of bounded size.

    Case is folded; each run of anything but letters is one blank, also before
    and after the text.
    """
    letters = "".join([c if c.isalpha() else " " for c in (text or "").lower()]) if text else ""
    letters = " " + " ".join(letters.split()) + " "
    if len(letters) < 3:
        return
    letters = letters.ljust(GRAM)
    for at in range(0, len(letters) - GRAM + 1, LETTERS_AT_ONCE):
        piece = letters[at : at + LETTERS_AT_ONCE + GRAM - 1]
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64)
        n = len(codes) - GRAM + 1
        yield mix(sum(codes[i : i + n] * _GRAM_FACTORS[i] for i in range(GRAM)))


def positions(grams: np.ndarray) -> list[np.ndarray]:
    """Each n-gram's positions in the filter, from separate bits of its hash."""
    bits = POSITIONS.bit_length() - 1
    return [((grams >> np.uint64(bits * i)) & np.uint64(POSITIONS - 1)).astype(np.int64) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    languages: list[str]
    # one row of positions for each eight languages
    masks: np.ndarray

    @classmethod
    def fit(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters from each language's own n-gram hashes."""
        languages = sorted(grams)
        masks = np.zeros(((len(languages) + 7) // 8, POSITIONS), np.uint8)
        for i, language in enumerate(languages):
            for at in positions(grams[language]):
                masks[i // 8][at] |= np.uint8(1 << i % 8)
        return cls(languages, masks)

    def __post_init__(self) -> None:
        set_bits = [(self.masks[i // 8] >> np.uint8(i % 8) & 1).mean() for i in range(len(self.languages))]
        self.chance = np.array(set_bits) ** HASHES
        self.bit_table = (np.arange(256)[:, None] >> np.arange(8)) & 1

    def shares(self, text: str | None) -> np.ndarray | None:
        """For each language, the share of the text's n-grams beyond chance; None without letters."""
        found, total = np.zeros(8 * len(self.masks)), 0
        for grams in gram_hashes(text):
            at = positions(grams)
            for row, mask in enumerate(self.masks):
                hits = mask[at[0]]
                for more in at[1:]:
                    hits = hits & mask[more]
                found[8 * row : 8 * row + 8] += np.bincount(hits, minlength=256) @ self.bit_table
            total += len(grams)
        if not total:
            return None
        return np.clip((found[: len(self.languages)] / total - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score); ties go to the first language by name."""
        shares = self.shares(text) if self.languages else None
        if shares is None:
            return UNKNOWN, 0.0
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _counted_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's n-grams of each language with their numbers."""
    for batch in batches:
        by_language: dict[str, list[np.ndarray]] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            by_language.setdefault(language, []).extend(gram_hashes(text))
        for language, parts in by_language.items():
            if parts:
                grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )


def fit_language_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn from up to ``SAMPLE_PER_LANGUAGE`` whole texts of each language.

    The sample is the distinct texts with the smallest hashes. Rows without text or
    language are left out. What comes back to the driver is bounded by
    ``LEAST_SHARE`` for each language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("turn"))
    # Only hashes are put in order; the texts up to each language's last one follow.
    first = Window.partitionBy("lang").orderBy("turn")
    turns = rows.select("lang", "turn").distinct().withColumn("n", F.row_number().over(first))
    last = turns.where(F.col("n") <= SAMPLE_PER_LANGUAGE).groupBy("lang").agg(F.max("turn").alias("last"))
    # one short row per language, as the filters themselves have
    sample = rows.join(F.broadcast(last), "lang").where("turn <= last").dropDuplicates(["lang", "turn"])
    spread = sample.select("lang", "text").repartition(sample.sparkSession.sparkContext.defaultParallelism)
    counted = spread.mapInArrow(_counted_grams, "lang string, gram bigint, n bigint")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.greatest(F.lit(1), F.col("total") * LEAST_SHARE))
    grams: dict[str, list[int]] = {}
    for row in common.select("lang", "gram").toLocalIterator():
        grams.setdefault(row["lang"], []).append(row["gram"])
    return LanguageFilters.fit({k: np.array(v, np.int64).view(np.uint64) for k, v in grams.items()})


def identify_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """The documents with lang_pred and score (0 to 1), from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0. Columns of
    ``docs`` with the names of the results are replaced; all others are passed on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for batch in small_batches(batches):
            found = [predict(t) for t in batch[text_col].to_pylist()]
            languages, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, languages, scores], [*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    results = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *results]))
