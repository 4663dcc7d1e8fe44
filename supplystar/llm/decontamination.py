"""Words of documents that also stand in benchmark items.

The benchmark's windows (runs of ten words) are searched in the documents'
words with shift tables: a block is the last two words of the place where a
window could end. A block that no window holds lets the search skip ahead by
almost a whole window; otherwise the table says how far the next possible end
is. Where a window may end, its block selects the windows to compare word by
word. Windows of short items have a table for each length, so that they don't
shorten the skips of the others.

The benchmark is read in blocks of bounded size, and the documents pass all of
them in one stage without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from supplystar.llm.scratch import checkpointed
from supplystar.llm.words import LOWER, small_batches

# After lower-casing, words are runs of digits, letters a-z and bytes of other scripts.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in LOWER)
# Bytes of benchmark text sent to the executors at once.
BLOCK_BYTES = 32 << 20
RESULTS = ("n_words", "n_hit", "items")


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class WindowSearch:
    """Shift tables of all windows of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block : end]
            self.shifts[block] = min(self.shifts.get(block, self.skip), self.length - end)
        self.ending[window[-self.block :]].setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(first word, items) of each occurrence."""
        at, shifts, skip, block = self.length, self.shifts, self.skip, self.block
        while at <= len(words):
            last = tuple(words[at - block : at])
            shift = shifts.get(last, skip)
            if not shift:
                window = tuple(words[at - self.length : at])
                if window in (same := self.ending[last]):
                    yield at - self.length, same[window]
                shift = 1
            at += shift


def searches(items: list[tuple], window: int) -> list[WindowSearch]:
    """One search for each length of window that the items have."""
    by_length: dict[int, WindowSearch] = {}
    for item, text in items:
        words = tuple(plain_words(text))
        size = min(window, len(words))
        if size:
            search = by_length.setdefault(size, WindowSearch(size))
            for i in range(len(words) - size + 1):
                search.add(words[i : i + size], item)
    return list(by_length.values())


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The items as lists of bounded size, each fetched by its own small job."""
    rows = items.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = 1 + int(2 * size // BLOCK_BYTES)
    if blocks == 1:
        yield [tuple(r) for r in rows.collect()]
        return
    dealt = checkpointed(rows.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))))
    for block in range(blocks):
        yield [tuple(r) for r in dealt.where(F.col("block") == block).select("item", "text").toLocalIterator()]


def _marker(found, window: int, text_col: str):
    """Add the spans of hit words and the items found to each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = found.value
        for batch in small_batches(batches):
            spans, items = batch["__spans"].to_pylist(), batch["__items"].to_pylist()
            for row, text in enumerate(batch[text_col].to_pylist()):
                words = plain_words(text)
                for search in tables:
                    for first, names in search.find(words):
                        spans[row] += [first, first + search.length]
                        items[row] = sorted({*items[row], *(n for n in names if n is not None)})
            yield batch.set_column(batch.schema.get_field_index("__spans"), "__spans", pa.array(spans, pa.list_(pa.int64()))).set_column(
                batch.schema.get_field_index("__items"), "__items", pa.array(items, pa.list_(pa.string()))
            )

    return run


def _summary(text_col: str):
    """Count the words that the spans cover."""

    def covered(spans: list[int]) -> int:
        total = end = 0
        for first, last in sorted(zip(spans[::2], spans[1::2], strict=True)):
            total += max(0, last - max(first, end))
            end = max(end, last)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names = [n for n in batch.schema.names if n not in ("__spans", "__items")]
            n_words = pa.array([len(plain_words(t)) for t in batch[text_col].to_pylist()], pa.int64())
            n_hit = pa.array([covered(s) for s in batch["__spans"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), n_words, n_hit, batch["__items"]], [*names, *RESULTS])

    return run


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The documents with n_words, n_hit and items.

    A window is ``window`` consecutive words of an item, or all words of an
    item that has fewer. ``n_hit`` counts a document's words inside any
    occurrence of a window; ``items`` lists the items found, sorted as strings.
    Letters A-Z match a-z; everything but letters, digits and non-ASCII
    characters separates words. Null texts have no words. An item without an id
    still marks words but isn't listed. Columns of ``docs`` with the names of
    the results are replaced; all others are passed on.
    """
    sc = docs.sparkSession.sparkContext
    kept = docs.drop(*RESULTS)
    marked = kept.select(
        "*", F.array().cast("array<bigint>").alias("__spans"), F.array().cast("array<string>").alias("__items")
    )
    schema = marked.schema
    for block in _item_blocks(benchmark, item_col, item_text_col):
        marked = marked.mapInArrow(_marker(sc.broadcast(searches(block, window)), window, text_col), schema)
    results = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType()))]
    return marked.mapInArrow(_summary(text_col), StructType([*kept.schema.fields, *results]))
