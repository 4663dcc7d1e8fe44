"""Words of a text as NumPy arrays: byte spans, 64-bit hashes, sliding windows.

Texts arrive as UTF-8 bytes. All hashes are pure functions of the bytes, so
every task of every run computes the same values. Sums wrap modulo 2**64.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of bytes other than ASCII white space.
WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_WORD = np.array([b not in WHITE_SPACE for b in range(256)])
SPACE = re.compile(b"[\x09-\x0d\x20]")
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, 5 modulo 8
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240501).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_CODES_LOWER = _CODES[np.frombuffer(LOWER, np.uint8)]
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1; the longest table asked for is kept."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all bits depend on all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values times rising powers, with a leading zero."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=out[1:])
    return out


def word_blocks(text: bytes) -> Iterator[bytes]:
    """Cut a text between words into blocks of about a megabyte."""
    at = 0
    while at < len(text):
        end = at + BLOCK_BYTES
        if end < len(text):
            found = SPACE.search(text, end)
            end = found.start() if found else len(text)
        yield text[at:end]
        at = end


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of each word and the byte after it."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = IS_WORD[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, in text order; ``lower`` folds A-Z first."""
    codes, out = _CODES_LOWER if lower else _CODES, []
    for block in word_blocks(text):
        raw = np.frombuffer(block, np.uint8)
        starts, ends = word_spans(raw)
        sums = _sums(codes[raw])
        out.append(mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(raw))[starts]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def word_endings(text: bytes) -> np.ndarray:
    """The last three bytes of each word, with A-Z folded, as one number; shorter words whole."""
    out = []
    for block in word_blocks(text):
        raw = np.frombuffer(block.translate(LOWER), np.uint8).astype(np.int64)
        starts, ends = word_spans(raw)
        back = [np.where(ends - i >= starts, raw[ends - i], 0) for i in (1, 2, 3)]
        out.append(back[0] << 16 | back[1] << 8 | back[2])
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _sums(hashes)
    return mix((sums[width:] - sums[:n]) * powers(_BASE_INVERSE, n))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's ``width``-word shingles.

    A text of fewer words gives its whole sequence as one shingle, a text
    without words the empty set.
    """
    words = word_hashes(text, lower=True)
    return np.unique(sliding_hashes(words, min(width, len(words)))) if len(words) else words


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that fewer texts are unpacked at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(column: str | Column) -> Column:
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def row_key(*columns: str | Column, names: tuple[str, str] = ("__k1", "__k2")) -> list[Column]:
    """Two 64-bit hashes of a row's content: equal only for rows equal in these columns."""
    return [F.xxhash64(F.lit(seed), *columns).alias(name) for seed, name in enumerate(names)]
