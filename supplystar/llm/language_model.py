"""A hierarchical Pitman-Yor language model, learnt and applied with Spark.

Words are dishes, contexts are restaurants, and tokens are their customers:

* every word of the training texts names a restaurant in which the tokens after
  it are served;
* a new dish there is drawn in two steps, first its group, then the word. The
  most frequent words are groups of their own, all others are grouped by their
  ending. The group comes from a restaurant named by the context's group; all
  of these share one parent, whose own base is uniform;
* the word comes from the restaurant of its ending; one of its dishes stands
  for all words not seen in training.

Seating is sampled by Gibbs sweeps: in each restaurant, the customers of one
dish leave and are seated again, each at a new table with the Chinese-restaurant
probability given all other tables and the parent. The sweeps after the first
ones are averaged. Groups and endings are served first; their customers are the
different pairs of words, one table each. Then the restaurants of the words are
seated with these as their parents.

The group model is bounded and known to every task, and so are the numbers of
the most frequent words. Pairs of words grow with the corpus. They travel in
blocks, in which each word stands once before the words it meets and most words
are two-byte numbers; sums return to the documents. A restaurant is seated in one
task, which holds a few numbers for each of its different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplystar.llm.scratch import Scratch
from supplystar.llm.words import mix, text_bytes, word_endings, word_hashes

FREQUENT_WORDS, ENDINGS = 1023, 1024
# the end of a text is a group of its own, and the context of the first word
GROUPS = FREQUENT_WORDS + 1 + ENDINGS
END = FREQUENT_WORDS
END_WORD = np.uint64(1)
# Words below NUMBERED are numbers of frequent words, those from OTHER on are hashes.
# Between them, FOLLOWS + c says that frequent word c comes before the pair's first word.
OTHER = 0xFFFF
NUMBERED = FOLLOWS = OTHER - FREQUENT_WORDS - 1
BLOCK_BYTES, BLOCK_TEXTS = 12_000_000, 1 << 14
PART_TOKENS, LEAST_PARTS = 1 << 22, 48
DISCOUNT, STRENGTH = 0.5, 1.0
FIRST_SWEEPS, KEPT_SWEEPS = 2, 3
# Customers seated one by one; later ones jump to the next new table.
ONE_BY_ONE = 16


def seat(
    customers: np.ndarray, others: np.ndarray, base: np.ndarray, random: np.random.Generator, discount: float = DISCOUNT
) -> np.ndarray:
    """Tables of each dish after its customers have been seated again.

    ``others`` are the restaurant's tables with other dishes, ``base`` the
    parent's probabilities of the dishes. The chance that nobody opens a
    table from one customer to a later one is a ratio of gamma functions,
    which is inverted to find the customer who opens the next.
    """
    tables = np.minimum(customers, 1).astype(np.float64)

    def pull(rows=slice(None)) -> np.ndarray:
        return (STRENGTH + discount * (others[rows] + tables[rows])) * base[rows]

    for seated in range(1, ONE_BY_ONE):
        new = pull()
        opens = random.random(len(tables)) * (seated - discount * tables + new) < new
        tables += opens & (customers > seated)
    rows = np.flatnonzero(customers > ONE_BY_ONE)
    seated = np.full(len(rows), float(ONE_BY_ONE))
    while len(rows):
        new = pull(rows)
        shift = (new - 1) / 2 - discount * tables[rows]
        with np.errstate(over="ignore"):
            seated = np.floor((seated + shift) * random.random(len(rows)) ** (-1 / new) - shift) + 1
        inside = seated <= customers[rows]
        rows, seated = rows[inside], seated[inside]
        tables[rows] += 1
    return tables


def seat_all(
    customers: np.ndarray, starts: np.ndarray, base: np.ndarray, discount: float, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Average tables of each dish and of its restaurant; restaurants begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(customers)))
    tables, kept = np.ones(len(customers)), np.zeros(len(customers))
    several = np.flatnonzero(customers > 1)  # a single customer always has one table
    for turn in range(FIRST_SWEEPS + KEPT_SWEEPS):
        others = np.repeat(np.add.reduceat(tables, starts), sizes) - tables
        tables[several] = seat(customers[several], others[several], base[several], random, discount)
        if turn >= FIRST_SWEEPS:
            kept += tables / KEPT_SWEEPS
    return kept, np.repeat(np.add.reduceat(kept, starts), sizes)


@dataclass
class Vocabulary:
    """What every task knows of the training tokens' counts."""

    words: np.ndarray  # hashes of the numbered words, sorted, and their numbers
    numbers: np.ndarray
    counts: np.ndarray  # by number, as the groups
    groups: np.ndarray
    tokens: int
    distinct: int

    @property
    def parts(self) -> int:
        """Into how many parts words and their pairs are dealt."""
        return max(LEAST_PARTS, self.tokens // PART_TOKENS)

    def numbered(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.numbers[at], words)

    def group(self, words: np.ndarray) -> np.ndarray:
        return np.where(words < NUMBERED, self.groups[np.minimum(words, NUMBERED - 1).astype(np.int64)], ending_group(words))

    def part(self, words: np.ndarray) -> np.ndarray:
        return (mix(words) % np.uint64(self.parts)).astype(np.int64)


def text_words(texts: list[bytes]) -> np.ndarray:
    """A hash of each token of the texts, their ends included; the last bits of a word's hash name its ending."""
    # UTF-8 has no byte FF, so it can stand for the end of a text
    joined = b"".join(t.replace(b"\xff", b"\xfe") + b" \xff " for t in texts)
    endings = word_endings(joined)
    hashes = word_hashes(joined, lower=True) | np.uint64(1 << 63)
    hashes &= ~np.uint64(ENDINGS - 1)
    hashes |= mix(endings.astype(np.uint64)) % np.uint64(ENDINGS)
    hashes[endings == 0xFF0000] = END_WORD
    return hashes


def ending_group(words: np.ndarray) -> np.ndarray:
    return FREQUENT_WORDS + 1 + (words % np.uint64(ENDINGS)).astype(np.int64)


def pair_keys(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    return mix(mix(firsts) * np.uint64(3) + seconds)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def pack_counts(counts: np.ndarray) -> bytes:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def unpack_counts(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


def pack_words(words: np.ndarray) -> bytes:
    """Two bytes for each numbered word, ten for others."""
    return np.int64(len(words)).tobytes() + np.minimum(words, OTHER).astype(np.uint16).tobytes() + words[words >= OTHER].tobytes()


def unpack_words(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    words = np.frombuffer(data[8 : 8 + 2 * n], np.uint16).astype(np.uint64)
    words[words == OTHER] = np.frombuffer(data[8 + 2 * n :], np.uint64)
    return words


def pack_pairs(firsts: np.ndarray, seconds: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Pairs sorted by their first word: each first word once, its number of pairs, and all second words."""
    starts = run_starts(firsts)
    return pack_words(firsts[starts]), pack_counts(np.diff(np.append(starts, len(firsts)))), pack_words(seconds)


def unpack_pairs(firsts: bytes, sizes: bytes, seconds: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = unpack_words(firsts)
    return words, unpack_counts(sizes, len(words)), unpack_words(seconds)


PAIRS = "part int, firsts binary, sizes binary, seconds binary"


def table_of(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)


PAIR_NAMES, PAIR_TYPES = ["part", "firsts", "sizes", "seconds"], [pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, counts = np.unique(text_words(batch["text"].to_pylist()), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """The bounded summary of the counts; fewer than ``NUMBERED`` words reach the driver."""
    real = counts.where(F.col("word") != int(END_WORD))
    top = real.orderBy(F.desc("n"), "word").limit(NUMBERED - 1).toArrow()
    words = np.append(top["word"].to_numpy().view(np.uint64), END_WORD)
    numbers = np.arange(len(words))
    numbers = np.append(numbers[:-1] + (numbers[:-1] >= END), END)
    tokens, distinct, ends = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == int(END_WORD), F.col("n")))).first()
    known, groups = np.zeros(NUMBERED, np.int64), np.arange(NUMBERED)
    known[numbers] = np.append(top["n"].to_numpy(), ends or 0)
    rarer = numbers > END
    groups[numbers[rarer]] = ending_group(words[rarer])
    order = np.argsort(words)
    return Vocabulary(words[order], numbers[order].astype(np.uint64), known, groups, int(tokens or 0), int(distinct))


def _blocks(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Successive texts: how many tokens each has, their different words by part, and each token's place among these."""

    def block(held: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = text_words(held)
        ends = np.flatnonzero(tokens == END_WORD)
        words, tokens = np.unique(tokens, return_inverse=True)
        words = vocabulary.numbered(words)
        order = np.lexsort((words, vocabulary.part(words)))
        places = np.empty(len(words), np.int64)
        places[order] = np.arange(len(words))
        return np.diff(ends, prepend=-1), words[order], places[tokens]

    held, size = [], 0
    for text in texts:
        text = text.as_py()
        if held and (size + len(text) > BLOCK_BYTES or len(held) == BLOCK_TEXTS):
            yield block(held)
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield block(held)


def _slices(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each part among sorted ones, and where it stands."""
    starts = run_starts(parts)
    for start, end in zip(starts, np.append(starts, len(parts))[1:], strict=True):
        yield int(parts[start]), slice(start, end)


def _word_pairs(shared):
    """The different pairs of words of each block and their numbers, dealt by the first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for _, words, tokens in _blocks(batch["text"], vocabulary):
                # a text follows the end of the one before it, the first one that of the last
                pairs = np.sort(np.roll(tokens, 1) * len(words) + tokens)
                starts = run_starts(pairs)
                n = np.diff(np.append(starts, len(pairs)))
                firsts, seconds = np.divmod(pairs[starts], len(words))
                rows = [
                    (part, *pack_pairs(words[firsts[at]], words[seconds[at]]), pack_counts(n[at]))
                    for part, at in _slices(vocabulary.part(words)[firsts])
                ]
                yield from table_of(rows, [*PAIR_NAMES, "n"], [*PAIR_TYPES, pa.binary()]).to_batches()

    return run


def _merge_pairs(table: pa.Table) -> pa.Table:
    """One block of a part's different pairs, sorted; and how many of them occur once and twice."""
    firsts, seconds, counts = [], [], []
    for first, size, second, n in zip(*(table[c].to_pylist() for c in ("firsts", "sizes", "seconds", "n")), strict=True):
        words, sizes, others = unpack_pairs(first, size, second)
        firsts.append(np.repeat(words, sizes)), seconds.append(others), counts.append(unpack_counts(n, len(others)))
    firsts, seconds, counts = map(np.concatenate, (firsts, seconds, counts))
    (words, first), (others, second) = (np.unique(w, return_inverse=True) for w in (firsts, seconds))
    pairs = first * len(others) + second
    order = np.argsort(pairs)
    pairs = pairs[order]
    starts = run_starts(pairs)
    n = np.add.reduceat(counts[order], starts)
    firsts, seconds = np.divmod(pairs[starts], len(others))
    row = (table["part"][0].as_py(), *pack_pairs(words[firsts], others[seconds]), pack_counts(n), int((n == 1).sum()), int((n == 2).sum()))
    return table_of([row], [*PAIR_NAMES, "n", "once", "twice"], [*PAIR_TYPES, pa.binary(), pa.int64(), pa.int64()])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            part, *packed = (batch[c][i].as_py() for c in PAIR_NAMES)
            yield part, *unpack_pairs(*packed)


def _cells(shared):
    """How many different pairs have words of the same two groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = shared.value.group
        for _, words, sizes, seconds in _unpacked(batches):
            cells, n = np.unique(np.repeat(group(words), sizes) * GROUPS + group(seconds), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells // GROUPS), pa.array(cells % GROUPS), pa.array(n)], ["context", "dish", "n"])

    return run


def _met_words(shared):
    """The words of each part, and before how many of them (``n``) each second word of a pair stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, _, seconds in _unpacked(batches):
            found, n = np.unique(np.append(seconds, words), return_counts=True)
            n -= np.isin(found, words, assume_unique=True)
            groups = shared.value.group(found)
            rarer = groups > END
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(rarer.sum(), part, np.int32)), pa.array(found[rarer].view(np.int64)),
                    pa.array(groups[rarer].astype(np.int32)), pa.array(n[rarer]),
                ],
                ["part", "word", "ending", "n"],
            )

    return run


def _discount(once: int | None, twice: int | None) -> float:
    """The discount that fits how many dishes have one customer and how many two."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once or twice else DISCOUNT


def _restaurants(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``name`` in tables that hold whole restaurants, and where each of these begins."""

    def whole(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts)
        names = table[name].to_numpy()
        return table, np.flatnonzero(np.append(True, names[1:] != names[:-1]))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch[name].to_numpy()
        last = int(np.searchsorted(names, names[-1]))
        if last or held and held[-1][name][0].as_py() != names[0]:
            yield whole([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield whole(held)


def _serve_endings(discount: float):
    """log10 of each word's probability within its ending over that of a word not seen, and the latter (``word`` null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _restaurants(batches, "ending"):
            endings, n = table["ending"].to_numpy(), table["n"].to_numpy().astype(np.float64)
            sizes = np.diff(np.append(starts, len(n)))
            base = np.repeat(1 / (sizes + 1), sizes)
            tables, total = seat_all(n, starts, base, discount, np.random.default_rng([7, int(endings[0])]))
            new = (STRENGTH + discount * total) * base
            unseen = np.log10(new[starts] / (STRENGTH + np.add.reduceat(n, starts)))
            words = pa.concat_arrays([table["word"].combine_chunks(), pa.nulls(len(starts), pa.int64())])
            gains = np.append(np.log10(1 + (n - discount * tables) / new), unseen)
            yield pa.RecordBatch.from_arrays([words, pa.array(np.append(endings, endings[starts])), pa.array(gains)], ["word", "ending", "gain"])

    return run


def _serve_words(shared, discount: float):
    """What each pair seen in training adds to its parent's log10 probability, and each word (``own``) wherever it occurs.

    A word's own addition is that of its ending and what it takes, as a context,
    from all words after it. Pairs go to the part of their first word; if
    that is a frequent one, to that of the second. Pairs of frequent words and
    the additions of these are in part -1.
    """

    def run(gains: pa.Table, pairs: pa.Table) -> pa.Table:
        vocabulary, chances, unseen, numbered = shared.value
        rows = []
        order = np.argsort(gains["word"].to_numpy().view(np.uint64))
        known, added = gains["word"].to_numpy().view(np.uint64)[order], gains["gain"].to_numpy()[order]

        def gain(words: np.ndarray) -> np.ndarray:
            out = numbered[np.minimum(words, NUMBERED - 1).astype(np.int64)]
            others = words >= OTHER
            out[others] = added[np.searchsorted(known, words[others])]
            return out

        for row in pairs.to_pylist():
            words, sizes, seconds = unpack_pairs(row["firsts"], row["sizes"], row["seconds"])
            n = unpack_counts(row["n"], len(seconds)).astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            groups = vocabulary.group(seconds)
            base = 10 ** (chances[np.repeat(vocabulary.group(words), sizes), groups] + unseen[groups] + gain(seconds))
            tables, total = seat_all(n, starts, base, discount, np.random.default_rng([11, row["part"]]))
            new = STRENGTH + discount * total
            gains_of_pairs = np.log10(1 + (n - discount * tables) / (new * base)).astype(np.float32)
            customers = np.add.reduceat(n, starts)
            own = np.log10(new[starts] / (STRENGTH + customers)) + gain(words)

            frequent = words <= END
            before = np.repeat(frequent, sizes)
            firsts = np.repeat(words, sizes)
            for part, at, whole in ((row["part"], ~before, ~frequent), (-1, before & (seconds <= END), frequent)):
                # every first word is listed, also one without pairs here
                kept = np.add.reduceat(at.astype(np.int64), starts)[whole]
                rows.append(
                    (part, pack_words(words[whole]), pack_counts(kept), pack_words(seconds[at]), gains_of_pairs[at].tobytes(),
                     own[whole].astype(np.float32).tobytes(), pack_counts(customers[whole].astype(np.int64)))
                )
            after = np.flatnonzero(before & (seconds > END))
            after = after[np.lexsort((seconds[after], vocabulary.part(seconds[after])))]
            for part, at in _slices(vocabulary.part(seconds[after])):
                pair = after[at]
                rows.append((part, *pack_pairs(seconds[pair], firsts[pair] + np.uint64(FOLLOWS)), gains_of_pairs[pair].tobytes(), None, None))
        return table_of(rows, [*PAIR_NAMES, "gains", "own", "customers"], [*PAIR_TYPES, *[pa.binary()] * 3])

    return run


def _sweep(base: np.ndarray, turn: int, keep: bool):
    """Seat every restaurant once; add up its predictive probabilities if they are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for context, dishes, n, tables, chances in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                dish, customers, tables = np.array(dishes), np.array(n, np.float64), np.array(tables, np.float64)
                random = np.random.default_rng([turn, context])
                tables = seat(customers, tables.sum() - tables, base[dish], random)
                if keep:
                    chance = (STRENGTH + DISCOUNT * tables.sum()) * base
                    chance[dish] += customers - DISCOUNT * tables
                    chance /= STRENGTH + customers.sum()
                    chances = (np.frombuffer(chances, np.float32) + chance if chances else chance).astype(np.float32).tobytes()
                out.append((context, dishes, n, tables.astype(np.int64).tolist(), chances))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True), batch.schema.types, strict=True)] if out else batch.columns,
                batch.schema.names,
            )

    return run


def _predictive(pairs: DataFrame, scratch: Scratch) -> np.ndarray:
    """log10 of the averaged probability of each group after each other."""
    # no restaurant has more than GROUPS dishes, and there are no more than GROUPS restaurants
    listed = pairs.groupBy("context").agg(F.sort_array(F.collect_list(F.struct("dish", "n"))).alias("served"))
    state = listed.select(
        "context", F.col("served.dish").alias("dishes"), F.col("served.n").alias("n"),
        F.transform("served", lambda s: F.lit(1).cast("bigint")).alias("tables"), F.lit(None).cast("binary").alias("chances"),
    )
    state = scratch.keep(state, "groups")
    random = np.random.default_rng(3)
    base_sum = np.zeros(GROUPS)
    for turn in range(FIRST_SWEEPS + KEPT_SWEEPS):
        customers = np.zeros(GROUPS)
        sent = state.select(F.explode(F.arrays_zip("dishes", "tables")).alias("x")).groupBy("x.dishes").agg(F.sum("x.tables"))
        for dish, tables in sent.collect():
            customers[dish] = tables
        flat = np.full(GROUPS, 1 / GROUPS)
        parent = np.minimum(customers, 1)
        for _ in range(2):
            parent = seat(customers, parent.sum() - parent, flat, random)
        base = (customers - DISCOUNT * parent + (STRENGTH + DISCOUNT * parent.sum()) * flat) / (STRENGTH + customers.sum())
        keep = turn >= FIRST_SWEEPS
        base_sum += base * keep
        state = scratch.keep(state.mapInArrow(_sweep(base, turn, keep), state.schema), f"groups-{turn}")
        scratch.drop(f"groups-{turn - 1}" if turn else "groups")
    chances = np.tile((base_sum / KEPT_SWEEPS).astype(np.float32), (GROUPS, 1))
    for context, row in state.select("context", "chances").toLocalIterator():
        chances[context] = np.frombuffer(row, np.float32) / KEPT_SWEEPS
    scratch.drop(f"groups-{turn}")
    return np.log10(chances)


DOCUMENT = ["block", "place", "id", "held_out", "n_tokens", "n_known", "base_score", "score"]


def _score_locally(shared):
    """Two kinds of rows: a document's sums, and a block's pairs with the documents (``places``) that have them.

    The sums hold what the frequent words and their pairs add, and take every
    other word and pair for one not seen in training; only the counts of
    all numbered words are in them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chances, apart = shared.value
        known = np.log10(vocabulary.counts + 0.5)
        for batch in batches:
            first = 0
            for lengths, words, tokens in _blocks(batch["text"], vocabulary):
                n, m, starts = len(lengths), len(words), np.cumsum(lengths) - lengths
                rows = batch.slice(first, n)
                first, block = first + n, rows["row"][0].as_py()
                groups, is_numbered = vocabulary.group(words), (words < NUMBERED)
                counts = vocabulary.counts[np.where(is_numbered, words, 0).astype(np.int64)] * is_numbered
                base = np.where(is_numbered, known[np.where(is_numbered, words, 0).astype(np.int64)], np.log10(0.5))
                before = np.roll(tokens, 1)
                score = chances[groups[before], groups[tokens]].astype(np.float64) + apart[groups[tokens]]
                documents = [
                    pa.array(np.full(n, block)), pa.array(np.arange(n, dtype=np.int32)), rows["id"], rows["held_out"], pa.array(lengths),
                    pa.array(np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(base[tokens], starts)), pa.array(np.add.reduceat(score, starts)),
                ]
                parts = pa.array((np.arange(n) % vocabulary.parts).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*documents, parts, *[pa.nulls(n, pa.binary())] * 5], [*DOCUMENT, *PAIR_NAMES, "n", "places"]
                )

                frequent, bits = groups <= END, max(1, int(n - 1).bit_length())
                asked = ~(frequent[before] & frequent[tokens])
                places, before, tokens = np.repeat(np.arange(n), lengths)[asked], before[asked], tokens[asked]
                turned = frequent[before]
                numbers = np.where(frequent, words, 0).astype(np.int64)
                pairs = np.where(turned, tokens, before) * (m + END + 1) + np.where(turned, m + numbers[before], tokens)
                pairs = np.sort(pairs << bits | places)
                places = pairs & ((1 << bits) - 1)
                pairs >>= bits
                starts = run_starts(pairs)
                times = np.diff(np.append(starts, len(pairs)))
                firsts, seconds = np.divmod(pairs[starts], m + END + 1)
                all_words = np.append(words, np.arange(FOLLOWS, OTHER, dtype=np.uint64))
                ends = np.append(starts, len(pairs))
                rows = [
                    (part, *pack_pairs(words[firsts[at]], all_words[seconds[at]]), pack_counts(times[at]),
                     pack_counts(places[ends[at.start] : ends[at.stop]]))
                    for part, at in _slices(vocabulary.part(words)[firsts])
                ]
                asks = table_of(rows, [*PAIR_NAMES, "n", "places"], [*PAIR_TYPES, pa.binary(), pa.binary()])
                nothing = [pa.nulls(len(rows), c.type) for c in documents[1:]]
                for c in asks.combine_chunks().to_batches():
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), block)), *nothing, *c.columns], [*DOCUMENT, *c.schema.names])

    return run


def _find(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The values of the asked keys, 0 for those not among the sorted ones."""
    if not len(keys):
        return np.zeros(len(asked), values.dtype)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], 0)


SUMS = ["places", "gains", "rare_places", "rare_gains", "rare_known"]


def _look_up(served: pa.Table, asked: pa.Table) -> pa.Table:
    """What the pairs and the rarer words of one part add to each document; documents pass unchanged."""
    keys, gains = [np.zeros(0, np.uint64)], [np.zeros(0, np.float32)]
    words, own, customers = [np.zeros(0, np.uint64)], [np.zeros(0, np.float32)], [np.zeros(0, np.int64)]
    for row in served.to_pylist():
        firsts, sizes, seconds = unpack_pairs(row["firsts"], row["sizes"], row["seconds"])
        keys.append(pair_keys(np.repeat(firsts, sizes), seconds)), gains.append(np.frombuffer(row["gains"], np.float32))
        if row["own"] is not None:
            words.append(firsts), own.append(np.frombuffer(row["own"], np.float32))
            customers.append(unpack_counts(row["customers"], len(firsts)))
    keys, gains, words, own, customers = map(np.concatenate, (keys, gains, words, own, customers))
    order, by_word = np.argsort(keys), np.argsort(words)
    keys, gains, words, own, customers = keys[order], gains[order], words[by_word], own[by_word], customers[by_word]

    is_document = asked["firsts"].is_null()
    documents = asked.filter(is_document).select(DOCUMENT)
    asked = asked.filter(pc.invert(is_document)).select(["block", *PAIR_NAMES[1:], "n", "places"])
    rows = []
    for i in range(asked.num_rows):
        block, *packed, n, places = (c[i].as_py() for c in asked.columns)
        firsts, sizes, seconds = unpack_pairs(*packed)
        n = unpack_counts(n, len(seconds))
        places = unpack_counts(places, int(n.sum()))
        # a word's own addition counts once for each token: where it is the first of a pair
        leads = (seconds < FOLLOWS) | (seconds >= OTHER)
        added = _find(keys, gains, pair_keys(np.repeat(firsts, sizes), seconds)) + np.repeat(_find(words, own, firsts), sizes) * leads
        sums = np.bincount(places, np.repeat(added, n))
        found = np.flatnonzero(sums)
        times = np.repeat(_find(words, customers, firsts) * (firsts >= OTHER), sizes) * leads
        rare = np.repeat(times > 0, n)
        known = np.bincount(places[rare])
        rarer = np.flatnonzero(known)
        bases = np.bincount(places[rare], np.log10(2 * np.repeat(times, n)[rare] + 1))
        rows.append(
            (block, pack_counts(found), sums[found].astype(np.float32).tobytes(),
             pack_counts(rarer), bases[rarer].tobytes(), pack_counts(known[rarer]))
        )
    return pa.concat_tables([documents, table_of(rows, ["block", *SUMS], [pa.int64(), *[pa.binary()] * 5])], promote_options="default")


def _add_up(table: pa.Table) -> pa.Table:
    """The documents of one block with the sums of all parts."""
    is_document = table["places"].is_null()
    documents = table.filter(is_document).sort_by("place")
    known, base, score = (documents[c].to_numpy().copy() for c in ("n_known", "base_score", "score"))
    sums = table.filter(pc.invert(is_document)).select(SUMS).sort_by([(c, "ascending") for c in SUMS])
    for i in range(sums.num_rows):
        places, gains, rarer, bases, counts = (c[i].as_py() for c in sums.columns)
        gains, bases = np.frombuffer(gains, np.float32), np.frombuffer(bases, np.float64)
        score[unpack_counts(places, len(gains))] += gains
        rarer = unpack_counts(rarer, len(bases))
        base[rarer] += bases
        known[rarer] += unpack_counts(counts, len(bases))
    return pa.table([*(documents[c] for c in DOCUMENT[2:5]), known, base, score], DOCUMENT[2:])


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per document.

    The model learns from the whole texts where ``held_out`` is false and
    scores all. Tokens are the words (runs of anything but ASCII white space,
    A-Z folded) and one end for each text; null texts are empty. ``score`` is
    the log10 probability of the text's tokens, so perplexity is
    ``10 ** (-score / n_tokens)``; ``base_score`` is that of single-word counts
    with 0.5 added to each. Words are known by a 64-bit hash.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    sc = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_bytes(text_col).alias("text"))
    training = rows.where("not held_out").select("text")
    counts = training.mapInArrow(_word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = _vocabulary(scratch.keep(counts, "counts"))
    scratch.drop("counts")
    shared = sc.broadcast(vocabulary)
    pairs = training.mapInArrow(_word_pairs(shared), f"{PAIRS}, n binary")
    pairs = scratch.keep(pairs.groupBy("part").applyInArrow(_merge_pairs, f"{PAIRS}, n binary, once bigint, twice bigint"), "pairs")

    cells = pairs.mapInArrow(_cells(shared), "context bigint, dish bigint, n bigint")
    chances = _predictive(cells.groupBy("context", "dish").agg(F.sum("n").alias("n")), scratch)
    met = pairs.mapInArrow(_met_words(shared), "part int, word bigint, ending int, n bigint")
    rarer = scratch.keep(met.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")), "rarer-words")
    served = rarer.repartition("ending").sortWithinPartitions("ending", "word")
    once = rarer.agg(F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
    within = scratch.keep(served.mapInArrow(_serve_endings(_discount(*once)), "word bigint, ending int, gain double"), "endings")
    unseen, numbered = np.zeros(GROUPS), np.zeros(NUMBERED)
    for word, ending, gain in within.where("word is null or word >= 0").collect():
        if word is None:
            unseen[ending] = gain
        else:
            numbered[word] = gain

    # hashes are negative as signed numbers
    asked = met.where("word < 0").select("part", "word").join(within.where("word < 0").select("word", "gain"), "word")
    parents = sc.broadcast((vocabulary, chances, unseen, numbered))
    serve = _serve_words(parents, _discount(*pairs.agg(F.sum("once"), F.sum("twice")).first()))
    after = asked.groupBy("part").cogroup(pairs.groupBy("part")).applyInArrow(serve, f"{PAIRS}, gains binary, own binary, customers binary")
    after = scratch.keep(after, "contexts")
    for name in ("pairs", "rarer-words", "endings"):
        scratch.drop(name)
    shared.destroy(), parents.destroy()

    # What frequent words add is known to every task.
    apart = unseen.copy()
    for row in after.where("part = -1").toLocalIterator():
        words, sizes, seconds = unpack_pairs(row.firsts, row.sizes, row.seconds)
        words = words.astype(np.int64)
        apart[words] = np.frombuffer(row.own, np.float32)
        chances[np.repeat(words, sizes), seconds.astype(np.int64)] += np.frombuffer(row.gains, np.float32)
    id_type = docs.schema[id_col].dataType.simpleString()
    document = f"block bigint, place int, id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    asks = rows.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(
        _score_locally(sc.broadcast((vocabulary, chances, apart))), f"{document}, {PAIRS}, n binary, places binary"
    )
    sums = after.where("part >= 0").groupBy("part").cogroup(asks.groupBy("part"))
    sums = sums.applyInArrow(_look_up, f"{document}, " + ", ".join(f"{c} binary" for c in SUMS))
    scored = sums.groupBy("block").applyInArrow(_add_up, document.split(", ", 2)[2])
    total = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return scored.select(
        "id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * total).alias("base_score"), "score",
    )
