"""A text quality classifier that learns from labels of whole documents.

Only documents are labelled, yet what makes one bad may stand in a few of its
passages (multiple-instance learning). Every passage of 100 words is encoded;
a gated attention, learnt from the document labels alone, weighs the passages,
and the weighted mean of their codes is scored.

A passage enters as how often each sequence of three kinds of characters and
each hashed word occurs in it, and how far it repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.words import small_batches, text_bytes, word_blocks, word_hashes, word_spans

PASSAGE_WORDS = 100
# Kinds of characters; those not listed, all letters beyond ASCII among them, are of kind 0.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"-()", "!?", "#$%&@*", "<>{}[]|/\\=+_~^`"]
KIND = np.zeros(256, np.int64)
for _number, _characters in enumerate(KINDS):
    KIND[np.frombuffer(_characters.encode(), np.uint8)] = _number
SHAPES, WORDS = len(KINDS) ** 3, 1024
FEATURES = SHAPES + WORDS + 2
CODE, GATE = 16, 8

# The sample that the model is fitted on: this many labelled rows, of texts up to this many bytes.
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 20_000
EPOCHS, BATCH, RATE, DECAY = 12, 32, 0.01, 1e-4

Model = dict[str, np.ndarray]


def _block_features(block: bytes) -> np.ndarray:
    raw = np.frombuffer(block, np.uint8)
    starts, _ = word_spans(raw)
    words = word_hashes(block)
    n = max(1, -(-len(words) // PASSAGE_WORDS))
    out = np.zeros((n, FEATURES), np.float32)
    if not len(words):
        return out
    sizes = np.diff(np.append(np.append(0, starts[PASSAGE_WORDS::PASSAGE_WORDS]), len(raw)))
    kinds = KIND[np.append(raw, [10, 10]).astype(np.uint8)]
    shapes = (kinds[:-2] * len(KINDS) + kinds[1:-1]) * len(KINDS) + kinds[2:]
    out[:, :SHAPES] = np.bincount(np.repeat(np.arange(n), sizes) * SHAPES + shapes, minlength=n * SHAPES).reshape(n, -1)
    passage = np.arange(len(words)) // PASSAGE_WORDS
    count = np.bincount(passage)
    bucket = passage * WORDS + (words % np.uint64(WORDS)).astype(np.int64)
    out[:, SHAPES:-2] = np.bincount(bucket, minlength=n * WORDS).reshape(n, -1)
    out[:, :SHAPES] = np.sqrt(out[:, :SHAPES] / sizes[:, None])
    out[:, SHAPES:-2] = np.sqrt(out[:, SHAPES:-2] / count[:, None])
    again = np.append(False, words[1:] == words[:-1])
    out[:, -2] = np.bincount(passage, again) / count
    out[:, -1] = out[:, SHAPES:-2].max(axis=1)
    return out


def passage_features(text: bytes) -> Iterator[np.ndarray]:
    """One row for each passage of a text, a block of the text at a time; an empty text is one empty passage."""
    if not text:
        yield np.zeros((1, FEATURES), np.float32)
    yield from map(_block_features, word_blocks(text))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def encode(model: Model, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The codes of passages, the two factors of their attention, and its logarithm before scaling."""
    codes = np.tanh(features @ model["encoder"] + model["encoder_bias"])
    signal, gate = np.tanh(codes @ model["signal"]), _sigmoid(codes @ model["gate"])
    return codes, signal, gate, (signal * gate) @ model["attention"]


def pool(logits: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> np.ndarray:
    """Attention weights that sum to one in each bag of passages."""
    weights = np.exp(logits - np.maximum.reduceat(logits, starts)[bag])
    return weights / np.add.reduceat(weights, starts)[bag]


def new_model(seed: int = 1) -> Model:
    rnd = np.random.default_rng(seed)
    shapes = {"encoder": (FEATURES, CODE), "signal": (CODE, GATE), "gate": (CODE, GATE), "attention": (GATE,)}
    model = {name: rnd.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    return model | {"encoder_bias": np.zeros(CODE, np.float32), "score": np.zeros(CODE, np.float32), "bias": np.zeros(1, np.float32)}


def gradients(model: Model, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> Model:
    """Gradients of the mean log loss over documents with ``sizes`` passages each."""
    starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    codes, signal, gate, logits = encode(model, features)
    weights = pool(logits, starts, bag)[:, None]
    pooled = np.add.reduceat(weights * codes, starts)
    error = (_sigmoid(pooled @ model["score"] + model["bias"]) - labels) / len(labels)
    to_pooled = (error[:, None] * model["score"])[bag]
    by_weight = (to_pooled * codes).sum(axis=1, keepdims=True)
    to_logit = weights * (by_weight - np.add.reduceat(weights * by_weight, starts)[bag])
    to_signal = to_logit * model["attention"] * gate * (1 - signal**2)
    to_gate = to_logit * model["attention"] * signal * gate * (1 - gate)
    to_codes = weights * to_pooled + to_signal @ model["signal"].T + to_gate @ model["gate"].T
    inner = to_codes * (1 - codes**2)
    return {
        "encoder": features.T @ inner, "encoder_bias": inner.sum(axis=0), "signal": codes.T @ to_signal,
        "gate": codes.T @ to_gate, "attention": (signal * gate).T @ to_logit[:, 0], "score": pooled.T @ error,
        "bias": error.sum(keepdims=True),
    }


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS) -> Model:
    """A model fitted by stochastic gradient descent with adaptive steps; reruns agree."""
    model, rnd = new_model(), np.random.default_rng(2)
    bags = [np.concatenate(list(passage_features(t))).astype(np.float16) for t in texts]
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rnd.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            batch, step = order[at : at + BATCH], step + 1
            features = np.concatenate([bags[i] for i in batch]).astype(np.float32)
            slopes = gradients(model, features, np.array([len(bags[i]) for i in batch]), labels[batch])
            for k, slope in slopes.items():
                slope = slope + DECAY * model[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                model[k] = (model[k] - RATE * (1 - epoch / epochs) * scaled).astype(np.float32)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = SAMPLE_ROWS) -> Model:
    """A model learnt from ``labels(doc_id, quality)``, 1 for good and 0 for bad documents.

    It is fitted on a sample of at most ``rows`` labelled documents of up to
    ``SAMPLE_BYTES`` bytes, chosen by a hash of their ids. Labels other than 0
    and 1 and labels without a document are left out. Without any label every
    text scores 0.5.
    """
    place = F.xxhash64("doc_id").alias("place")
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = chosen.select("doc_id", F.col(label_col).cast("int").alias("label"), place).orderBy("place", "label").limit(rows)
    short = docs.select("doc_id", text_bytes("text").alias("text")).where(F.octet_length("text") <= SAMPLE_BYTES)
    found = short.join(F.broadcast(chosen), "doc_id").orderBy("place", "label", F.xxhash64("text")).limit(rows)
    sample = found.select("text", "label").toArrow()
    return train(sample["text"].to_pylist(), sample["label"].to_numpy()) if len(sample) else new_model()


def score_text(model: Model, text: bytes) -> float:
    """The score of a whole text, from 0 (bad) to 1 (good)."""
    codes, _, _, logits = (np.concatenate(parts) for parts in zip(*(encode(model, f) for f in passage_features(text)), strict=True))
    pooled = pool(logits, np.zeros(1, int), np.zeros(len(logits), int)) @ codes
    return float(_sigmoid(pooled @ model["score"] + model["bias"])[0])


def _scores(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [score_text(model, text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], ["id", "score"])

    return run


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for each row: how likely the text is a good one.

    Null texts are empty ones, which count as one empty passage. Repeated rows
    give repeated results; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(_scores(model), "id bigint, score double")
