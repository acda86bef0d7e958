"""Text quality by attention over passages.

A document is a bag of 64-word passages. Each passage is encoded by what its
characters and words look like. A gated attention layer learns from
document labels which passages matter, and the weighted mean of the passage
codes is scored by a logistic layer (attention-based multiple-instance
learning). The model has a few thousand weights. It is trained on the driver
with a bounded sample of labelled documents and scores every passage of every
document on the executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import read_table
from slotwise.llm.word_hashes import hash_words, text_bytes, word_bounds
from slotwise.session import ship_package

PASSAGE = 64  # words
SAMPLE = 4000  # labelled documents at most; their passage codes are all that reaches the driver
PASSAGES = 512  # passages of one labelled document that training looks at, spread over its whole length
HIDDEN = 16
KEEP = 0.7

# One class for each ASCII character that is neither letter nor digit, and one each for a-z, A-Z, digits and other bytes.
_SIGNS = [c for c in range(128) if not chr(c).isalnum()]
CLASS = np.full(256, 3, dtype=np.int64)
CLASS[ord("a") : ord("z") + 1], CLASS[ord("A") : ord("Z") + 1], CLASS[ord("0") : ord("9") + 1] = 0, 1, 2
CLASS[_SIGNS] = np.arange(4, 4 + len(_SIGNS))
CLASSES = 4 + len(_SIGNS)
FEATURES = CLASSES + 5


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(codes, bag offsets): one row of features per passage; a text without words has one row of zeros."""
    data, offsets = text_bytes(texts)
    starts, ends, owner = word_bounds(data, offsets)
    counts = np.maximum(1, -(-np.diff(owner) // PASSAGE))
    bags = np.concatenate([[0], np.cumsum(counts)])
    codes = np.zeros((bags[-1], FEATURES), dtype=np.float64)
    if not len(starts):
        return codes, bags
    doc = np.repeat(np.arange(len(texts)), np.diff(owner))
    passage = bags[doc] + (np.arange(len(starts)) - owner[doc]) // PASSAGE
    n = len(codes)

    # Characters belong to the passage of the last word that starts at or before them.
    of_byte = np.repeat(passage, np.diff(np.append(starts, len(data))))
    used = CLASS[data[starts[0] :]]
    shares = np.bincount(of_byte * CLASSES + used, minlength=n * CLASSES).reshape(n, CLASSES)
    codes[:, :CLASSES] = np.sqrt(shares / np.maximum(1, shares.sum(1, keepdims=True)))

    words = np.bincount(passage, minlength=n)
    each = np.maximum(1, words)
    length = (ends - starts).astype(np.float64)
    h = hash_words(data, starts, ends)
    same = np.zeros(len(h))
    same[1:] = (h[1:] == h[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((h, passage))
    new = np.ones(len(h))
    new[1:] = (h[order][1:] != h[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    mean = np.bincount(passage, length, n) / each
    codes[:, CLASSES] = np.log1p(mean)
    codes[:, CLASSES + 1] = np.log1p(np.sqrt(np.maximum(0, np.bincount(passage, length**2, n) / each - mean**2)))
    codes[:, CLASSES + 2] = np.bincount(passage, same, n) / each
    codes[:, CLASSES + 3] = np.bincount(passage[order], new, n) / each
    codes[:, CLASSES + 4] = words / PASSAGE
    return codes, bags


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Weights of the encoder (w, b), the gated attention (v, u, a) and the scorer (c, d)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, codes: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((codes - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["w"] + w["b"])
        t, g = np.tanh(h @ w["v"]), _sigmoid(h @ w["u"])
        e = (t * g) @ w["a"]
        bag = np.repeat(np.arange(len(bags) - 1), np.diff(bags))
        e = np.exp(e - np.maximum.reduceat(e, bags[:-1])[bag])
        attention = e / np.add.reduceat(e, bags[:-1])[bag]
        z = np.add.reduceat(attention[:, None] * h, bags[:-1])
        return {"x": x, "h": h, "t": t, "g": g, "bag": bag, "attention": attention, "z": z, "p": _sigmoid(z @ w["c"] + w["d"])}

    def score(self, codes: np.ndarray, bags: np.ndarray) -> np.ndarray:
        return self.forward(codes, bags)["p"]

    def gradients(self, codes: np.ndarray, bags: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(codes, bags)
        h, t, g, attention, bag = f["h"], f["t"], f["g"], f["attention"], f["bag"]
        dp = (f["p"] - labels) / len(labels)
        dz = (dp[:, None] * w["c"])[bag]
        pull = (dz * h).sum(1)
        de = attention * (pull - np.add.reduceat(attention * pull, bags[:-1])[bag])
        dt = de[:, None] * w["a"] * g * (1 - t * t)
        dg = de[:, None] * w["a"] * t * g * (1 - g)
        dh = (attention[:, None] * dz + dt @ w["v"].T + dg @ w["u"].T) * (1 - h * h)
        return {
            "w": f["x"].T @ dh,
            "b": dh.sum(0),
            "v": h.T @ dt,
            "u": h.T @ dg,
            "a": (t * g).T @ de,
            "c": f["z"].T @ dp,
            "d": dp.sum(keepdims=True),
        }


def train(codes: np.ndarray, bags: np.ndarray, labels: np.ndarray, steps: int = 300, seed: int = 1) -> AttentionModel:
    """Fit by Adam on the whole sample; the seed makes reruns agree."""
    draw = np.random.default_rng(seed)
    shapes = {"w": (FEATURES, HIDDEN), "v": (HIDDEN, HIDDEN), "u": (HIDDEN, HIDDEN), "a": (HIDDEN,), "c": (HIDDEN,)}
    weights = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()} | {"b": np.zeros(HIDDEN), "d": np.zeros(1)}
    model = AttentionModel(codes.mean(0), np.maximum(codes.std(0), 0.02), weights)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        for k, g in model.gradients(codes, bags, labels).items():
            g = g + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            weights[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def is_held_out(id_col: str) -> Column:
    """A fixed quarter of all ids, whose labels are never learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def spread(start: int, end: int, most: int) -> np.ndarray:
    """At most ``most`` evenly spaced numbers from ``start`` up to ``end``, which is left out."""
    return np.linspace(start, end - 1, min(end - start, most)).round().astype(np.int64)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = SAMPLE,
    passages: int = PASSAGES,
) -> AttentionModel | None:
    """Train on at most ``sample`` labelled documents outside the held-out quarter; None without any.

    Of a longer document, ``passages`` evenly spaced passages are learnt, so what the
    driver receives is bounded by the two numbers. Scoring always reads whole texts.

    ``labels`` has the id and ``quality`` (0 or 1); null labels are left out, and
    a document with several labels takes the majority.
    """
    ship_package(docs.sparkSession)
    known = (
        labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(id_col))
        .groupBy(F.col(id_col).alias("_labelled"))
        .agg((F.avg("quality") >= 0.5).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled")
        .limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, bags = encode_passages(batch.column(1))
            rows = [codes[spread(a, b, passages)].astype(np.float32).tobytes() for a, b in zip(bags[:-1], bags[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["label", "codes"])

    # At most ``sample`` rows of two numbers are broadcast.
    chosen = docs.join(F.broadcast(known), docs[id_col] == known["_labelled"]).select("_label", F.col(text_col).alias("_text"))
    rows = chosen.mapInArrow(run, "label double, codes binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.label, bytes(r.codes)))
    each = [np.frombuffer(r.codes, np.float32).reshape(-1, FEATURES) for r in rows]
    bags = np.concatenate([[0], np.cumsum([len(e) for e in each])])
    return train(np.concatenate(each).astype(np.float64), bags, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row.

    Only the text is scored. A null text counts as empty, and an empty one gets
    the score of a passage without words. Without a model nothing speaks against
    a text, and every score is 1. Repeated rows repeat, other columns are
    ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    packed = pickle.dumps(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(packed)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = model.score(*encode_passages(part.column(1))) if model else np.ones(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model accepts, with all their columns, in one pass."""
    ship_package(docs.sparkSession)
    packed = pickle.dumps(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = pickle.loads(packed)
        for texts in batches:
            texts = pa.array(texts, pa.string(), from_pandas=True)
            parts = [encode_passages(texts.slice(at, 256)) for at in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate([model.score(*p) for p in parts]) if model and parts else np.ones(len(texts)))

    return docs.where(score(F.col(text_col)) >= KEEP)


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    docs = read_table(spark, path, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, path, "labels")))
