"""Document quality by attention-based multiple-instance learning.

Only documents have labels, but faults often sit in one part of a text. Every passage
is encoded on its own, gated attention learns how much each passage tells about the
document's label, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.llm.labelled import fold, labelled_texts

PASSAGE_WORDS = 150
TRAINING_ROWS = 8_000
THRESHOLD = 0.3
_SYMBOLS = np.frombuffer(b"#*$%&|<>=_~^\\/{}[]@", dtype=np.uint8)


def passage_features(words: list[bytes]) -> list[float]:
    """Dense features of a passage given as its words."""
    if not words:
        return [0.0] * 15
    letters = np.bincount(np.frombuffer(b"".join(words), dtype=np.uint8), minlength=256)
    n, size = len(words), int(letters.sum())
    pairs = set(zip(words, words[1:]))
    distinct = set(words)
    lengths = [len(word) for word in words]
    return [
        np.log1p(n),
        size / n / 10,
        max(lengths) / 20,
        len(distinct) / n,
        len(pairs) / max(n - 1, 1),
        max(map(words.count, sorted(distinct)[:1] + words[:3])) / n,
        letters[65:91].sum() / size,
        letters[97:123].sum() / size,
        letters[48:58].sum() / size,
        letters[_SYMBOLS].sum() / size * 4,
        letters[33] / n,
        letters[46] / n * 4,
        letters[44] / n * 4,
        letters[124] / n,
        letters[128:].sum() / size,
    ]


def text_passages(text: str | None) -> list[list[float]]:
    """Features of all passages of a text; an empty text has one empty passage."""
    words = (text or "").encode("utf-8").split()
    return [passage_features(words[at : at + PASSAGE_WORDS]) for at in range(0, max(len(words), 1), PASSAGE_WORDS)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, width: int = 15, size: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        scale = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)  # noise small enough for tanh units
        self.mean, self.spread = np.zeros(width), np.ones(width)
        self.weights = {
            "encode": scale(width, size), "encode_bias": np.zeros(size), "gate": scale(size, size), "attend": scale(size, size),
            "focus": scale(size), "score": scale(size), "score_bias": np.zeros(1),
        }

    def _forward(self, passages: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        counts = np.diff(np.append(firsts, len(passages)))
        x = (passages - self.mean) / self.spread
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        attend, gate = np.tanh(code @ w["attend"]), _sigmoid(code @ w["gate"])
        focus = (attend * gate) @ w["focus"]
        power = np.exp(focus - np.repeat(np.maximum.reduceat(focus, firsts), counts))
        share = power / np.repeat(np.add.reduceat(power, firsts), counts)
        whole = np.add.reduceat(code * share[:, None], firsts)
        chance = _sigmoid(whole @ w["score"] + w["score_bias"])
        return {"x": x, "code": code, "attend": attend, "gate": gate, "share": share, "whole": whole, "chance": chance, "counts": counts}

    def _gradients(self, f: dict[str, np.ndarray], firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, counts = self.weights, f["counts"]
        out = (f["chance"] - labels) / len(labels)
        whole = np.repeat(out[:, None] * w["score"], counts, axis=0)
        share = (f["code"] * whole).sum(axis=1)
        focus = f["share"] * (share - np.repeat(np.add.reduceat(f["share"] * share, firsts), counts))
        mixed = focus[:, None] * w["focus"]
        attend = mixed * f["gate"] * (1 - f["attend"] ** 2)
        gate = mixed * f["attend"] * f["gate"] * (1 - f["gate"])
        code = f["share"][:, None] * whole + attend @ w["attend"].T + gate @ w["gate"].T
        code *= 1 - f["code"] ** 2
        return {
            "encode": f["x"].T @ code, "encode_bias": code.sum(axis=0), "gate": f["code"].T @ gate, "attend": f["code"].T @ attend,
            "focus": (f["attend"] * f["gate"]).T @ focus, "score": f["whole"].T @ out, "score_bias": out.sum(keepdims=True),
        }

    def fit(self, documents: list[list[list[float]]], labels: np.ndarray, steps: int = 600, rate: float = 0.02) -> AttentionModel:
        """Fit all weights on document labels with Adam."""
        passages = np.array([passage for document in documents for passage in document])
        firsts = np.cumsum([0, *map(len, documents[:-1])])
        self.mean, self.spread = passages.mean(axis=0), passages.std(axis=0) + 1e-3
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            for name, slope in self._gradients(self._forward(passages, firsts), firsts, labels).items():
                slope = slope + 1e-4 * self.weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = self.weights[name] - rate * move
        return self

    def predict(self, documents: list[list[list[float]]]) -> np.ndarray:
        """Probability of label 1 for each document."""
        if not documents:
            return np.zeros(0)
        passages = np.array([passage for document in documents for passage in document])
        return self._forward(passages, np.cumsum([0, *map(len, documents[:-1])]))["chance"]


def fit_quality(sample: DataFrame) -> AttentionModel:
    """Fit the model on a bounded sample (doc_id, text, label); only passage features reach the driver."""

    @F.arrow_udf("array<array<double>>")
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array([text_passages(text.as_py()) for text in texts], pa.list_(pa.list_(pa.float64())))

    rows = sorted(sample.select(F.xxhash64("doc_id"), "label", passages("text")).collect())
    return AttentionModel().fit([row[2] for row in rows], np.array([row[1] for row in rows])) if rows else AttentionModel()


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to every row of ``docs``; null texts count as empty.

    Rows and other columns stay as they are; an existing ``quality_score`` is replaced.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.predict([text_passages(text.as_py()) for text in texts.slice(at, 256)]) for at in range(0, len(texts), 256)]
            yield pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())

    return docs.withColumn("quality_score", F.arrow_udf(score, "double")(F.col("text").cast("string")))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each of the ``documents``, learned from four of five folds of ``labels``."""
    docs = spark.read.parquet(table(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table(data_dir, "labels"))
    sample = labelled_texts(docs, labels, "quality", fold(F.col("doc_id"), 5) != 0, TRAINING_ROWS)
    scored = score_quality(docs, fit_quality(sample))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
