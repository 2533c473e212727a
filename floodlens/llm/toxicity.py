"""Toxicity scores from boosted trees over dense text features.

The features are densities of abusive words, how close they stand to second-person
words, capitals, punctuation, and disguised spellings such as ``id1ot``. A written list
of abusive words can't cover every language, so words that the labels tie to toxic
texts beyond chance are added to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.llm.boosting import BoostedTrees
from floodlens.llm.labelled import fold, labelled_texts
from floodlens.llm.storage import store

# Abusive words by kind, in English, German, French and Spanish. They are here to be recognised.
LEXICON = {
    "insult": """idiot idiots moron morons stupid dumb loser losers clown clowns scum fool fools imbecile jerk jerks creep
        coward cowards pig pigs rat rats dumm dummkopf trottel abschaum verlierer idiote imbécile abruti crétin stupide
        idiota imbécil estúpido estúpida tonto payaso escoria""",
    "contempt": """pathetic worthless disgusting trash garbage useless filthy ugly vile repulsive disgrace hate hated
        erbärmlich wertlos widerlich müll nutzlos pathétique dégoûtant ordure inutile patético asqueroso basura inútil""",
    "threat": "kill die hang shoot destroy hurt stab burn töten sterben tuer crever matar morir",
}
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein ihr euch tu te toi ton vous votre tú ti usted ustedes".split())
_KIND = {word: kind for kind, name in enumerate(LEXICON) for word in LEXICON[name].split()}
# "die" is a German article and "te", "tu" are everyday words: only clear words count as hits there.
_KIND.pop("die")
_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"\b[a-zA-Z]+[0-9@$*!]+[a-zA-Z][a-zA-Z0-9@$*!]*")
_PLAIN = str.maketrans("013457@$!", "oieastasi")
TRAINING_ROWS = 20_000
_FOLDS = 4
THRESHOLD = 0.3


def toxicity_features(text: str | None, learned: frozenset[str] = frozenset()) -> list[float]:
    """Dense features of one text, given the learned abusive words; an empty text has zeros."""
    text = text or ""
    words = _WORD.findall(text.lower())
    n = len(words) or 1
    hits = [(i, _KIND.get(word, len(LEXICON))) for i, word in enumerate(words) if word in _KIND or word in learned]
    near = sum(any(word in SECOND_PERSON for word in words[max(0, i - 5) : i + 6]) for i, _ in hits)
    kinds = np.bincount([kind for _, kind in hits], minlength=len(LEXICON) + 1) if hits else np.zeros(len(LEXICON) + 1)
    marked = [i for i, _ in hits if words[i] in learned]
    disguised = _DISGUISED.findall(text)
    revealed = sum(word.lower().translate(_PLAIN) in _KIND for word in disguised)
    letters = np.bincount(np.frombuffer(text.encode("utf-8"), dtype=np.uint8), minlength=256)
    size = int(letters.sum()) or 1
    return [
        np.log1p(len(words)),
        *(100 * kinds / n),
        float(len(hits)),
        float(len({words[i] for i, _ in hits})),
        float(len(marked)),
        float(len({words[i] for i in marked})),
        100 * near / n,
        letters[65:91].sum() / size,
        letters[33] / n,
        letters[63] / n,
        (letters[33:48].sum() + letters[58:65].sum()) / size,
        100 * len(disguised) / n,
        float(revealed),
    ]


def _evidence(toxic: np.ndarray, texts: np.ndarray, rate: float) -> np.ndarray:
    """Log-likelihood gain of a word having its own share of toxic texts, where that is above ``rate``."""
    share = toxic / np.maximum(texts, 1)
    part = lambda count, p, q: np.where(count > 0, count * np.log(np.maximum(p, 1e-12) / q), 0.0)
    return np.where(share > rate, part(toxic, share, rate) + part(texts - toxic, 1 - share, 1 - rate), 0.0)


def learn_words(sample: DataFrame) -> list[frozenset[str]]:
    """Words tied to toxic texts: over the whole sample, then leaving out each fold in turn.

    A word needs more evidence than the most telling of equally many random words has.
    """

    @F.arrow_udf("array<string>")
    def distinct(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(_WORD.findall((text.as_py() or "").lower()))) for text in texts], pa.list_(pa.string()))

    texts, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == texts:
        return [frozenset()] * (_FOLDS + 1)
    counts = [F.sum("label").alias("toxic"), F.count("*").alias("texts")]
    for k in range(_FOLDS):
        inside = F.col("part") == k
        counts += [F.sum(F.when(inside, F.col("label")).otherwise(0)).alias(f"toxic{k}"), F.count_if(inside).alias(f"texts{k}")]
    words = sample.select("label", "part", F.explode(distinct("text")).alias("word")).groupBy("word").agg(*counts)
    vocabulary = words.count()
    rate = toxic / texts
    # Words that no evidence can lift above the bar stay on the executors.
    few = np.log(vocabulary + 1) / np.log(1 / rate)
    rows = words.where((F.col("toxic") >= few * 0.7) & (F.col("toxic") > 2 * rate * F.col("texts"))).collect()
    counted = np.array([row[1:] for row in rows], dtype=float).reshape(len(rows), -1)
    result = []
    for k in range(-1, _FOLDS):
        a, n = (counted[:, 0], counted[:, 1]) if k < 0 else (counted[:, i] - counted[:, 2 * k + 2 + i] for i in (0, 1))
        result.append(frozenset(row.word for row, e in zip(rows, _evidence(a, n, rate)) if e > np.log(vocabulary + 1)))
    return result


class ToxicityModel:
    """Learned words and the trees that use them."""

    def __init__(self, words: frozenset[str], trees: BoostedTrees):
        self.words, self.trees = words, trees

    def predict(self, texts: pa.Array) -> np.ndarray:
        rows = [toxicity_features(text.as_py(), self.words) for text in texts]
        return self.trees.predict(np.array(rows, dtype=float)) if rows else np.zeros(0)


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit words and trees on a bounded sample (doc_id, text, label).

    The trees see each text's words as learned without that text's fold, as they will
    be for new texts. Only counts and features reach the driver.
    """
    sample = store(sample.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).cast("int")), "labelled-texts")
    learned = learn_words(sample)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array, parts: pa.Array) -> pa.Array:
        rows = [toxicity_features(text.as_py(), learned[part.as_py() + 1]) for text, part in zip(texts, parts)]
        return pa.array(rows, pa.list_(pa.float64()))

    rows = sorted(sample.select(F.xxhash64("doc_id"), "label", features("text", "part")).collect())
    trees = BoostedTrees()
    if rows:
        trees.fit(np.array([row[2] for row in rows]), np.array([row[1] for row in rows]))
    return ToxicityModel(learned[0], trees)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row of ``docs``; null texts count as empty.

    Rows and other columns stay as they are; an existing ``toxicity`` is replaced. A
    model fitted without rows scores everything 0.5.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.predict(texts), pa.float64())

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")(F.col("text").cast("string")))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each of the ``documents``, learned from three of four folds of ``labels``."""
    docs = spark.read.parquet(table(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table(data_dir, "labels"))
    sample = labelled_texts(docs, labels, "toxic", fold(F.col("doc_id"), 4) != 2, TRAINING_ROWS)
    scored = score_toxicity(docs, fit_toxicity(sample))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
