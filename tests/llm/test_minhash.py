"""Groups of similar documents against a comparison of all pairs."""

import re

import numpy as np
import pyarrow as pa
import pytest

from floodlens.llm import minhash
from tests.llm.conftest import prose


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()


def _expected(rows):
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    found = []
    for (doc, _), own, g in zip(rows, sets, group):
        least = min((row[0] for row, h in zip(rows, group) if h == g and row[0] is not None), default=None)
        found.append((doc, len(own), least, doc == least))
    return sorted(found, key=repr)


def _result(docs):
    return sorted(map(tuple, minhash.similar_documents(docs).collect()), key=repr)


def _near_copies(first_id, base, copies, most, cut=False):
    """Copies of a text with words replaced, or cut off at the end, in growing numbers."""
    random, words = np.random.default_rng(first_id), base.split()
    for k in range(copies):
        own = words[: len(words) - int(random.integers(0, most))] if cut else list(words)
        for at in random.integers(0, len(own), int(random.integers(0, most)) if not cut else 0):
            own[at] = f"new{random.integers(0, 500)}"
        yield first_id + k, " ".join(own)


def test_odd_documents(spark, texts):
    rows = [tuple(row) for row in texts.select("doc_id", "text").collect()]
    rows += [(None, "no id"), (None, "no id"), (None, rows[0][1]), (40, "NO Id"), (41, "ÉCOLE"), (42, "école"), (43, "one"), (None, None), (43, "other text, same id")]
    rows += [(44, prose(44, 20_000)), (45, prose(44, 20_000) + " end")]
    docs = spark.createDataFrame([(*row, 1, "k") for row in rows], "doc_id long, text string, node int, key string")
    assert _result(docs) == _expected(rows)
    assert minhash.similar_documents(docs.where("false")).count() == 0
    assert minhash.similar_documents(docs.where("text is null")).count() == 2


@pytest.mark.parametrize("paired", [64, 3])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(minhash, "PAIRED_BUCKET", paired)
    shared = prose(500, 70)
    rows = [*_near_copies(1000, prose(70, 120), 60, 22), *_near_copies(2000, prose(71, 90), 40, 40, cut=True)]
    rows += [(3000 + k, prose(600 + k, 30 + k) + " " + shared) for k in range(40)]
    rows += [(k, prose(700 + k, 50)) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _result(docs) == _expected(rows)


def test_pruning_rarely_drops_a_similar_pair():
    random = np.random.default_rng(1)
    agree = random.random((20_000, minhash.BANDS * minhash.BAND_ROWS)) < 0.8
    dropped = np.zeros(len(agree), dtype=bool)
    for seen, least in minhash.least_matches(80, 1e-5):
        dropped |= agree[:, :seen].sum(axis=1) < least
    assert dropped.mean() < 1e-3


def test_signatures_estimate_similarity():
    a, b = (set(f"w{k}" for k in range(start, start + 900)) for start in (0, 100))
    (x,), (y,) = (list(minhash.shingle_sets(pa.array([" ".join(sorted(words))]), 1)) for words in (a, b))
    assert len(x) == 900
    agree = (minhash.signature(x, 4000) == minhash.signature(y, 4000)).mean()
    assert abs(agree - 0.8) < 0.03
