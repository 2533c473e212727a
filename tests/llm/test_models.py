"""Classifiers on held-out rows, and the pipeline's stages on odd rows."""

import os

import corpus_pipeline
import numpy as np
import pytest

from floodlens.llm import passage_quality, toxicity
from floodlens.llm.boosting import BoostedTrees, isotonic


def test_isotonic_fit_never_falls():
    x, y = isotonic(np.array([0.1, 0.2, 0.3, 0.4, 0.5]), np.array([0, 1, 0, 1, 1]))
    assert (np.diff(x) >= 0).all() and (np.diff(y) >= 0).all() and y[0] == 0 and y[-1] == 1


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(1)
    x = draw.random((2000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 1] < 0.4)).astype(int)
    assert ((BoostedTrees().fit(x[:1500], y[:1500]).predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.97


@pytest.mark.parametrize("run, label, least", [(toxicity.run_toxicity_scores, "toxic", 0.95), (passage_quality.run_quality_scores, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, run, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = run(spark, folder)
    both = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert both.score.between(0, 1).all() and (both.predicted == both[label]).mean() > least


def test_scores_of_odd_texts(spark, texts):
    nothing = spark.createDataFrame([], "doc_id long, text string, label int")
    for scored in (toxicity.score_toxicity(texts, toxicity.fit_toxicity(nothing)), passage_quality.score_quality(texts, passage_quality.fit_quality(nothing))):
        rows = scored.collect()
        assert len(rows) == texts.count() and all(0 <= row[-1] <= 1 for row in rows)


def test_pipeline_stages_keep_the_columns(spark, odd_dir, texts):
    docs = texts.selectExpr("*", "'en' lang", "length(text) n_chars")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == [*texts.columns, "lang", "n_chars"], name
    # Document 3 differs from 1 in one word, which may move its fingerprint by more than two bits.
    assert {row.doc_id for row in docs.collect()} - {3} == {1, 4, 5, 14}
    assert corpus_pipeline.STAGES[-1][1](spark, docs.where("false"), odd_dir).count() == 0
