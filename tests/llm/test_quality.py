"""Test that the label model recovers known accuracies and the scorer matches held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barolake.llm.corpus import read_table
from barolake.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(
        docs.join(labels, "doc_id", "left_anti"), max_training_texts=500
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(6)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.shares == pytest.approx([0.3, 0.7], abs=0.02)
    assert label_model.posterior(np.array([[BAD, ABSTAIN, ABSTAIN, GOOD, GOOD]])) < 0.5


def test_predictions_match_held_out_labels(spark, medium_dir, model):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_docs = score_quality(docs.join(labels, "doc_id"), model)
    keep_rates = dict(
        scored_docs.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.1


def test_edge_case_rows(spark, model):
    rng = random.Random(6)
    text = generate_text(rng, 200)
    rows = [(1, None), (2, ""), (3, " \n"), (None, text), (4, text), (4, text)]
    rows += [(5, generate_text(rng, 100_000)), (6, text + " BUY!! NOW!!" * 50_000)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).withColumn("keep", F.lit("x"))
    filtered_docs = filter_by_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert_same_rows(filtered_docs.select("doc_id"), [(None,), (4,), (4,), (5,)])
    blank_scores = (
        score_quality(docs, model).filter("doc_id < 4").select("quality_score", "keep")
    )
    assert_same_rows(blank_scores, [(0.0, False)] * 3)


@pytest.mark.parametrize("n_texts", [0, 1, 60])
def test_clean_corpus_retains_all_nonempty_documents(spark, n_texts):
    rng = random.Random(n_texts)
    docs = make_documents_df(
        spark, [generate_text(rng, 80) for _ in range(n_texts)] + [None, ""] * n_texts
    )
    assert filter_by_quality(docs, fit_quality_model(docs)).count() == n_texts
