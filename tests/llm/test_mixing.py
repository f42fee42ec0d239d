"""Test that raking meets its target marginals and sampling follows the calibrated probabilities."""

import random
from collections import Counter

import pytest

from barolake.llm import mixing
from barolake.llm.mixing import (
    Mixture,
    calibrate,
    sample_mixture,
    with_tokens_and_topic,
)
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.texts import make_documents_df, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string, lang string, subject int, n_tokens bigint"
TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 3, "fr": 2},
    "subject": 0.0,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1.5, 1])[0]
        lang = "fr" if rng.random() < (0.6 if source == "books" else 0.2) else "en"
        rows.append(
            (
                doc_id,
                "text",
                source,
                lang,
                min(rng.randrange(4), 2),
                rng.randint(1, 200),
            )
        )
    return spark.createDataFrame(rows, SCHEMA)


def sum_tokens_by(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row["n_tokens"] * (
            row[weight_col] if weight_col else 1
        )
    return totals


def test_expected_and_sampled_marginals_match_targets(docs):
    rows = collect_dicts(calibrate(docs, Mixture(TARGETS, budget=0.5)))
    budget = sum(row["n_tokens"] for row in rows) / 2
    target_shares = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2, "spam": 0},
        "lang": {"en": 0.6, "fr": 0.4},
        "subject": dict.fromkeys(range(3), 1 / 3),
    }
    for dimension, shares in target_shares.items():
        target_tokens = {value: share * budget for value, share in shares.items()}
        assert sum_tokens_by(rows, dimension, "probability") == pytest.approx(
            target_tokens, rel=1e-4
        )
        assert sum_tokens_by(rows, dimension, "selected") == pytest.approx(
            target_tokens, rel=0.1
        )
    assert max(row["probability"] for row in rows) == 1


@pytest.mark.filterwarnings("error:the targets")
def test_undersized_stratum_is_fully_sampled_and_others_fill_budget(docs):
    rows = collect_dicts(
        calibrate(docs, Mixture({"source": {"spam": 8, "web": 2}, "lang": 1.0}, 0.4))
    )
    available_tokens = sum_tokens_by(rows, "source", None)
    allocated_tokens = sum_tokens_by(rows, "source", "probability")
    assert allocated_tokens["spam"] == pytest.approx(available_tokens["spam"], rel=1e-4)
    assert allocated_tokens.total() == pytest.approx(0.4 * available_tokens.total())


def test_sample_is_unchanged_by_distributed_fitting_and_repartitioning(
    docs, monkeypatch
):
    mixture = Mixture({"source": 0.5, "lang": 0.0}, budget=0.2, tolerance=0.02)
    expected = sample_mixture(docs, mixture).toArrow()
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 0)
    assert_same_rows(sample_mixture(docs.repartition(5), mixture), expected)


def test_warns_on_conflicting_targets(spark):
    df = spark.createDataFrame(
        [(1, "", "a", "en", 0, 90), (2, "", "b", "fr", 0, 90)], SCHEMA
    )
    with pytest.warns(UserWarning, match="cannot all be met"):
        calibrate(df, Mixture({"source": {"a": 3, "b": 1}, "lang": {"en": 1, "fr": 3}}))


def test_edge_case_rows(spark):
    rows = [(None,) * 6, (1, "", "a", None, 0, 0), (2, "x", "b", "en", 0, -5)]
    rows += [(3, "x", "c", "en", 0, 10)] * 2
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "1 AS cell"
    )
    result = calibrate(docs, Mixture({"source": 1.0, "lang": 1.0}))
    assert result.columns == [*docs.columns, "probability", "selected"]
    actual = (
        result.select("doc_id", "probability", "selected").distinct().drop("selected")
    )
    assert_same_rows(actual, [(None, 0.0), (1, 0.0), (2, 0.0), (3, 0.5)])
    assert sample_mixture(docs.limit(0), Mixture(TARGETS)).collect() == []


def test_adds_token_counts_and_topics(spark):
    texts = [
        None,
        "",
        "the a of it",
        "Cats chase cats.",
        "some CATS, more cats",
        "dogs " * 200_000,
    ]
    annotated_docs = with_tokens_and_topic(
        with_conflicting_columns(make_documents_df(spark, texts)), 1000
    )
    rows = sorted(annotated_docs.select("doc_id", "n_tokens", "topic").collect())
    assert [row.n_tokens for row in rows] == [0, 0, 4, 3, 4, 200_000]
    assert [row.topic for row in rows[:3]] == [None] * 3
    assert rows[3].topic == rows[4].topic != rows[5].topic
