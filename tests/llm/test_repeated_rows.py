"""Test that duplicate (doc_id, text) rows produce complete results without causing data skew."""

import random

import pytest
from pyspark.sql import functions as F

from barolake.llm import jaccard_join, suffix_dedup
from barolake.llm.blocks import with_corpus_counts
from tests.compare import assert_same_rows
from tests.llm.test_jaccard_join import expected_clusters
from tests.llm.test_suffix_dedup import brute_force_deduplicate
from tests.llm.texts import DOCS_SCHEMA, replace_random_words, generate_text


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 80)
    unique_rows = [
        (1, replace_random_words(rng, text, 1)),
        *[(i, generate_text(rng, 80)) for i in range(2, 20)],
    ]
    return (
        unique_rows + [(None, text)] * 150 + [(7, other_text)] * 3 + [(None, None)] * 50
    )


@pytest.fixture
def most_copies(monkeypatch):
    """Record the count of the most frequent input row on each call to `with_corpus_counts`."""
    max_counts = []

    def corpus_counts_spy(df, *args):
        max_counts.append(
            df.groupBy(*df.columns).count().agg(F.max("count")).first()[0]
        )
        return with_corpus_counts(df, *args)

    for module in (jaccard_join, suffix_dedup):
        monkeypatch.setattr(module, "with_corpus_counts", corpus_counts_spy)
    return max_counts


def test_clustering_handles_duplicate_rows_without_skew(spark, rows, most_copies):
    clusters = jaccard_join.cluster_near_duplicates(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    )
    assert_same_rows(clusters, expected_clusters(rows))
    assert most_copies == [2]


def test_similar_pair_members_include_every_input_row(spark, rows):
    _, members = jaccard_join.find_similar_pairs(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    )
    assert_same_rows(members.select("doc_id"), [row[:1] for row in rows])


def test_substring_dedup_handles_duplicate_rows_without_skew(spark, rows, most_copies):
    result = suffix_dedup.remove_duplicate_substrings(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    )
    expected = [row[:3] for row in brute_force_deduplicate(rows, 200)]
    assert_same_rows(result.select("doc_id", "n_bytes", "n_removed"), expected)
    assert most_copies == [2]
