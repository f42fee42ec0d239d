"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from barolake.llm import jaccard_join, linking
from barolake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_documents_df,
    replace_random_words,
    get_component_ids,
    generate_text,
    with_conflicting_columns,
    words,
)


def get_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_similar_pairs(rows, threshold_pct, width):
    shingles = [get_shingles(text, width) for _, text in rows]
    edges = {
        (i, j): len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j])
        for i, j in combinations(range(len(rows)), 2)
        if shingles[i]
        and 100 * len(shingles[i] & shingles[j])
        >= threshold_pct * len(shingles[i] | shingles[j])
    }
    return shingles, edges


def expected_clusters(rows, threshold_pct=80, width=5):
    shingles, edges = brute_force_similar_pairs(rows, threshold_pct, width)
    doc_ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(doc_ids, map(len, shingles), get_component_ids(doc_ids, edges), strict=True)
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    boilerplate = generate_text(rng, 30)
    texts = [
        f"{boilerplate} {generate_text(rng, rng.choice([10, 60]))}" for _ in range(30)
    ]
    texts += [
        f"{boilerplate} {suffix}"
        for suffix in ("one", "two", "three four five six seven eight")
    ]
    for size in (40, 100, 300):
        base_text = generate_text(rng, size)
        texts += [
            replace_random_words(rng, base_text, rng.randrange(size // 20 + 1))
            for _ in range(30)
        ]
    mutated_text = generate_text(rng, 120)
    for _ in range(25):
        texts.append(mutated_text := replace_random_words(rng, mutated_text, 2))
    rng.shuffle(texts)
    return [(7 * i - 300, text) for i, text in enumerate(texts)]


def test_clusters_match_brute_force(spark, corpus):
    clusters = cluster_near_duplicates(spark.createDataFrame(corpus, DOCS_SCHEMA))
    assert_same_rows(clusters, expected_clusters(corpus))


def test_salted_posting_lists_without_a_hub_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(linking, "MEMBERS_PER_SALT", 8)
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(6, 9))))
        for i in range(250)
    ]
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCS_SCHEMA), 0.7, width=1, fragments=3
    )
    assert_same_rows(clusters, expected_clusters(rows, 70, 1))


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_overlaps = jaccard_join._overlaps

    def overlaps_spy(segments, pairs):
        pair_counts.append(pairs.count())
        return original_overlaps(segments, pairs)

    monkeypatch.setattr(jaccard_join, "_overlaps", overlaps_spy)
    rng = random.Random(5)
    base_text = generate_text(rng, 300)
    clusters = cluster_near_duplicates(
        make_documents_df(
            spark, [replace_random_words(rng, base_text, 2) for _ in range(1500)]
        )
    )
    assert collect_tuples(clusters.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 3 * 1500


def test_representative_pairs_expand_to_all_similar_pairs(spark, corpus):
    pairs, members = find_similar_pairs(
        spark.createDataFrame(corpus, DOCS_SCHEMA), fragments=1
    )
    similarity_by_pair = {(a, b): jaccard for a, b, jaccard in collect_tuples(pairs)}
    representative_by_id = dict(collect_tuples(members))
    actual = {}
    for i, j in combinations(range(len(corpus)), 2):
        pair = tuple(sorted(representative_by_id[corpus[index][0]] for index in (i, j)))
        if pair in similarity_by_pair:
            actual[i, j] = similarity_by_pair[pair]
    assert actual == pytest.approx(brute_force_similar_pairs(corpus, 80, 5)[1])


def test_edge_case_rows(spark):
    rng = random.Random(2)
    letters = "a b c d e f g h i"
    long_text = " ".join(words(rng, 120_000))
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0b",
        "É",
        "é",
        "a b",
        "a b",
        "a\x00",
        "a",
    ]
    # Sharing 4 of 5 shingles exactly meets the threshold; 3 of 4 falls below it.
    texts += [letters, letters[:-2], "x " + letters[2:-2].upper() + "z", letters[:-4]]
    rows = [
        *enumerate([*texts, long_text, replace_random_words(rng, long_text, 50)]),
        (4, "one"),
        (4, "other words"),
    ]
    rows += [
        (None, "one"),
        (None, "nameless"),
        (None, "nameless"),
        (2**63 - 1, "other words"),
    ]
    clusters = cluster_near_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    )
    assert_same_rows(clusters, expected_clusters(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (5, text),
        (2, replace_random_words(rng, text, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (9, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (8, None)], DOCS_SCHEMA)
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_docs.collect()) == [2, 7, 8, 9]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
