"""Test SpotSigs signatures and clusters against brute-force reference implementations."""

import random
import re
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from barolake.llm.spotsigs import SpotSigs, fingerprint, jaccard_similarity
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_documents_df,
    replace_random_words,
    get_component_ids,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "?!",
    "the",
    "word",
    "Word.",
    "of of",
    "menu home help",
    "x the a " * 3000,
]


def expected_signatures(text, spots):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stop_words = {*spots.anchors, *spots.other_stop_words}
    lookahead = spots.chain * spots.distance

    def build_chain(pos, skip_words):
        following = (
            word for word in words[pos + 1 : pos + 200] if word not in skip_words
        )
        return (
            words[pos],
            *list(following)[spots.distance - 1 : lookahead : spots.distance],
        )

    last_content_pos = max(
        (pos for pos, word in enumerate(words) if word not in stop_words), default=0
    )
    anchor_chains = {
        build_chain(pos, stop_words)
        for pos in range(last_content_pos)
        if words[pos] in spots.anchors
    }
    runs = groupby(range(len(words)), lambda pos: words[pos] in spots.anchors)
    anchorless_runs = [list(run) for is_anchor, run in runs if not is_anchor]
    min_run_length = min(spots.long_stretch, len(words) / 3)
    starts = [
        pos for run in anchorless_runs if len(run) >= min_run_length for pos in run
    ]
    return anchor_chains | {
        build_chain(pos, ()) for pos in (starts if anchor_chains else range(len(words)))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.fixture(scope="module")
def texts():
    rng, texts = random.Random(9), []
    for size in (30, 100, 400):
        base_text = generate_text(rng, size)
        texts += [
            replace_random_words(rng, base_text, rng.randrange(size // 8))
            for _ in range(8)
        ]
        texts += [
            base_text[: len(base_text) * percent // 100]
            for percent in (100, 85, 70, 40)
        ]
    return [*texts, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "spots", [SpotSigs(), SpotSigs(chain=3, distance=2, threshold=0.5)]
)
def test_similarity_and_pruning_match_brute_force(spark, texts, spots):
    pairs = [(a, b) for i, a in enumerate(texts) for b in texts[i : i + 4]]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "n int, a string, b string")
    pairs_df = pairs_df.withColumns(
        {name: spots.signatures(F.col(name)) for name in "ab"}
    )
    a, b = F.col("a"), F.col("b")
    result = pairs_df.select(
        "n",
        F.size(a),
        jaccard_similarity(a, b),
        spots.is_near(a, b),
        fingerprint(a) == fingerprint(b),
    )
    signatures = {text: expected_signatures(text, spots) for text in texts}
    expected = [
        (
            i,
            len(left),
            jaccard(left, right),
            jaccard(left, right) >= spots.threshold,
            left == right,
        )
        for i, (left, right) in enumerate(
            (signatures[a], signatures[b]) for a, b in pairs
        )
    ]
    assert_same_rows(result, expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_clusters_match_brute_force(spark, texts):
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (3, texts[3]),
        (3, "other"),
        (-1, texts[20]),
    ]
    rows.append((90, f"Home | News | Login {texts[32]}"))
    signatures = [expected_signatures(text, SpotSigs()) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if signatures[i] and jaccard(signatures[i], signatures[j]) >= 0.8
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    clusters = SpotSigs().classes(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    )
    expected = zip(
        doc_ids, map(len, signatures), get_component_ids(doc_ids, edges), strict=True
    )
    assert_same_rows(clusters, list(expected))


def test_isolated_anchor_preserves_chains_from_long_anchorless_run(spark):
    def make_list_text(prefix, count):
        return " | ".join(f"{prefix}{i}" for i in range(count))

    footer = "\nSee the full list"
    article = " ".join(f"the red{i} fox{i}" for i in range(100))
    texts = [
        make_list_text("x", 60),
        make_list_text("x", 60) + footer,
        make_list_text("y", 60) + footer,
    ]
    texts += [
        make_list_text("x", 6) + footer,
        article,
        *(f"{make_list_text('x', n)} {article}" for n in (49, 50)),
    ]
    result = make_documents_df(spark, texts).select(
        "doc_id", SpotSigs().signatures(F.col("text"))
    )
    (
        list_only,
        with_footer,
        other_list,
        short_list,
        article_only,
        with_menu,
        with_table,
    ) = (set(s) for _, s in sorted(result.collect()))
    assert jaccard(list_only, with_footer) > 0.8
    assert jaccard(with_footer, other_list) < 0.1
    assert len(list_only & short_list) == 4
    assert with_menu == article_only < with_table
    assert len(with_table - article_only) == 50


def test_empty_table(spark):
    assert SpotSigs().classes(make_documents_df(spark, [])).collect() == []
