"""Test substring deduplication against brute-force window counts, and run merging against a sort."""

import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barolake.llm import string_merge, suffix_dedup
from barolake.llm.string_merge import common_prefix_lengths, merge_runs
from barolake.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force_deduplicate(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def assert_matches_brute_force(docs, rows, length, **options):
    result = remove_duplicate_substrings(docs, length, **options).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate(rows, length))


def front_encode(strings):
    return [
        (lcp, s[lcp:])
        for s, lcp in zip(strings, common_prefix_lengths(strings).tolist(), strict=True)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    merged = list(merge_runs([front_encode(run) for run in runs]))
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert [row[1:] for row in merged] == list(
        zip(strings, prefix_lengths, strict=True)
    )
    assert [
        [s for run_index, s, _ in merged if run_index == i] for i in range(len(runs))
    ] == runs


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(0)
    runs = [sorted(b"x" * 500 + rng.randbytes(4) for _ in range(50)) for _ in range(8)]
    encoded_runs = [front_encode(run) for run in runs]
    matched_lengths = []
    original_common_prefix = string_merge.common_prefix

    def common_prefix_spy(left, right, known_length):
        matched_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    lcp_increase = sum(lcp for *_, lcp in merge_runs(encoded_runs)) - sum(
        lcp for run in encoded_runs for lcp, _ in run
    )
    assert sum(matched_lengths) == lcp_increase


@pytest.mark.parametrize("range_rows", [50_000, 6])
def test_substrings_near_minimum_length(spark, range_rows):
    rng = random.Random(5)
    source = generate_text(rng, 400)
    base_text = generate_text(rng, 500)
    texts = [
        replace_random_words(rng, base_text, n_edits) for n_edits in (0, 1, 3, 10, 20)
    ]
    for size in [*range(175, 215, 2), 150, 400]:
        start = rng.randrange(300)
        texts += [
            generate_text(rng, 30)
            + source[start : start + size]
            + generate_text(rng, 30)
            for _ in "ab"
        ]
    texts += [
        source[:250] + generate_text(rng, 20) + source[:250],
        "ab " * 300,
        "z" * 200,
        "y" * 201,
    ]
    assert_matches_brute_force(
        make_documents_df(spark, texts),
        list(enumerate(texts)),
        200,
        range_rows=range_rows,
    )


@pytest.mark.parametrize(
    ("length", "range_rows"), [(2, 1000), (9, 40), (16, 3), (21, 1000)]
)
def test_binary_alphabet_with_small_chunks(spark, monkeypatch, length, range_rows):
    monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", 37)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("a\0", [3, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, texts),
        list(enumerate(texts)),
        length,
        range_rows=range_rows,
    )


def test_edge_case_rows(spark):
    rng = random.Random(6)
    text = generate_text(rng, 60)
    long_text = generate_text(rng, 90_000)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (3, generate_text(rng, 60)),
        (4, "é" * 99 + "è"),
    ]
    rows += [
        (5, long_text),
        (None, long_text[230_000:260_000]),
        (None, generate_text(rng, 60)),
        (6, "é" * 101),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA)), rows, 200
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
