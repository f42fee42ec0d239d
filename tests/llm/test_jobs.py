"""Test the built-in corpus jobs on sample data against brute-force reference implementations."""

import base64
import hashlib
import re

import pyarrow.parquet as pq
import pytest

from barolake.llm import jobs
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.test_jaccard_join import expected_clusters
from tests.llm.test_pii import find_pii_spans_with_regex
from tests.llm.test_suffix_dedup import brute_force_deduplicate
from tests.llm.test_url_filter import expected_verdict


@pytest.fixture(scope="module")
def texts(small_dir):
    return collect_tuples(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.fixture(scope="module")
def pages(small_dir):
    return collect_tuples(
        pq.read_table(f"{small_dir}/pages.parquet", columns=["page_id", "url", "html"])
    )


def test_url_verdicts(spark, small_dir, pages):
    expected = [
        (page_id, *expected_verdict(url, jobs.URL_RULES)[1:])
        for page_id, url, _ in pages
    ]
    assert_same_rows(jobs.url_verdicts(spark, small_dir), expected)


def test_archived_pages(spark, small_dir, pages):
    original_id_by_html = {html: page_id for page_id, _, html in sorted(pages)}
    expected = []
    for page_id, _, html in pages:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        original_id = original_id_by_html[html]
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(html.encode()), digest, *record_fields))
    assert_same_rows(jobs.archived_pages(spark, small_dir).drop("file"), expected)


def test_shingle_classes(spark, small_dir, texts):
    assert_same_rows(jobs.shingle_classes(spark, small_dir), expected_clusters(texts))


def test_page_texts(spark, small_dir, pages):
    rendered = collect_dicts(jobs.page_texts(spark, small_dir))
    assert len(rendered) == len(pages)
    assert all(
        "\n\n" in row["text"] and not re.search("</|[{}]", row["text"])
        for row in rendered
    )


def test_personal_data(spark, small_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = find_pii_spans_with_regex(text)
        counts = [sum(span[0] == kind for span in spans) for kind in jobs.COUNTED_KINDS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(jobs.personal_data(spark, small_dir).drop("spans"), expected)


def test_repeated_passages(spark, small_dir, texts):
    expected = [
        (*doc_stats, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *doc_stats, spans, retained_bytes in brute_force_deduplicate(texts, 200)
    ]
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)
