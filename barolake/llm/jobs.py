"""Predefined jobs over a directory with the ``documents``, ``pages`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.llm import (
    decontamination,
    html_text,
    jaccard_join,
    mixing,
    pii,
    quality,
    warc,
)
from barolake.llm.corpus import read_table
from barolake.llm.spotsigs import SpotSigs
from barolake.llm.suffix_dedup import remove_duplicate_substrings
from barolake.llm.url_filter import ALLOW, BLOCK, filter_urls
from barolake.sources.scratch import materialize, create_session_folder

# Sample half of all tokens, downweighting large sources, languages and topics.
MIXTURE = mixing.Mixture({"source": 0.5, "lang": 0.7, "topic": 0.5}, budget=0.5)

# The crawl policy, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# PII kinds that get their own count column.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for the target mixture."""
    docs = mixing.with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    return mixing.calibrate(docs, MIXTURE).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching URL rule and verdict."""
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("host", "path", "verdict")
    )
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back and return the record metadata.

    Without ``output_dir``, the archive is kept in shared scratch space until the application ends.
    """
    output_dir = output_dir or create_session_folder(spark, "archive").uri
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = materialize(warc.read_warc(spark, output_dir, with_payload=False))
    return warc.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
        "file",
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving paragraphs, lists and tables."""
    pages = read_table(spark, data_dir, "pages")
    return html_text.extract_text(pages).select("page_id", "url", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the unlabeled corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs))
    return scored.select("doc_id", "quality_score", "keep")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for ``COUNTED_KINDS``."""
    docs = read_table(spark, data_dir, "documents")
    doc_spans = docs.select("doc_id", pii.find_pii_spans(F.col("text")).alias("spans"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return doc_spans.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ],
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by spot signature similarity."""
    return SpotSigs().classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200+ byte substrings; return removal counts and a digest of each cleaned text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
