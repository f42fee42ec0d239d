"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and mix it.

Each stage consumes the output of the previous stage. Its result is written as Parquet under
``spark.checkpoint.dir`` and read back, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.llm import decontamination, jaccard_join, mixing, pii, quality
from barolake.llm.corpus import read_table
from barolake.llm.jobs import MIXTURE
from barolake.sources.scratch import materialize, passing_steps, shuffles_released


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop rejected, null and blank documents."""
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest ID in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture, adding ``n_tokens``, ``topic`` and ``probability`` columns."""
    return mixing.sample_mixture(mixing.with_tokens_and_topic(docs), MIXTURE)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    with shuffles_released(spark), passing_steps(spark) as materialize_step:
        for _, stage in STAGES[:-1]:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
