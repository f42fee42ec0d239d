"""Helpers for reading corpus tables and identifying their rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def row_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id.

    Keys sort by ``doc_id``, with null ids last. Rows with the same id and text have the same key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).cast(KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_keys(docs: DataFrame, keys: DataFrame, once: bool = False) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the ``key`` column of ``keys``.

    If ``once`` is set, also deduplicate by key, breaking ties by a hash of the non-text columns.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    keyed = docs.withColumn(key_col, row_key())
    if once:
        dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
        keyed = (
            keyed.withColumn(
                rank_col, F.xxhash64(F.struct("*").dropFields("text").cast("string"))
            )
            .withColumn(rank_col, F.row_number().over(dedup_window))
            .filter(F.col(rank_col) == 1)
        )
    return keyed.join(
        keys.select(F.col("key").alias(key_col)), key_col, "left_anti"
    ).drop(key_col, rank_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
