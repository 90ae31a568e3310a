"""Readers for corpus tables, stored in one data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import Location

# A Parquet file up to this size is usually one row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return _read(spark, f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding``."""
    return _read(spark, f"{data_dir}/embeddings.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: ``page_id``, ``url``, ``html``."""
    return _read(spark, f"{data_dir}/pages.parquet")


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, repartitioning it to use all cores if it is a single small file."""
    df = spark.read.parquet(path)
    location = Location(spark, path)
    if location.is_file() and location.size() <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
