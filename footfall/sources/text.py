"""Readers for plain or compressed text log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
)

# A daily log file is named like web01/2025-02-05.log or web01/access.2025-02-05.txt.gz.
FILE_DAY_PATTERN = r"(\d{4}-\d\d-\d\d)[^/]*$"
SERVER_PATTERN = r"([^/]*)/[^/]*$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob or directory (recursively) into a ``line`` column, one row per line."""
    return _read_text(spark, path).select(col("value").alias("line"))


def read_daily_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read daily log files into the raw log table schema.

    ``file_day`` comes from the file name and ``server_name`` from its parent directory. ``line_id``
    is unique within one read and increases monotonically within each file split.
    """
    file_path = col("_metadata.file_path")
    file_day = regexp_extract(file_path, FILE_DAY_PATTERN, 1).try_cast("date")
    missing_date_error = raise_error(concat(lit("no date in the name of "), file_path))
    return _read_text(spark, path).select(
        monotonically_increasing_id().alias("line_id"),
        regexp_extract(file_path, SERVER_PATTERN, 1).alias("server_name"),
        coalesce(file_day, missing_date_error).alias("file_day"),
        col("value").alias("line"),
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)
