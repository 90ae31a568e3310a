"""Materialize intermediate tables in shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from footfall.folders import Draft, Location, create_scratch_folder
from footfall.session import session_settings

# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The default path is application-scoped."""
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'table')}/rows"
    with session_settings(spark, {}, defaults=SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def store_narrow(rows: DataFrame) -> DataFrame:
    """Materialize a shuffled DataFrame with only a few numeric columns, avoiding small files.

    Without adaptive partition coalescing, each shuffle partition would become a tiny file. In that
    case, repartition the result evenly to one writer per core, which costs less than those files.
    """
    spark = rows.sparkSession
    coalescing_enabled = all(
        spark.conf.get(name).lower() == "true" for name in COALESCING_SETTINGS
    )
    return store(
        rows
        if coalescing_enabled
        else rows.repartition(spark.sparkContext.defaultParallelism)
    )


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table like ``store``, and delete it when the context exits."""
    spark = rows.sparkSession
    with Draft(Location(spark, create_scratch_folder(spark, "table"))) as draft:
        yield store(rows, f"{draft.path}/rows")
