"""Replay stored topic or socket records as a feed with their original arrival times."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from footfall.folders import Location
from footfall.operators.joins import union_all
from footfall.sources.feeds import END_OF_FEED, Feed
from footfall.sources.tables import TOPIC_SCHEMA, SiteTable


@dataclass(frozen=True)
class Recording:
    """Parquet files or directories that contain the records of one feed."""

    paths: tuple[str, ...]
    schema: str = TOPIC_SCHEMA

    @classmethod
    def of(cls, data_dir: str, *tables: SiteTable) -> "Recording":
        """Create a recording from raw tables that share a schema."""
        return cls(tuple(table.path(data_dir) for table in tables), tables[0].schema)

    def table(self, spark: SparkSession) -> DataFrame:
        return union_all(
            spark.read.schema(self.schema).parquet(path) for path in self.paths
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the records in place as a file stream."""
        reader = spark.readStream.schema(self.schema)
        return union_all(
            reader.parquet(_to_stream_path(Location(spark, path)))
            for path in self.paths
        )


@dataclass
class RecordedFeed(Feed):
    """A bounded feed over a recording. Time stops at the latest record until ``finish`` is called."""

    recording: Recording
    clock: Location
    bounded = True

    def timed_records(self, spark: SparkSession) -> DataFrame:
        return self.recording.stream(spark)

    def records(self, spark: SparkSession) -> DataFrame:
        return self.timed_records(spark)

    def sent_at(self) -> Column:
        return col("arrived_at")

    def disorder_seconds(self) -> int:
        # Keep a session open at the exact gap boundary, where a record could still extend it.
        return 1

    def ticks(self, spark: SparkSession) -> DataFrame:
        self.clock.make_folder()
        end_time = timestamp_seconds(lit(END_OF_FEED))
        return spark.readStream.text(self.clock.path).select(
            end_time.alias("arrived_at")
        )

    def finish(self) -> None:
        """Mark the recording as complete so that the next run closes all open windows."""
        (self.clock / "finished").write_text("finished\n")


def _to_stream_path(location: Location) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or glob."""
    if not location.is_file():
        return location.path
    parent, sep, name = location.path.rpartition("/")
    return f"{parent}{sep}{{{name}}}"
