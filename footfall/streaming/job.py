"""Base class for streaming jobs: output directory, trigger, checkpoint recovery and replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.folders import Location, create_scratch_folder
from footfall.operators.joins import union_all
from footfall.operators.parsing import OnError
from footfall.session import session_settings
from footfall.sinks.console import report
from footfall.sinks.tables import BatchTable, UpsertTable, read_parquet
from footfall.sources.feeds import Feed
from footfall.sources.recordings import RecordedFeed, Recording
from footfall.sources.tables import TOPIC_SCHEMA
from footfall.streaming.relays import Relay, RelayedQuery, ValidatingRelay

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# State that grows with traffic is kept on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local filesystem, the default manager spawns several processes per checkpoint file.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass
class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under ``folder``.

    A job restarted on the same folder resumes from its checkpoint. Without a folder it uses a
    temporary directory that lasts as long as the application. ``echo`` prints the first
    ``echo_rows`` rows of each batch as it is written, and ``strict`` fails the job on a malformed
    line instead of skipping it.

    ``partitions`` is the number of state partitions and is fixed at the first start. It defaults to
    the session's shuffle partitions, or to the core count in a local session that sets none.
    """

    spark: SparkSession
    folder: str | None = None
    _: KW_ONLY
    trigger_seconds: int = 5
    echo: bool = False
    echo_rows: int = 10
    strict: bool = False
    partitions: int | None = None

    # Whether the job's state grows with traffic.
    large_state = False
    # Whether the end of a replay advances the watermark to emit the remaining windows.
    closes_windows = True
    # Whether the query has a watermark, which makes Spark drop late records.
    has_watermark = False

    def __post_init__(self):
        self.folder = self.folder or create_scratch_folder(self.spark, "job")

    @abstractmethod
    def writer(self, *feeds: Feed) -> DataStreamWriter:
        """Build the job's query and configure its sink."""

    def result(self) -> DataFrame | None:
        """Return the output written so far, or None if the job stores nothing."""
        return None

    def settings(self) -> dict[str, str]:
        """Return the query's default Spark settings. Explicit session settings take precedence."""
        # Micro-batches are cached for only seconds, so compression is not worth the cost.
        conf = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            conf[SHUFFLE_PARTITIONS_KEY] = str(sc.defaultParallelism)
        if self.large_state:
            conf |= LARGE_STATE_SETTINGS
        if Location(self.spark, self.folder).is_local():
            conf |= MOUNTED_DISK_SETTINGS
        return conf

    def start(self, *feeds: Feed) -> StreamingQuery:
        """Start or resume the job. It runs until stopped, unless all feeds are bounded."""
        checkpoint = self._checkpoint(may_resume=True)
        relays = [
            self._relay(feed, self.path(f"feed-{i}")) for i, feed in enumerate(feeds)
        ]
        feeds = [
            relay.output() if relay else feed for relay, feed in zip(relays, feeds)
        ]
        writer = self.writer(*feeds).option("checkpointLocation", checkpoint)
        if all(feed.bounded for feed in feeds):
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        overrides = (
            {SHUFFLE_PARTITIONS_KEY: str(self.partitions)} if self.partitions else {}
        )
        with session_settings(self.spark, overrides, defaults=self.settings()):
            query = writer.start()
            return (
                RelayedQuery(query, list(filter(None, relays)))
                if any(relays)
                else query
            )

    def replay(self, *recordings: Recording, runs: int = 1) -> DataFrame | None:
        """Run the job over recordings, one per feed, and return the final result.

        A single run reads the recordings in place. Otherwise the records are split into ``runs``
        chunks by arrival time, and the job stops and restarts between chunks.
        """
        self._checkpoint(may_resume=False)
        work_dir = Location(self.spark, create_scratch_folder(self.spark, "replay"))
        run_filters = _build_run_filters(self.spark, recordings, runs)
        feeds = []
        feed_dirs = [work_dir / f"feed-{i}" for i in range(len(recordings))]
        for recording, feed_dir in zip(recordings, feed_dirs):
            if runs > 1:
                # A single write partitioned by run would sort each task's whole input in memory.
                df = recording.table(self.spark)
                for run, chunk in enumerate(map(df.where, run_filters)):
                    if not chunk.isEmpty():
                        chunk.write.parquet((feed_dir / f"held/run={run}").path)
                (feed_dir / "inbox").make_folder()
                recording = Recording(((feed_dir / "inbox/*").path,), recording.schema)
            feeds.append(RecordedFeed(recording, feed_dir / "clock"))

        for run in range(runs):
            for feed, feed_dir in zip(feeds, feed_dirs):
                if (staged_dir := feed_dir / f"held/run={run}").exists():
                    staged_dir.move_to(feed_dir / f"inbox/{run}")
                if run == runs - 1 and self.closes_windows:
                    feed.finish()
            self.start(*feeds).awaitTermination()
        return self.result()

    def set_aside(self, feed_index: int = 0) -> DataFrame:
        """Return a feed's records quarantined for out-of-range timestamps, with the ``reason``."""
        return self.batch_table(
            f"feed-{feed_index}/set_aside", f"{TOPIC_SCHEMA}, reason string"
        ).read()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def batch_table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, self.path(name), schema)

    def upsert_table(
        self, name: str, schema: str, keys: Sequence[str], part: Column | None = None
    ) -> UpsertTable:
        return UpsertTable(self.spark, self.path(name), schema, keys, part=part)

    def append_to(self, name: str, rows: DataFrame) -> DataStreamWriter:
        """Append a stream to a table using Spark's built-in exactly-once file sink."""
        return rows.writeStream.format("parquet").option("path", self.path(name))

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read the committed rows of a table written by ``append_to``."""
        return read_parquet(self.spark, schema, self.path(name))

    def on_error(self, default: OnError = "drop") -> OnError:
        """Return the parser error mode for this job."""
        return "fail" if self.strict else default

    def announce(
        self, caption: str, table: BatchTable, batch_id: int, *sort_cols: str
    ) -> None:
        """Print the first rows of a committed batch if ``echo`` is set and it is not empty."""
        if self.echo:
            df = table.read_batches(batch_id)
            if not df.isEmpty():
                report(caption, df.orderBy(*sort_cols), self.echo_rows)

    def _relay(self, feed: Feed, folder: str) -> Relay | None:
        if not feed.resumable:
            return Relay(self.spark, feed, folder)
        if self.has_watermark and feed.time_slack is not None and not feed.screened:
            return ValidatingRelay(self.spark, feed, folder)
        return None

    def _checkpoint(self, may_resume: bool) -> str:
        """Check that running in this folder cannot lose data, and return the checkpoint path."""
        folder = Location(self.spark, self.folder)
        checkpoint = folder / "checkpoint"
        if not checkpoint.exists() and folder.names():
            # Batch IDs would restart at 0, and the tables would treat new batches as retries.
            raise ValueError(
                f"{self.folder} has content but no checkpoint; use a new folder"
            )
        if not may_resume and (checkpoint / "offsets").names():
            raise ValueError(
                f"a replay cannot resume the run in {self.folder}; use a new folder"
            )
        checkpoint.make_folder()
        return checkpoint.path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _build_run_filters(
    spark: SparkSession, recordings: Sequence[Recording], runs: int
) -> list[Column]:
    """Build filters that split the recordings evenly by arrival time, in run order."""
    if runs < 1:
        raise ValueError("a replay takes at least one run")
    arrival_micros, cutoffs = unix_micros("arrived_at"), []
    if runs > 1:
        times = union_all(
            recording.table(spark).select("arrived_at") for recording in recordings
        )
        quantiles = [run / runs for run in range(1, runs)]
        cutoffs = (
            times.agg(percentile_approx(arrival_micros, quantiles, 100)).first()[0]
            or []
        )
    # Compare the raw column so that predicate pushdown can skip the row groups of other chunks.
    after_cutoffs = [
        col("arrived_at") > timestamp_micros(lit(cutoff)) for cutoff in cutoffs
    ]
    return [
        after_start & ~after_end
        for after_start, after_end in pairwise([lit(True), *after_cutoffs, lit(False)])
    ]
