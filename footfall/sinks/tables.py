"""Parquet tables with idempotent writes. Only one writer at a time is supported.

Spark replays a micro-batch after a failure, and users rerun loads. Rows are staged in a hidden
folder and renamed into place, so readers never see a partial write and retries add no duplicates.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from footfall.folders import Draft, Location
from footfall.operators.joins import broadcast_if_small

BATCH_PREFIX = "batch="
METADATA_FILE = "_note.json"
ATTACHMENT_FOLDER = "_attached/rows"
SUPERSEDED_FOLDER = "_superseded"
COMPACTION_INTERVAL = 32

BatchMetadata = Mapping[str, Any]
Combiner = Callable[[Column, Column], Column]
# Maps each partition to its (snapshot ID, number of compactions covered) pairs, oldest first.
Layout = dict[int, list[tuple[int, int]]]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class PartitionedTable:
    """A plain Parquet table partitioned by ``columns``.

    Unlike an overwrite, replacing partitions deletes no data. Superseded partitions are kept under
    ``_replaced``, which Parquet readers ignore, so a load of the wrong files can be rolled back. An
    interrupted replacement is completed the next time the table is opened.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]
    ):
        self.folder = Location(spark, path)
        self.schema = schema
        self.columns = list(columns)
        self.folder.make_folder()
        self._finish_replacement()

    def read(self) -> DataFrame:
        df = self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
        return df.select(*self.schema.names)

    def replace(self, df: DataFrame, column: str, values: Sequence[object]) -> None:
        """Replace all partitions where ``column`` is in ``values`` with the rows of ``df``."""
        partition_glob = "/".join(f"{name}=*" for name in self.columns)
        replace_glob = partition_glob.replace(
            f"{column}=*", f"{column}={{{','.join(map(str, values))}}}"
        )
        with Draft(self.folder) as staging:
            writer = df.hint("rebalance", *self.columns).write.partitionBy(
                *self.columns
            )
            writer.parquet((staging / "new").path)
            manifest = {
                "old": self.folder.find(replace_glob),
                "new": (staging / "new").find(partition_glob),
            }
            (staging / METADATA_FILE).write_text(json.dumps(manifest))
            staging.publish(self.folder / "_pending")
        self._finish_replacement()

    def _finish_replacement(self) -> None:
        pending = self.folder / "_pending"
        if not pending.exists():
            return
        manifest = json.loads((pending / METADATA_FILE).read_text())
        for partition_paths, source, target in (
            (manifest["old"], self.folder, pending / "old"),
            (manifest["new"], pending / "new", self.folder),
        ):
            for path in (
                path for path in partition_paths if not (target / path).exists()
            ):
                (target / path.rpartition("/")[0]).make_folder()
                (source / path).move_to(target / path)
        (self.folder / "_replaced").make_folder()
        pending.move_to(
            self.folder / f"_replaced/{datetime.now(UTC):%Y-%m-%dT%H-%M-%S.%f}"
        )


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read exactly the columns of ``schema``. Returns an empty DataFrame if no paths are given."""
    fields = StructType.fromDDL(schema)
    if not paths:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in fields
        )
        return spark.range(1).select(*null_columns).limit(0)
    return spark.read.schema(fields).parquet(*paths).select(*fields.names)


class BatchTable:
    """An append-only table with one ``batch=<n>`` partition per batch, readable as plain Parquet.

    A batch can store state for the next one, as JSON metadata (``note``) or an attached table.
    Both are committed atomically with the rows and are ignored by Parquet readers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._written: dict[int, Draft] = {}

    def batch_ids(self) -> list[int]:
        names = (name for name in self.folder.names() if name.startswith(BATCH_PREFIX))
        return sorted(int(name.removeprefix(BATCH_PREFIX)) for name in names)

    def last_id(self) -> int:
        """Return the highest batch ID, or -1 for an empty table."""
        return max(self.batch_ids(), default=-1)

    def write(
        self,
        batch_id: int,
        df: DataFrame,
        note: BatchMetadata | None = None,
        attachment: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Write a batch unless it already exists, and return whether it was written."""
        target = self.batch_folder(batch_id)
        if target.exists():
            # A stateful stream commits its state only when the batch is computed.
            df.write.format("noop").mode("append").save()
            return False
        with Draft(self.folder) as staging:
            writer = df.select(*self.columns, *partition_by).write.partitionBy(
                *partition_by
            )
            writer.mode("append").parquet(staging.path)
            if note is not None:
                (staging / METADATA_FILE).write_text(json.dumps(note))
            if attachment is not None:
                attachment.write.parquet((staging / ATTACHMENT_FOLDER).path)
            staging.publish(target)
        self._written[batch_id] = staging
        return True

    def write_folding(
        self, batch_id: int, df: DataFrame, every: int = COMPACTION_INTERVAL
    ) -> None:
        """Write a batch, with tiered compaction at intervals of ``every``, ``every**2`` and so on.

        The folder count grows logarithmically with the batch count. Rows are duplicated until the
        compacted batches are retired, so readers must tolerate duplicates.
        """
        span = 1
        while (batch_id + 1) % (span * every) == 0:
            span *= every
        compacted_ids = (
            [n for n in self.batch_ids() if batch_id - span < n < batch_id]
            if span > 1
            else []
        )
        self.write(
            batch_id,
            df.unionByName(self.read_batches(*compacted_ids)) if compacted_ids else df,
        )
        self.retire_batches(compacted_ids)

    def read(self) -> DataFrame:
        """Read all batches."""
        paths = [self.folder.path] if self.folder.exists() else []
        return read_parquet(self.spark, self.schema, *paths)

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream."""
        batch_glob = f"{self.folder.path}/{BATCH_PREFIX}*"
        return self.spark.readStream.schema(self.schema).parquet(batch_glob)

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, skipping any that do not exist."""
        return self.read_folders(map(self.batch_folder, batch_ids))

    def note(self, batch_id: int) -> dict[str, Any]:
        """Return a batch's metadata, or an empty dict if it has none."""
        metadata_file = self.batch_folder(batch_id) / METADATA_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def attachment(self, batch_id: int, schema: str) -> DataFrame:
        """Return a batch's attached table, or an empty DataFrame if it has none."""
        return self.read_folders(
            [self.batch_folder(batch_id) / ATTACHMENT_FOLDER], schema
        )

    def retire(self, before: int) -> None:
        """Retire all batches with an ID below ``before``. See ``retire_batches``."""
        self.retire_batches(
            batch_id for batch_id in self.batch_ids() if batch_id < before
        )

    def retire_batches(self, batch_ids: Iterable[int]) -> None:
        """Remove batches from the table, deleting only those written by this instance.

        Batches from earlier runs are moved to ``_superseded``, which is never read or listed.
        """
        for batch_id in batch_ids:
            if batch_id in self._written:
                self._written.pop(batch_id).remove()
            else:
                (self.folder / SUPERSEDED_FOLDER).make_folder()
                self.batch_folder(batch_id).move_to(
                    self.folder / f"{SUPERSEDED_FOLDER}/{batch_id}"
                )

    def batch_folder(self, batch_id: int) -> Location:
        return self.folder / f"{BATCH_PREFIX}{batch_id}"

    def read_folders(
        self, folders: Iterable[Location], schema: str | None = None
    ) -> DataFrame:
        """Read the given folders, skipping any that do not exist."""
        existing_paths = (folder.path for folder in folders if folder.exists())
        return read_parquet(self.spark, schema or self.schema, *existing_paths)


class UpsertTable:
    """A merge-on-read table with one row per key. Write cost scales with batch, not table, size.

    Changes are appended, and reads return the latest row per key. ``part`` is an integer partition
    expression derived from the keys, such as a day; a lookup reads only the partitions it needs.

    Every ``compact_every`` batches, changes are compacted into a snapshot of affected partitions.
    Older snapshots are merged in only while they cover no more compactions than the new one, so a
    partition has few snapshots and a row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 20,
        part: Column | None = None,
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.values = [name for name in self.columns if name not in self.keys]
        self.compact_every = compact_every
        self.part = (lit(0) if part is None else part).alias("part")
        self.changes = BatchTable(
            spark, f"{path}/changes", f"{schema}, _version bigint"
        )
        self.snapshots = BatchTable(spark, f"{path}/snapshots", self.changes.schema)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        delete: DataFrame | None = None,
        note: BatchMetadata | None = None,
        attachment: DataFrame | None = None,
        oldest_part: float = -math.inf,
    ) -> None:
        """Delete the keys in ``delete``, then upsert the rows of ``df``.

        Partitions below ``oldest_part`` have expired and are dropped at the next compaction.
        """
        # An even version marks a tombstone; the next odd one marks an upsert in the same batch.
        changes = df.select(*self.columns, _version_column(2 * batch_id + 1))
        if delete is not None:
            tombstones = delete.select(*self.keys, _version_column(2 * batch_id))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.changes.write(batch_id, changes, note, attachment)
        last_snapshot_id = self.snapshots.last_id()
        if batch_id - last_snapshot_id >= self.compact_every:
            self._fold(last_snapshot_id, batch_id, oldest_part)

    def combined(self, df: DataFrame, combiners: Mapping[str, Combiner]) -> DataFrame:
        """Return ``df`` with each value merged with the stored value for the same key, if any."""
        stored = self.read(df.select(*self.keys), parts=df.select(self.part))
        stored = stored.select(*self.keys, struct(*self.values).alias("_stored"))
        existing = col("_stored")
        merged_columns = {
            name: when(existing.isNull(), col(name)).otherwise(
                combiner(existing[name], col(name))
            )
            for name, combiner in combiners.items()
        }
        return (
            df.join(stored, self.keys, "left")
            .withColumns(merged_columns)
            .drop("_stored")
        )

    def read(
        self, lookup_keys: DataFrame | None = None, parts: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row per key, optionally filtered by ``lookup_keys`` and ``parts``.

        ``lookup_keys`` holds some or all key columns. It is applied during the scan, so a lookup
        shuffles only matching rows. ``parts`` has a single column listing the partitions to read.
        """
        last_snapshot_id = self.snapshots.last_id()
        uncompacted_ids = [
            batch_id
            for batch_id in self.changes.batch_ids()
            if batch_id > last_snapshot_id
        ]
        changes, layout = self.changes.read_batches(*uncompacted_ids), self._layout(
            last_snapshot_id
        )
        if parts is not None and (uncompacted_ids or layout):
            partitions = {partition for (partition,) in parts.distinct().collect()}
            changes = changes.filter(self.part.isin(partitions))
            layout = {
                partition: layout[partition] for partition in partitions & layout.keys()
            }
        df = changes.unionByName(self._snapshot_rows(layout))
        num_layers = len(uncompacted_ids) + max(map(len, layout.values()), default=0)
        if num_layers and lookup_keys is not None:
            df = df.join(
                broadcast_if_small(lookup_keys), lookup_keys.columns, "left_semi"
            )
        return (
            (self._newest(df) if num_layers > 1 else df)
            .filter(_is_live())
            .select(*self.columns)
        )

    def _layout(self, snapshot_id: int) -> Layout:
        return {
            int(partition): snapshots
            for partition, snapshots in self.snapshots.note(snapshot_id).items()
        }

    def _snapshot_rows(self, layout: Layout) -> DataFrame:
        return self.snapshots.read_folders(
            self.snapshots.batch_folder(snapshot_id) / f"part={partition}"
            for partition, snapshots in layout.items()
            for snapshot_id, _ in snapshots
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = (max_by(name, "_version").alias(name) for name in self.values)
        return df.groupBy(*self.keys).agg(
            F.max("_version").alias("_version"), *latest_values
        )

    def _fold(self, last_snapshot_id: int, batch_id: int, oldest_part: float) -> None:
        changes = self.changes.read_batches(*range(last_snapshot_id + 1, batch_id + 1))
        changes = changes.filter(self.part >= oldest_part)
        old_layout = self._layout(last_snapshot_id)
        new_layout = {
            partition: list(snapshots)
            for partition, snapshots in old_layout.items()
            if partition >= oldest_part
        }
        to_merge = {}
        for (partition,) in changes.select(self.part).distinct().collect():
            snapshots, num_compactions, to_merge[partition] = (
                new_layout.setdefault(partition, []),
                1,
                [],
            )
            while snapshots and snapshots[-1][1] <= num_compactions:
                to_merge[partition].append(snapshots.pop())
                num_compactions += to_merge[partition][-1][1]
            snapshots.append((batch_id, num_compactions))
        # Retain a tombstone as long as an older snapshot may still contain the deleted row.
        has_older_snapshots = self.part.isin(
            [partition for partition in to_merge if len(new_layout[partition]) > 1]
        )
        compacted = self._newest(changes.unionByName(self._snapshot_rows(to_merge)))
        compacted = compacted.filter(_is_live() | has_older_snapshots).select(
            "*", self.part
        )
        self.snapshots.write(
            batch_id, compacted, note=new_layout, partition_by=["part"]
        )

        # Retain the previous snapshot generation for in-flight readers.
        referenced_ids = {
            snapshot_id
            for snapshots in (*old_layout.values(), *new_layout.values())
            for snapshot_id, _ in snapshots
        }
        self.snapshots.retire_batches(
            set(self.snapshots.batch_ids())
            - referenced_ids
            - {last_snapshot_id, batch_id}
        )
        self.changes.retire(before=last_snapshot_id + 1)


def _version_column(version: int) -> Column:
    return lit(version).cast("long").alias("_version")


def _is_live() -> Column:
    return col("_version") % 2 == 1
