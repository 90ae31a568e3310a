"""Hadoop file system helpers, and scratch storage shared by all executors."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A Hadoop path wrapper for file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        matches = self._files.globStatus((self / pattern)._path) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        ]

    def make_folder(self, temporary: bool = False) -> None:
        """Create the directory. If it is new and ``temporary``, delete it on application exit."""
        is_new = not self.exists()
        self._files.mkdirs(self._path)
        if temporary and is_new:
            self._files.deleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename atomically. Fails if ``target`` exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"could not create {target.path}; is another job writing there?"
            )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Fails if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class Draft(Location):
    """A hidden staging directory that is deleted on context exit unless it has been published.

    Only drafts support removal, so the library never deletes anything it did not create.
    """

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/_drafts/{uuid.uuid4().hex}")
        self.make_folder()
        self._published = False

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info) -> None:
        if not self._published:
            self.remove()

    def publish(self, target: Location) -> None:
        """Atomically move the staged contents to ``target``."""
        self.move_to(target)
        self.path, self._path = target.path, target._path
        self._published = True

    def remove(self) -> None:
        self._files.delete(self._path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="footfall-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted on application exit."""
    scratch_dir = (
        Location(spark, get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder(temporary=True)
    return scratch_dir.path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to truncate lineage in iterative algorithms."""
    spark = rows.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that survives executor loss.

    Unlike a checkpoint, it is compressed, allows column pruning and has accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
