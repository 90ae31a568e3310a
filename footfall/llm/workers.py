"""Python worker utilities: package distribution, batch size limits and shared storage access."""

import io
import re
import zipfile
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from footfall.folders import Location, create_scratch_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"
PACKAGE_DIR = Path(__file__).parents[1]

_applications_with_package: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size if not already configured.

    The limit is left in place because results are evaluated lazily, after the operator returns.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(PACKAGE_DIR.parent))
    folder = create_scratch_folder(spark, PACKAGE_DIR.name)
    zip_path = Location(spark, folder) / f"{Path(folder).name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.qualified())
    _applications_with_package.add(sc.applicationId)


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    scheme, authority, file_path = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", path
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), file_path
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(file_path)}")


def chunk_text(text: str, boundary: re.Pattern, chunk_size: int) -> Iterator[str]:
    """Split ``text`` at the first ``boundary`` match after every ``chunk_size`` characters."""
    start = 0
    while len(text) - start > chunk_size and (
        match := boundary.search(text, start + chunk_size)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` over consecutive runs of the given lengths. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])
