"""Locate vocabulary files, read them once and broadcast them to the executors."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from footfall.folders import Location
from footfall.operators.joins import BROADCAST_BYTES


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{name}"
    )


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file so executors do not need a local copy."""
    file = Location(spark, path)
    if file.size() > BROADCAST_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(file.read_text())
