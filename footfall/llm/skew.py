"""Salted join for skewed keys when the other side is too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.operators.joins import MAX_HOT_KEYS

ROWS_PER_SALT = 16
MAX_SALTS = 1024


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, salting the hot keys of ``left`` to spread them across tasks.

    Matching rows in ``right`` are replicated for each salt. Only the counts of the ``MAX_HOT_KEYS``
    most frequent keys are broadcast; no other key holds more than 0.1% of the rows. ``left`` is
    scanned twice and its rows must be distinct.
    """
    keys = list(keys)
    counts = left.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = broadcast(counts.orderBy(desc("_rows"), *keys).limit(MAX_HOT_KEYS))
    n_salts = least(ceil(coalesce("_rows", lit(1)) / ROWS_PER_SALT), lit(MAX_SALTS))
    row_salt = pmod(xxhash64(*left.columns), n_salts)
    all_salts = sequence(lit(0), n_salts - 1)
    salted = left.join(hot_keys, keys, "left").withColumn("_salt", row_salt)
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(all_salts)
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_rows", "_salt")
