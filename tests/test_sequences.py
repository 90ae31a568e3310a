from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from footfall.operators.sequences import with_running_total, apply_with_skew_split
from tests.support import make_df, collect_sorted_rows


def test_skew_split_detects_hot_key_and_preserves_all_rows(spark):
    key = when(col("id") % 3 == 0, "proxy").when(col("id") > 9, F.hex(col("id") % 500))
    df = spark.range(90_000).withColumn("key", key)
    result = apply_with_skew_split(
        df, "key", lambda split_df, is_hot: split_df.withColumn("busy", lit(is_hot))
    )
    assert collect_sorted_rows(result.groupBy("busy").count()) == [
        (False, 60_000),
        (True, 30_000),
    ]


def test_running_totals_carry_across_blocks(spark):
    positions = [-9, -1, 0, 3, 4, 50, 2**40]
    rows = [
        (key, position, 2**i) for key in "ab" for i, position in enumerate(positions)
    ]
    df = make_df(spark, rows, "key string, position bigint, value bigint")
    next_positions = dict(zip(positions, positions[1:]))
    assert collect_sorted_rows(
        with_running_total(df, ["key"], "position", "value", block=4)
    ) == [
        (key, position, value, 2 * value - 1, next_positions.get(position))
        for key, position, value in rows
    ]
