"""Predict a visitor's next request with a first-order Markov model of path transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from footfall.models.holdout import holdout_start
from footfall.operators import visits
from footfall.operators.ranking import top_k_with_total
from footfall.sources.tables import ACCESS_LOG


def top_successors(transitions: DataFrame, k: int = 3) -> DataFrame:
    """Return each path's ``k`` most frequent successors with their transition probabilities."""
    counts = visits.count_transitions(transitions)
    top_counts = top_k_with_total(
        counts, k, "moves", "to_path", per=["from_path"], total="leaving"
    )
    probability = (col("moves") / col("leaving")).alias("probability")
    return top_counts.select("from_path", "rank", "to_path", probability)


def hit_rate(successors: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return one row with the count and share of transitions served by prefetching successors."""
    counts = visits.count_transitions(transitions).join(
        successors, ["from_path", "to_path"], "left"
    )
    hits = when(col("rank").isNotNull(), col("moves"))
    return counts.agg(
        coalesce(F.sum("moves"), lit(0)).alias("moves"),
        coalesce(F.sum(hits), lit(0)).alias("predicted_moves"),
    ).withColumn("hit_rate", try_divide("predicted_moves", "moves"))


def next_path_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict up to three paths to prefetch after each path, holding out the log's last week."""
    train_df, _ = _train_test_split(spark, data_dir)
    return top_successors(train_df)


def next_path_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the hit rate of ``next_path_prediction`` on the holdout week's transitions."""
    train_df, test_df = _train_test_split(spark, data_dir)
    return hit_rate(top_successors(train_df), test_df)


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log = ACCESS_LOG.read(spark, data_dir)
    transitions = visits.extract_transitions(visits.stage_clicks(log))
    is_train = col("to_time") < lit(holdout_start(log))
    return transitions.filter(is_train), transitions.filter(~is_train)
