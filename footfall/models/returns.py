"""Predict returning users with a logistic regression on activity recency and frequency."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    lit,
    log1p,
    unix_date,
    when,
)

from footfall.folders import materialize
from footfall.functions.actions import is_known_id
from footfall.functions.clock import DAY
from footfall.models.fitted import drop_training_summary
from footfall.models.holdout import holdout_start
from footfall.operators import parsing
from footfall.sources.tables import ACTION_LOG

HORIZON_DAYS = 7
L2_REG_PARAM = 0.01


def daily_activity(actions: DataFrame) -> DataFrame:
    """Count timed actions per known user and ``day`` (days since the Unix epoch)."""
    day = unix_date("action_day").alias("day")
    return actions.filter(is_known_id("userid")).groupBy("userid", day).count()


def build_user_features(activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Build the ``habits`` features and ``returned`` label for users seen before the cutoff."""
    days_ago = cutoff_day - col("day")
    past_days_ago = when(days_ago > 0, days_ago)
    past_actions = F.sum(when(days_ago > 0, col("count")))
    active_days = count(past_days_ago)
    features = array(
        F.log(F.min(past_days_ago)),
        F.log(past_actions),
        F.log(active_days),
        log1p(count_if(past_days_ago <= HORIZON_DAYS)),
        log1p(F.max(past_days_ago) - F.min(past_days_ago)),
        active_days / F.max(past_days_ago),
    )
    return (
        activity.groupBy("userid")
        .agg(
            past_actions.alias("past_actions"),
            bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("returned"),
            features.alias("habits"),
        )
        .filter(col("past_actions").isNotNull())
    )


def predict_returns(activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Predict each user's ``probability`` of being active in the week starting at ``cutoff_day``.

    The model is trained with a cutoff one week earlier, so its labels use only data from before
    ``cutoff_day``. If the labels have a single class, every user gets the smoothed base rate.
    """
    features = array_to_vector(col("habits"))
    train_df = materialize(build_user_features(activity, cutoff_day - HORIZON_DAYS))
    users = materialize(build_user_features(activity, cutoff_day))
    num_examples, num_returned = train_df.agg(count("*"), count_if("returned")).first()
    probability = lit((num_returned + 1) / (num_examples + 2))
    if 0 < num_returned < num_examples:
        label = col("returned").cast("int")
        labelled = train_df.withColumns({"features": features, "label": label})
        regression = LogisticRegression(regParam=L2_REG_PARAM, tol=1e-4)
        model = drop_training_summary(activity.sparkSession, regression.fit(labelled))
        users = model.transform(users.withColumn("features", features))
        probability = vector_to_array("probability")[1]
    return users.select(
        "userid", "past_actions", "returned", probability.alias("probability")
    )


def user_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's return probability and actual outcome for the action log's last week."""
    log = ACTION_LOG.read(spark, data_dir)
    activity = materialize(daily_activity(parsing.parse_timed_actions(log)))
    return predict_returns(activity, (holdout_start(log) or 0) // DAY)
