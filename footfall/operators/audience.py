"""Audience reports on the output of ``parsing.user_actions`` or ``parsing.parse_timed_actions``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    hll_union_agg,
    lit,
    sequence,
    try_divide,
    when,
)

from footfall.functions.actions import REGISTER, VIEW, is_known_id, known_user_id
from footfall.operators.parsing import filter_by_behavior
from footfall.operators.ranking import build_rank_order, top_k
from footfall.operators.sketches import estimate_distinct_count, build_distinct_sketch


def daily_summary(actions: DataFrame) -> DataFrame:
    """Count views, registrations and active users per day, with cumulative registrations."""
    behavior = col("behavior")
    daily_counts = actions.groupBy("action_day").agg(
        count_if(behavior == VIEW).alias("views"),
        count_if(behavior == REGISTER).alias("registrations"),
        count_distinct(known_user_id()).alias("active_users"),
    )
    # Timed actions span at most 130 years, so the unpartitioned window has under 50,000 rows.
    return daily_counts.withColumns(
        {
            "registrations_per_view": try_divide("registrations", "views"),
            "registrations_to_date": F.sum("registrations").over(
                Window.orderBy("action_day")
            ),
        }
    )


def section_pages(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed pages per site section, with distinct known viewer counts."""
    counts = (
        filter_by_behavior(actions, VIEW)
        .groupBy("plate", "pageid")
        .agg(
            count("*").alias("views"), count_distinct(known_user_id()).alias("viewers")
        )
    )
    return top_k(counts, k, build_rank_order("views", "pageid"), per=["plate"])


def retention(actions: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same day."""
    # Each window partition has at most one row per day, regardless of user activity or cohort size.
    first_day = F.min("action_day").over(Window.partitionBy("userid"))
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (
        actions.filter(is_known_id("userid"))
        .select("userid", "action_day")
        .distinct()
        .withColumn("cohort_day", first_day)
        .groupBy("cohort_day", datediff("action_day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retained", col("active_users") / col("cohort_users"))
    )


def daily_user_sketches(actions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate known users' actions into a daily count and a bounded-size distinct-user sketch."""
    return (
        actions.filter(is_known_id("userid"))
        .groupBy(*per, "action_day")
        .agg(
            count("*").alias("actions"), build_distinct_sketch("userid").alias("users")
        )
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users from daily sketches."""
    is_current_day = col("age") == 0
    daily_sketch = hll_union_agg(when(is_current_day, col("users")))
    daily_actions = F.sum(when(is_current_day, col("actions")))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("action_day", "age").alias("action_day"))
        .agg(
            daily_actions.alias("actions"),
            estimate_distinct_count(daily_sketch, daily_actions).alias("daily_users"),
            estimate_distinct_count(hll_union_agg("users"), F.sum("actions")).alias(
                "weekly_users"
            ),
        )
        .filter(col("actions").isNotNull())
    )
