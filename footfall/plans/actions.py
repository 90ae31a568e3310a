"""Reports on user actions: registrations, audience, and action feed delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from footfall.functions.actions import REGISTER, TIMESTAMP_POSITION, parse_long
from footfall.operators import audience, delivery, parsing
from footfall.operators.windows import window_counts
from footfall.sources.tables import ACTION_LOG, ACTION_SOCKET, ACTION_TOPIC


def action_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every action log line, including malformed ones, into positional tokens."""
    tokens = parsing.tokenize_actions(ACTION_LOG.read(spark, data_dir), on_error="keep")
    return tokens.select(
        "line_id", "tokens", size("tokens").cast("long").alias("token_count")
    )


def registration_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select registration lines by token position; ``typed`` flags those that parse as actions."""
    tokens = parsing.tokenize_actions(
        parsing.filter_lines_containing(ACTION_LOG.read(spark, data_dir), REGISTER)
    )
    is_parseable = parse_long(get("tokens", TIMESTAMP_POSITION)).isNotNull()
    return parsing.filter_by_token(tokens).select(
        "line_id", "line", is_parseable.alias("typed")
    )


def registration_windows_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count action log registrations in sliding event-time windows, for a deterministic result."""
    actions = parsing.parse_timed_actions(
        parsing.filter_lines_containing(ACTION_LOG.read(spark, data_dir), REGISTER)
    )
    return window_counts(
        actions, "event_time", col("behavior") == REGISTER, "registrations"
    )


def archived_registration_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the streaming registration counts, including zeros, from the stored action topic."""
    actions = parsing.user_actions(ACTION_TOPIC.read(spark, data_dir), on_error="keep")
    is_registration = col("behavior") == REGISTER
    return window_counts(
        actions, "arrived_at", is_registration, "registrations", fill="all"
    )


def daily_registration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, active users and registrations, with a running total of registrations."""
    return audience.daily_summary(
        parsing.parse_timed_actions(ACTION_LOG.read(spark, data_dir))
    )


def section_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per site section, with their viewer counts."""
    return audience.section_pages(
        parsing.user_actions(ACTION_LOG.read(spark, data_dir))
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of users first seen on the same day."""
    return audience.retention(
        parsing.parse_timed_actions(ACTION_LOG.read(spark, data_dir))
    )


def socket_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action lines that the topic or the socket dropped or duplicated."""
    return delivery.find_mismatched_lines(
        topic=ACTION_TOPIC.read(spark, data_dir),
        socket=ACTION_SOCKET.read(spark, data_dir),
    )


def registration_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registration counts by arrival time and event time to show the effect of delays."""
    records = parsing.filter_lines_containing(
        ACTION_TOPIC.read(spark, data_dir), REGISTER
    )
    return delivery.compare_arrival_and_event_time(
        parsing.filter_by_behavior(parsing.parse_timed_actions(records))
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per partition, for choosing the allowed lateness."""
    return delivery.arrival_delays(
        parsing.parse_timed_actions(ACTION_TOPIC.read(spark, data_dir))
    )
