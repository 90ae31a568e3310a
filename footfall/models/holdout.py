"""Time-based train/test split that holds out the last week of a log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from footfall.functions.clock import DAY


def holdout_start(log: DataFrame, days: int = 7) -> int | None:
    """Return the start of the log's last ``days`` file days in epoch seconds, or None if empty."""
    last_day = log.agg(unix_date(F.max("file_day"))).first()[0]
    return None if last_day is None else (last_day - days + 1) * DAY
