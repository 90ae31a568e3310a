"""Spark session set-up."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs started from several threads must not see or restore each other's settings.
_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("footfall")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily override session settings. ``defaults`` apply only to keys that are unset."""
    with _SETTINGS_LOCK:
        merged_settings = {**(defaults or {}), **settings}
        previous_settings = {key: spark.conf.get(key, None) for key in merged_settings}
        try:
            for key, value in merged_settings.items():
                if key in settings or previous_settings[key] is None:
                    spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
