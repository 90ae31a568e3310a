"""Registry of the reports and streaming jobs exposed by the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.models import (
    crawlers,
    forecast,
    next_path,
    path_sets,
    recommendations,
    returns,
    segments,
)
from footfall.plans import actions, consumers, loads, navigation, pages, traffic
from footfall.streaming import (
    audience,
    ingest,
    page_history,
    page_totals,
    page_windows,
    preview,
    registrations,
    signups,
    silences,
    takeover,
)
from footfall.streaming.job import StreamJob

Report = Callable[[SparkSession, str], DataFrame]

REPORT_MODULES = (
    *(pages, traffic, navigation, actions, consumers, loads),
    *(page_windows, page_totals, registrations, ingest, audience, silences),
    *(page_history, takeover, signups),
    *(forecast, next_path, segments, recommendations, crawlers, returns, path_sets),
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "preview-top-pages": preview.TopPagesPreview,
    "window-top-pages": page_windows.WindowTopPages,
    "window-page-counts": page_windows.WindowPageCounts,
    "page-count-history": page_history.PageCountHistory,
    "running-top-pages": page_totals.RunningTopPages,
    "consumer-takeover": takeover.ConsumerTakeover,
    "backfilled-top-pages": page_totals.BackfilledTopPages,
    "page-totals": page_totals.PageTotals,
    "expiring-page-totals": page_totals.ExpiringPageTotals,
    "heavy-pages": page_totals.HeavyHitterPages,
    "registration-monitor": registrations.RegistrationMonitor,
    "registration-windows": registrations.RegistrationWindows,
    "registration-spikes": registrations.RegistrationSpikes,
    "event-time-registrations": registrations.EventTimeRegistrations,
    "hits-and-registrations": registrations.HitsAndRegistrations,
    "signup-outcomes": signups.SignupOutcomes,
    "section-windows": audience.SectionWindows,
    "user-sessions": audience.UserSessions,
    "archive": ingest.TopicArchive,
    "action-quarantine": ingest.ActionQuarantine,
    "split-formats": ingest.SharedTopicSplit,
    "drop-resends": ingest.ResendFilter,
    "partition-silences": silences.PartitionSilences,
}


def reports() -> dict[str, Report]:
    """Return the public ``(spark, data_dir)`` functions in the report modules, keyed by name."""
    return {
        name: member
        for module in REPORT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def summary(obj: object) -> str:
    """Return the first line of an object's docstring."""
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
