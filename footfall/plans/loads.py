"""Load raw log lines into stored tables."""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hll_union,
    hll_union_agg,
    lit,
    unix_date,
)

from footfall.folders import materialize, create_scratch_folder
from footfall.functions.actions import ACTION_FIELDS
from footfall.operators import audience, parsing, traffic
from footfall.operators.joins import broadcast_if_small
from footfall.sinks.tables import Combiner, PartitionedTable, UpsertTable, write_table
from footfall.sources.tables import ACCESS_LOG, ACTION_LOG

log = logging.getLogger(__name__)

# Maps each pairwise combiner to the equivalent aggregate function.
AGGREGATE_BY_COMBINER = {add: F.sum, greatest: F.max, hll_union: hll_union_agg}


def load_page_hits(lines: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the request, target and page of each access line to a new table and return it."""
    hits = parsing.page_hits(lines, "fail" if strict else "drop")
    return write_table(hits.select("line_id", "request", "target", "page"), path)


def load_user_actions(lines: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Parse action lines into a new table of typed actions and return it."""
    actions = parsing.user_actions(lines, "fail" if strict else "drop")
    return write_table(actions.select("line_id", *ACTION_FIELDS), path)


def quarantine_access_lines(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write lines with a parseable page to one table, then quarantine and return the rest."""
    write_table(parsing.page_hits(lines).select(*lines.columns), accepted_path)
    return write_table(
        parsing.get_rejected_rows(parsing.page_hits, lines), quarantine_path
    )


@dataclass(frozen=True)
class RequestLoadResult:
    """The request table after a load, with counts of loaded and rejected input lines."""

    table: DataFrame
    loaded: int
    left_out: int


def load_requests(lines: DataFrame, path: str) -> RequestLoadResult:
    """Write well-formed access lines to a table partitioned by ``request_day`` and ``file_day``.

    A load replaces only the rows previously loaded from the same files. Files can therefore arrive
    individually, late or more than once, and late lines land in their request day's partition.
    """
    file_keys = _file_key_columns(lines)
    file_counts = materialize(lines.groupBy(*file_keys).count())
    days = distinct_days(file_counts, "file_day")
    input_files = broadcast_if_small(file_counts.select(*file_keys))
    requests = parsing.parse_requests(lines).select(
        "line_id", *parsing.REQUEST_COLUMNS, *file_keys
    )
    table = PartitionedTable(
        lines.sparkSession, path, requests.schema, ["request_day", "file_day"]
    )

    def filter_stored_rows(join_type: str) -> DataFrame:
        return (
            table.read()
            .filter(col("file_day").isin(days))
            .join(input_files, file_keys, join_type)
        )

    if days:
        table.replace(
            requests.unionByName(filter_stored_rows("left_anti")), "file_day", days
        )
    loaded_count = filter_stored_rows("left_semi").count()
    rejected_count = (file_counts.agg(F.sum("count")).first()[0] or 0) - loaded_count
    log.info(
        "loaded %d requests into %s, left out %d lines",
        loaded_count,
        path,
        rejected_count,
    )
    return RequestLoadResult(
        table.read().drop(*file_keys), loaded_count, rejected_count
    )


@dataclass
class DailySummary:
    """A daily summary table that is updated incrementally as log files arrive.

    ``summarise`` aggregates lines into per-file summary rows, and ``combine`` merges their values
    into the stored ones, so late lines update the earlier days they belong to. The manifest of
    loaded files is committed atomically with the aggregates.

    Each file's contribution is also stored. If a file is reloaded with more lines, such as one day
    of a log without server names, its previous sums are retracted to avoid double counting.
    """

    table: UpsertTable
    summarise: Callable[[DataFrame, list[str]], DataFrame]
    combine: Mapping[str, Combiner]

    def load(
        self, lines: DataFrame, file_days: Collection[date] | None = None
    ) -> list[date]:
        """Merge files that are new or have grown, restricted to ``file_days`` if given.

        Returns the days of the merged files. Lines of other files are not read. Pass complete
        files: one with fewer lines than previously loaded is skipped with a warning.
        """
        if file_days is not None:
            lines = lines.filter(col("file_day").isin(list(file_days)))
        changes = self.table.changes
        file_keys = _file_key_columns(lines)
        last_batch_id = changes.last_id()
        load_id = uuid.uuid4().hex
        file_counts = lines.groupBy(*file_keys).agg(
            count("*").alias("lines"), lit(load_id).alias("load")
        )
        manifest = changes.attachment(last_batch_id, file_counts.schema.toDDL())
        line_delta = col("lines") - coalesce("loaded_lines", lit(0))
        loaded_files = manifest.toDF(*file_keys, "loaded_lines", "earlier_load")
        changed_files = materialize(
            file_counts.join(loaded_files, file_keys, "left").filter(line_delta != 0)
        )
        if truncated_file := changed_files.filter(line_delta < 0).first():
            log.warning(
                "left out files with fewer lines than were loaded, such as %s",
                truncated_file,
            )
        pending_files = changed_files.filter(line_delta > 0)
        if not (days := distinct_days(pending_files, "file_day")):
            return days

        pending_keys = broadcast_if_small(pending_files.select(*file_keys))
        pending_lines = lines.filter(col("file_day").isin(days)).join(
            pending_keys, file_keys, "left_semi"
        )
        deltas = write_table(
            self.summarise(pending_lines, file_keys), self._added_by(load_id)
        )
        additive_columns = [
            name for name, combiner in self.combine.items() if combiner is add
        ]
        for (previous_load_id,) in (
            pending_files.select("earlier_load").dropna().distinct().collect()
        ):
            reloaded_files = pending_files.filter(
                col("earlier_load") == previous_load_id
            )
            previous_summary = lines.sparkSession.read.parquet(
                self._added_by(previous_load_id)
            )
            retractions = previous_summary.withColumns(
                {name: -col(name) for name in additive_columns}
            )
            deltas = deltas.unionByName(
                retractions.join(reloaded_files, file_keys, "left_semi")
            )
        agg_exprs = (
            AGGREGATE_BY_COMBINER[combiner](name).alias(name)
            for name, combiner in self.combine.items()
        )
        deltas = materialize(deltas.groupBy(*self.table.keys).agg(*agg_exprs))
        self.table.upsert(
            last_batch_id + 1,
            self.table.combined(deltas, self.combine),
            attachment=manifest.join(pending_keys, file_keys, "left_anti").union(
                pending_files.select(*file_counts.columns)
            ),
        )
        return days

    def _added_by(self, load_id: str) -> str:
        return f"{self.table.changes.folder.path}/_by_file/{load_id}"


def _file_key_columns(lines: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a log file."""
    return (
        ["file_day", "server_name"] if "server_name" in lines.columns else ["file_day"]
    )


def distinct_days(rows: DataFrame, column: str) -> list[date]:
    """Return the distinct dates in a column, in ascending order."""
    return sorted(row[column] for row in rows.select(column).distinct().collect())


def daily_path_hits_table(spark: SparkSession, path: str) -> DailySummary:
    """Return the summary table of hits per request day and path, loaded from access lines."""
    schema = "request_day date, path string, hits bigint, late_hits bigint, last_file_day date"
    return DailySummary(
        UpsertTable(
            spark, path, schema, ["request_day", "path"], part=unix_date("request_day")
        ),
        lambda lines, file_keys: traffic.daily_path_hits(
            parsing.parse_requests(lines), file_keys
        ),
        {"hits": add, "late_hits": add, "last_file_day": greatest},
    )


def daily_users_table(spark: SparkSession, path: str) -> DailySummary:
    """Return the summary table of daily active-user HLL sketches, loaded from action lines."""
    schema = "action_day date, actions bigint, users binary"
    return DailySummary(
        UpsertTable(spark, path, schema, keys=["action_day"]),
        lambda lines, file_keys: audience.daily_user_sketches(
            parsing.parse_timed_actions(lines), file_keys
        ),
        {"actions": add, "users": hll_union},
    )


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access log into a table of request, target and page."""
    return load_page_hits(
        ACCESS_LOG.read(spark, data_dir), _new_table_path(spark, "page_hits")
    )


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the action log into a table of typed actions."""
    return load_user_actions(
        ACTION_LOG.read(spark, data_dir), _new_table_path(spark, "user_actions")
    )


def access_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access lines that would fail a strict page count, with the rejection reason."""
    table_paths = _new_table_path(spark, "accepted"), _new_table_path(
        spark, "quarantine"
    )
    rejected = quarantine_access_lines(ACCESS_LOG.read(spark, data_dir), *table_paths)
    return rejected.select("line_id", "reason", "line")


def access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access log into a fully typed request table, partitioned by day."""
    return load_requests(
        ACCESS_LOG.read(spark, data_dir), _new_table_path(spark, "requests")
    ).table


def daily_path_hits_upsert(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Load the access log in several increments and return the daily hits per path."""
    lines = ACCESS_LOG.read(spark, data_dir)
    summary = daily_path_hits_table(spark, _new_table_path(spark, "daily_path_hits"))
    days = distinct_days(lines, "file_day")
    for increment in range(1, increments + 1):
        summary.load(lines, days[: len(days) * increment // increments])
    return summary.table.read()


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users from stored daily sketches."""
    summary = daily_users_table(spark, _new_table_path(spark, "daily_users"))
    summary.load(ACTION_LOG.read(spark, data_dir))
    return audience.rolling_active_users(summary.table.read())


def _new_table_path(spark: SparkSession, name: str) -> str:
    return f"{create_scratch_folder(spark, 'load')}/{name}"
