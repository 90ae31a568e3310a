import pytest
from pyspark.errors import PySparkException

from footfall.folders import Location
from footfall.plans import loads, loads_sql
from footfall.sources.tables import ACCESS_LOG, ACTION_LOG
from tests.support import (
    access_line,
    assert_matches_sql,
    day,
    get_file_mtimes,
    make_df,
    make_lines_df,
    collect_sorted_rows,
)


def make_log_file_df(spark, day_offset, *lines, server="web"):
    rows = [
        (line_id, server, day(day_offset), line) for line_id, line in enumerate(lines)
    ]
    return make_df(spark, rows, ACCESS_LOG.schema)


def test_reload_overwrites_only_rows_from_same_source_file(spark, tmp_path):
    def load(*args, **kwargs):
        return loads.load_requests(
            make_log_file_df(spark, *args, **kwargs), str(tmp_path)
        )

    first_load = load(0, access_line("/a"), "cut line", "")
    assert (first_load.loaded, first_load.left_out) == (1, 2)
    load(1, access_line("/late"), access_line("/b", 86_400))
    requests_df = load(1, access_line("/c", 86_400), server="slow").table
    assert (tmp_path / f"request_day={day(1)}").is_dir()
    assert collect_sorted_rows(requests_df, "path") == [
        ("/a",),
        ("/b",),
        ("/c",),
        ("/late",),
    ]

    requests_df = load(1, access_line("/d", 86_400)).table
    assert collect_sorted_rows(requests_df, "request_day", "path") == [
        (day(0), "/a"),
        (day(1), "/c"),
        (day(1), "/d"),
    ]
    replaced_files = map(str, tmp_path.glob("_replaced/*/old/*/*/*.parquet"))
    assert set(collect_sorted_rows(spark.read.parquet(*replaced_files), "path")) == {
        ("/b",),
        ("/c",),
        ("/late",),
    }


def test_next_load_completes_interrupted_overwrite(spark, tmp_path, monkeypatch):
    original_move_to = Location.move_to

    def fail_on_staged_partition_move(source, target):
        if "/_pending/new/" in source.path:
            raise OSError("power cut")
        original_move_to(source, target)

    loads.load_requests(make_log_file_df(spark, 0, access_line("/old")), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "move_to", fail_on_staged_partition_move)
        loads.load_requests(
            make_log_file_df(spark, 0, access_line("/new")), str(tmp_path)
        )
    requests_df = loads.load_requests(
        make_log_file_df(spark, 1, access_line("/next")), str(tmp_path)
    ).table
    assert collect_sorted_rows(requests_df, "path") == [("/new",), ("/next",)]


def test_every_line_is_either_accepted_or_quarantined(spark, awkward, tmp_path):
    lines_df = ACCESS_LOG.read(spark, awkward)
    rejected_df = loads.quarantine_access_lines(
        lines_df, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    accepted_df = spark.read.parquet(str(tmp_path / "good"))
    assert collect_sorted_rows(
        accepted_df.unionByName(rejected_df.drop("reason"))
    ) == collect_sorted_rows(lines_df)


@pytest.mark.parametrize("load", [loads.load_page_hits, loads.load_user_actions])
def test_strict_loads_fail_on_malformed_line(spark, tmp_path, load):
    with pytest.raises(PySparkException, match="malformed line"):
        load(make_lines_df(spark, ["cut line"]), str(tmp_path / "table"), strict=True)


def test_out_of_order_incremental_loads_match_full_load(spark, awkward, tmp_path):
    lines_df = ACCESS_LOG.read(spark, awkward)
    days = loads.distinct_days(lines_df, "file_day")

    def load(file_days):
        return loads.daily_path_hits_table(spark, str(tmp_path)).load(
            lines_df, file_days
        )

    assert load(days[1::2]) == days[1::2]
    assert load(days[4:]) == days[4::2]
    assert load(None) == days[:4:2]
    mtimes_before = get_file_mtimes(tmp_path)
    assert load(days) == []
    assert get_file_mtimes(tmp_path) == mtimes_before
    table = loads.daily_path_hits_table(spark, str(tmp_path)).table
    assert_matches_sql(table.read(), awkward, loads_sql.DAILY_PATH_HITS)


@pytest.mark.parametrize("on_time", ["server_name = 'a'", "line_id % 3 = 0"])
def test_late_files_and_appended_lines_are_merged(spark, awkward, tmp_path, on_time):
    lines_df = ACCESS_LOG.read(spark, awkward)
    summary = loads.daily_path_hits_table(spark, str(tmp_path))
    summary.load(lines_df.filter(on_time))
    summary.load(lines_df)
    assert_matches_sql(summary.table.read(), awkward, loads_sql.DAILY_PATH_HITS)


def test_late_actions_are_merged_into_daily_sketches(spark, sample_site, tmp_path):
    lines_df = ACTION_LOG.read(spark, sample_site)
    summary = loads.daily_users_table(spark, str(tmp_path))
    summary.load(
        lines_df.filter("line_id % 5 > 0"),
        loads.distinct_days(lines_df, "file_day")[::2],
    )
    summary.load(lines_df)
    incremental_df = summary.table.read().selectExpr(
        "action_day", "actions", "hll_sketch_estimate(users)"
    )
    batch_df = loads.approx_rolling_active_users(spark, sample_site)
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        batch_df, "action_day", "actions", "daily_users"
    )
