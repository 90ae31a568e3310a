import dataclasses

import pytest

from footfall import catalog, cli
from footfall.sinks.console import report
from footfall.sources.tables import ACCESS_LOG, ACCESS_TOPIC, ACTION_LOG, ACTION_SOCKET
from tests.support import (
    T0,
    access_line,
    action_line,
    at,
    day,
    make_df,
    records,
    collect_sorted_rows,
    write_site,
)


@pytest.fixture
def footfall(spark, capsys):
    def run_cli(*args) -> list[str]:
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.strip().splitlines()

    return run_cli


@pytest.fixture
def log_file(tmp_path):
    log_path = tmp_path / "2025-03-03.log"
    targets = ["/x/b.jsp", "/y/b.jsp", "/a.jsp", "/a.jsp", "/x/"]
    log_path.write_text("\n".join([*map(access_line, targets), "cut line"]))
    return log_path


def test_top_pages_prints_title_and_ranking(footfall, log_file):
    assert footfall("top-pages", log_file) == [
        "The 2 most visited pages",
        "rank\tpage\thits",
        "1\ta.jsp\t2",
        "2\tb.jsp\t2",
    ]
    assert footfall("top-pages", log_file, "-k", 3)[-1] == "3\t\t1"


def test_import_load_and_report_end_to_end(spark, footfall, log_file, tmp_path):
    site_dir = tmp_path / "site"
    output_dir = tmp_path / "ranking"
    footfall("import-logs", "access_log", log_file, site_dir)
    output_lines = footfall(
        "load-requests", ACCESS_LOG.path(site_dir), tmp_path / "requests"
    )
    assert output_lines == ["Loaded 5 requests and left out 1 lines."]
    options = ("--rows", 1, "--sort", "hits", "--output", output_dir)
    assert footfall("report", "page_ranking", site_dir, *options)[2:] == ["\t1\t3"]
    assert spark.read.parquet(str(output_dir)).count() == 3


HIT = access_line("/x/a.jsp")
VIEW = action_line("view", user="7", page="3", plate="pets")


@pytest.mark.parametrize(
    "command, table, written, expected",
    [
        (
            "load-hits",
            ACCESS_LOG,
            "target",
            (1, "GET /x/a.jsp HTTP/1.1", "/x/a.jsp", "a.jsp"),
        ),
        (
            "load-actions",
            ACTION_LOG,
            "target",
            (1, "2025-03-03", T0 * 1000, *VIEW.split()[2:]),
        ),
        ("screen-access", ACCESS_LOG, "target/accepted", (1, "web", day(1), HIT)),
        ("update-path-hits", ACCESS_LOG, "output", (day(0), "/x/a.jsp", 1, 1, day(1))),
        ("update-daily-users", ACTION_LOG, "output", (day(0), 1, 1, 1)),
        ("update-page-totals", ACCESS_TOPIC, "output", ("a.jsp", 1)),
        (
            "deliver",
            ACCESS_TOPIC,
            "target/ledger/batch=0",
            ("some_group", "t", 0, 0, 0, 2),
        ),
    ],
)
def test_load_commands_write_expected_rows(
    spark, footfall, tmp_path, command, table, written, expected
):
    site_dir = write_site(
        tmp_path,
        access_log=[(1, "web", day(1), HIT), (2, "web", day(1), "cut line")],
        action_log=[(1, day(1), VIEW), (2, day(1), "cut line")],
        access_topic=records([(0, HIT), (0, None)]),
    )
    group_args = ["some_group"] if command == "deliver" else []
    output_args = ["--output", tmp_path / written] if written == "output" else []
    footfall(
        command, table.path(site_dir), tmp_path / "target", *group_args, *output_args
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / written))) == [
        expected
    ]


def test_stream_replays_recording_as_source(footfall, tmp_path):
    lines = [(at(0), "d x u p c register"), (at(9), action_line())]
    site_dir = write_site(tmp_path, action_socket=lines)
    recording_args = ("--recording", ACTION_SOCKET.path(site_dir))
    output_lines = footfall(
        "stream", "registration-windows", *recording_args, "--windows", 4, "--no-typed"
    )
    assert output_lines[0] == "Registrations in the last 4 seconds"
    assert output_lines[2:] == [
        f"{T0 + 4 * n}\t{T0 + 4 * n + 4}\t{(1, 0, 1)[n]}" for n in range(3)
    ]


def test_result_command_reads_persisted_job_output(footfall, tmp_path):
    site_dir = write_site(tmp_path, access_topic=records([(0, access_line())] * 2))
    job_args = ("page-totals", "--folder", tmp_path / "job", "--partitions", 1)
    footfall("stream", *job_args, "--recording", ACCESS_TOPIC.path(site_dir))
    assert footfall("result", *job_args)[1:] == ["page\thits", "a.jsp\t2"]


@pytest.mark.parametrize(
    "words",
    [
        ["archive"],
        ["archive", "--topic", "t"],
        ["archive", "--socket", "feed.example"],
        ["archive", "--socket", "feed.example:1", "--recording", "r"],
        ["hits-and-registrations", "--recording", "r"],
        ["registration-windows", "--recording", "r", "--windows", "10/3"],
    ],
)
def test_stream_rejects_invalid_sources_and_options(footfall, words):
    with pytest.raises(SystemExit):
        footfall("stream", *words)


def test_all_job_settings_have_cli_options():
    fields = {
        f.name for job in catalog.STREAM_JOBS.values() for f in dataclasses.fields(job)
    }
    assert fields - {"spark", "echo", "sources"} == set(cli.JOB_OPTIONS)


def test_report_escapes_control_characters(spark, capsys):
    report("Pages", make_df(spark, [("\x1b[2J",), (None,)], "page string"))
    assert capsys.readouterr().out.split() == ["Pages", "page", r"'\x1b[2J'", "null"]
