"""Reports on tiny sites whose rows were worked out by hand, independently of any SQL."""

import pytest

from footfall.models import path_sets
from footfall.plans import actions, consumers, pages, traffic
from footfall.streaming import ingest, page_totals, registrations, takeover
from tests.support import (
    T0,
    access_line,
    action_line,
    at,
    day,
    records,
    collect_sorted_rows,
    write_site,
)

# T0 is an hour before midnight.
MIDNIGHT, DAY = 3600, 86_400


def access_log(*lines, server="web", filed=0) -> list[tuple]:
    return [
        (1000 * filed + n, server, day(filed), line) for n, line in enumerate(lines)
    ]


def action_log(*lines) -> list[tuple]:
    return [(n, day(9), line) for n, line in enumerate(lines)]


def view(seconds=0, user="1", page="1", plate="pets") -> str:
    return action_line("view", seconds, user, page, plate)


# Each report with its tables and its rows.
EXAMPLES = {
    pages.daily_top_pages: (
        {
            "access_log": access_log(
                *(access_line(f"/{n}", DAY) for n in [*range(11), 9]), "cut"
            )
            + access_log(access_line("/x/"), filed=1)
        },
        [
            (day(0), 1, "9", 2, 2 / 12),
            *(
                (day(0), n, page, 1, 1 / 12)
                for n, page in enumerate([*"01", "10", *"234567"], 2)
            ),
            (day(1), 1, "", 1, 1.0),
        ],
    ),
    pages.page_total_history: (
        {
            "access_topic": records(
                [(s, access_line("/a")) for s in (0, 1.99, 2, 9)] + [(20, None)]
            )
        },
        [
            ("a", T0, 2, 2, T0 + 2),
            ("a", T0 + 2, 1, 3, T0 + 8),
            ("a", T0 + 8, 1, 4, None),
        ],
    ),
    traffic.top_pages_per_folder: (
        {
            "access_log": access_log(
                *map(access_line, ["/x/c?u=/y", "/x/c;s", "/x/b", "/x/", "*"])
            )
        },
        [("", 1, "*", 1, 1), ("/x/", 1, "c", 2, 4), ("/x/", 2, "", 1, 4)],
    ),
    traffic.daily_trending_paths: (
        {
            "access_log": access_log(
                *(
                    access_line("/up", s)
                    for s in (MIDNIGHT - 1, MIDNIGHT, MIDNIGHT, 3 * DAY)
                ),
                *(access_line("/level", s) for s in (0, DAY)),
            )
        },
        [
            (day(0), 1, "/level", 1, 0, 1),
            (day(0), 2, "/up", 1, 0, 1),
            (day(1), 1, "/up", 2, 1, 1),
            (day(3), 1, "/up", 1, 0, 1),
        ],
    ),
    traffic.traffic_rollup: (
        {
            "access_log": access_log(
                access_line(size="7"), access_line(status=404, size="-")
            )
            + access_log(access_line(size="5"), "cut", server="other", filed=2)
        },
        [
            (0, None, None, None, 3, 1, 12),
            (1, day(0), None, None, 3, 1, 12),
            (2, day(0), "other", None, 1, 1, 5),
            (2, day(0), "web", None, 2, 1, 7),
            (3, day(0), "other", 200, 1, 1, 5),
            (3, day(0), "web", 200, 1, 1, 7),
            (3, day(0), "web", 404, 1, 1, 0),
        ],
    ),
    traffic.top_failing_paths: (
        {
            "access_log": access_log(
                *(
                    access_line("/a?q", n, status=s)
                    for n, s in enumerate([400, 400, 599, 399, 600])
                )
            )
        },
        [(400, 1, "/a", 2, 5, 0.4, T0 + 1), (599, 1, "/a", 1, 5, 0.2, T0 + 2)],
    ),
    traffic.heavy_hosts: (
        {
            "access_log": access_log(
                *(access_line(seconds=s, host="burst") for s in [7] * 10 + [99]),
                *(access_line(seconds=s, host="spread") for s in [0] * 9 + [10]),
            )
        },
        [("burst", 10, T0, 2, 11)],
    ),
    actions.daily_registration_summary: (
        {
            "action_log": action_log(
                *[action_line(seconds=MIDNIGHT - 1)] * 2,
                action_line("View", user="5"),
                *(view(2 * DAY, user) for user in ("1", "1", "null", "")),
                action_line(seconds=2 * DAY),
                "2025-03-03 -1 null null null register",
            )
        },
        [(day(0), 0, 2, 1, None, 2), (day(2), 4, 1, 1, 0.25, 3)],
    ),
    actions.section_top_pages: (
        {
            "action_log": action_log(
                *[view(page="9"), view(user="null", page="10")] * 2,
                "d -1 2  null view",
                action_line("View", user="1", page="9", plate="pets"),
            )
        },
        [("null", 1, "", 1, 1), ("pets", 1, "10", 2, 0), ("pets", 2, "9", 2, 1)],
    ),
    actions.user_retention: (
        {
            "action_log": action_log(
                *(view(0, user) for user in ("1", "1", "2", "null")),
                action_line("search", MIDNIGHT + DAY, "1"),
                view(MIDNIGHT, "3"),
            )
        },
        [(day(0), 0, 2, 2, 1.0), (day(0), 2, 1, 2, 0.5), (day(1), 0, 1, 1, 1.0)],
    ),
    actions.socket_topic_reconciliation: (
        {
            "action_topic": records(
                (0, line) for line in ["same\r\n\n", "two", "\n", "x ", None]
            ),
            "action_socket": [(at(5), line) for line in ["same", "two", "two", "x"]],
        },
        [("", 1, 0), ("two", 1, 2), ("x", 0, 1), ("x ", 1, 0)],
    ),
    actions.registration_clock_comparison: (
        {"action_topic": records([(5, action_line(seconds=4.999)), (50, view())])},
        [
            (T0 - 5, T0 + 5, 0, 1, -1),
            (T0, T0 + 10, 1, 1, 0),
            (T0 + 5, T0 + 15, 1, 0, 1),
        ],
    ),
    consumers.consumer_lag: (
        {
            "access_topic": [
                ("t", 0, offset, at(0), None, None) for offset in (10, 11, 20)
            ],
            "offset_commits": [
                *(
                    (f"at {until}", "t", 0, 1, 0, until)
                    for until in (9, 10, 15, 15, 21, 22)
                ),
                ("at 21", "t", 0, 2, 0, 3),
                ("elsewhere", "retired", 0, 1, 0, 99),
            ],
        },
        [
            ("at 10", "t", 0, 10, 21, 3, "behind"),
            ("at 15", "t", 0, 15, 21, 1, "behind"),
            ("at 21", "t", 0, 21, 21, 0, "caught_up"),
            ("at 22", "t", 0, 22, 21, 0, "ahead"),
            ("at 9", "t", 0, 9, 21, 3, "expired"),
            ("elsewhere", "t", 0, None, 21, 3, "uncommitted"),
        ],
    ),
    registrations.stream_registration_spikes: (
        {
            "action_topic": records(
                [(0, None), *[(4, action_line())] * 29, *[(304, action_line())] * 3]
                + [*[(1000, action_line())] * 30, *[(1100, action_line())] * 3]
            )
        },
        [
            (T0 + 300, T0 + 310, 3, 29),
            (T0 + 995, T0 + 1005, 30, 0),
            (T0 + 1000, T0 + 1010, 30, 0),
        ],
    ),
    ingest.stream_shared_topic_split: (
        {
            "access_topic": records(
                [(0, 'x +1 "GET /both HTTP/1.1" view'), (0, None)], "web"
            ),
            "action_topic": records(
                [(0, '"  "'), (0, '" "'), (0, "d 1 u p c  ")], "app"
            ),
        },
        [
            ("app", 0, "access", 1),
            ("app", 0, "rejected", 2),
            ("web", 0, "action", 1),
            ("web", 0, "rejected", 1),
        ],
    ),
    page_totals.backfill_then_live_top_pages: (
        {
            "access_log": access_log(access_line("/both"), access_line("/old"), "cut"),
            "access_topic": records(
                [(0, access_line("/both")), (9, access_line("/new"))]
            ),
        },
        [(1, "both", 1, 1, 2), (2, "new", 0, 1, 1), (3, "old", 1, 0, 1)],
    ),
    takeover.stream_consumer_takeover: (
        {
            "access_topic": [
                ("t", partition, offset, at(seconds), None, None)
                for partition, offset, seconds in [
                    (0, 1, 0),
                    (0, 9, 1),
                    (0, 4, 2),
                    (1, 7, 3),
                ]
            ],
            "offset_commits": [
                ("page_totals", "t", 0, 1, 0, 2),
                ("page_totals", "retired", 0, 1, 0, 5),
                ("other", "t", 1, 1, 0, 99),
            ],
        },
        [
            ("retired", 0, None, 5, 5, 0),
            ("t", 0, T0, 2, 10, 1),
            ("t", 0, T0 + 2, 10, 10, 1),
            ("t", 1, T0 + 2, 7, 8, 1),
        ],
    ),
    path_sets.frequent_path_sets: (
        {
            "access_log": access_log(
                *(
                    access_line(f"/{path}", 1801 * number)
                    for number, visit in enumerate(
                        ["abca"] * 10 + ["ad"] * 9 + ["d"] * 13
                    )
                    for path in visit
                )
            )
        },
        [
            ("/a /b", 2, 10, 10 / 32, 32 / 19),
            ("/a /b /c", 3, 10, 10 / 32, 32 * 32 / 190),
            ("/a /c", 2, 10, 10 / 32, 32 / 19),
            ("/b /c", 2, 10, 10 / 32, 3.2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    folder = tmp_path_factory.mktemp("examples")

    def run(report) -> list[tuple]:
        tables, _ = EXAMPLES[report]
        return collect_sorted_rows(
            report(spark, write_site(folder / report.__name__, **tables))
        )

    return side_by_side("report", run)


@pytest.mark.parametrize("report", EXAMPLES)
def test_report_gives_the_rows_worked_out_by_hand(results, report):
    _, expected = EXAMPLES[report]
    assert results[report].result() == expected
