"""Test the log line parsers. All lines are synthetic, and some are intentionally malformed."""

import calendar
import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from footfall.operators import parsing
from tests.support import access_line, make_lines_df, collect_sorted_rows

EXPECTED_PAGE_BY_LINE = {
    'h "GET /a/x.jsp HTTP/1.1" 200 1': "x.jsp",
    'h "GET /a/ HTTP/1.1" 200 1': "",
    'h "POST /b/x.jsp HTTP/1.1" 404 -': "x.jsp",
    'h "GET /a/x.jsp?q=1 HTTP/1.1" 200 1': "x.jsp?q=1",
    'h "GET /a/x.jsp?to=/c/d HTTP/1.1" 200 1': "d",
    'h "OPTIONS * HTTP/1.1" 200 1': "*",
    'h "GET /a/my page.jsp HTTP/1.1" 200 1': "my page.jsp",
    'h "GET /a/x.jsp HTTP/1.1" 200 1 "-" "Agent/5.0 (X11)"': "5.0",
    'h "GET  HTTP/1.1" 400 0': "",
    f'h "GET /{"x" * 200_000} HTTP/1.1"': "x" * 200_000,
}
LINES_WITHOUT_PAGE = {
    None: "null_line",
    "": "blank",
    "  ": "blank",
    "\t": "too_few_quotes",
    'h "GET /a/x.jsp HTTP/1.1': "too_few_quotes",
    'h "GET /a/x.jsp" 200 1': "short_request",
    'h "-" 408 0': "short_request",
}
VALID_REGISTRATIONS = [
    "d 1 u p c register",
    "d 1 u p c register extra",
    "d 1 u p c register  ",
    "d +1 u p c register",
    "d -9223372036854775808    register",
]
OTHER_ACTIONS = ["d 1 u p c Register", "d 1 u p c register\r", "d 1  u p c register"]
BAD_TIMESTAMP_REGISTRATIONS = [
    f"d {time} u p c register" for time in ("x", "", "1.5", 2**63, "\t1", "1\n", "١")
]
SHORT_ACTIONS = {
    None: "null_line",
    "": "too_few_tokens",
    "d 1 u p c ": "too_few_tokens",
}

FEW_LARGE_EXAMPLES = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def lines_strategy(*fragments):
    line_strategy = st.lists(st.sampled_from(fragments), min_size=8, max_size=16).map(
        "".join
    )
    return st.lists(line_strategy, min_size=30, max_size=60)


def test_page_is_last_segment_between_outer_quotes_and_spaces(spark):
    hits_df = parsing.page_hits(
        make_lines_df(spark, [*EXPECTED_PAGE_BY_LINE, *LINES_WITHOUT_PAGE])
    )
    assert dict(collect_sorted_rows(hits_df, "line", "page")) == EXPECTED_PAGE_BY_LINE


def test_keep_mode_returns_malformed_lines_with_reason_and_null_fields(spark):
    malformed_df = parsing.page_hits(
        make_lines_df(spark, LINES_WITHOUT_PAGE), on_error="keep"
    )
    assert (
        dict(collect_sorted_rows(malformed_df, "line", "reason")) == LINES_WITHOUT_PAGE
    )
    assert set(collect_sorted_rows(malformed_df, "request", "target", "page")) == {
        (None, None, None)
    }


@FEW_LARGE_EXAMPLES
@given(lines_strategy('"', " ", " ", "/", "a", "é", "\n"))
def test_page_parser_matches_python_string_slicing(spark, lines):
    def extract_between(text, sep):
        return (
            text[text.index(sep) + 1 : text.rindex(sep)]
            if text.count(sep) > 1
            else None
        )

    targets = (extract_between(extract_between(line, '"') or "", " ") for line in lines)
    expected = [
        (n, text.rpartition("/")[2])
        for n, text in enumerate(targets)
        if text is not None
    ]
    assert (
        collect_sorted_rows(
            parsing.page_hits(make_lines_df(spark, lines)), "line_id", "page"
        )
        == expected
    )


@FEW_LARGE_EXAMPLES
@given(lines_strategy(" ", " 7 ", "-", "9999999999", "x", "\t"))
def test_action_parser_matches_python_string_split(spark, lines):
    expected = []
    for line_id, line in enumerate(lines):
        tokens = line.rstrip(" ").split(" ")
        if len(tokens) >= 6 and re.fullmatch("[+-]?[0-9]+", tokens[1]):
            if -(2**63) <= int(tokens[1]) < 2**63:
                expected.append((line_id, tokens[0], int(tokens[1]), *tokens[2:6]))
    assert (
        collect_sorted_rows(
            parsing.user_actions(make_lines_df(spark, lines)).drop("line")
        )
        == expected
    )


def test_typed_filter_requires_valid_timestamp_but_positional_filter_does_not(spark):
    lines_df = make_lines_df(
        spark,
        [
            *VALID_REGISTRATIONS,
            *OTHER_ACTIONS,
            *BAD_TIMESTAMP_REGISTRATIONS,
            *SHORT_ACTIONS,
        ],
    )
    typed_df = parsing.filter_by_behavior(parsing.user_actions(lines_df))
    positional_df = parsing.filter_by_token(parsing.tokenize_actions(lines_df))
    assert {row.line for row in typed_df.collect()} == {*VALID_REGISTRATIONS}
    assert {row.line for row in positional_df.collect()} == {
        *VALID_REGISTRATIONS,
        *BAD_TIMESTAMP_REGISTRATIONS,
    }


def test_only_trailing_empty_tokens_are_dropped(spark):
    expected = {
        "": [""],
        "   ": [],
        " a  b  ": ["", "a", "", "b"],
        "a\tb\t": ["a\tb\t"],
    }
    tokens_df = parsing.tokenize_actions(
        make_lines_df(spark, expected), on_error="keep"
    )
    assert dict(collect_sorted_rows(tokens_df, "line", "tokens")) == expected


@pytest.mark.parametrize("line, reason", LINES_WITHOUT_PAGE.items())
def test_strict_page_parser_fails_even_when_no_field_is_used(spark, line, reason):
    with pytest.raises(SparkRuntimeException, match=reason):
        parsing.page_hits(
            make_lines_df(spark, [access_line(), line]), on_error="fail"
        ).count()


@pytest.mark.parametrize(
    "line, reason", [*SHORT_ACTIONS.items(), ("d x u p c v", "bad_timestamp")]
)
def test_strict_typed_parser_fails_on_malformed_lines_filtered_downstream(
    spark, line, reason
):
    actions_df = parsing.user_actions(make_lines_df(spark, [line]), on_error="fail")
    with pytest.raises(SparkRuntimeException, match=reason):
        parsing.filter_by_behavior(actions_df).filter("timestamp > 0").count()


def test_strict_token_parser_fails_only_on_short_lines(spark):
    def count_registrations(lines):
        return parsing.filter_by_token(
            parsing.tokenize_actions(make_lines_df(spark, lines), "fail")
        ).count()

    assert count_registrations(BAD_TIMESTAMP_REGISTRATIONS) == len(
        BAD_TIMESTAMP_REGISTRATIONS
    )
    for line, reason in SHORT_ACTIONS.items():
        with pytest.raises(SparkRuntimeException, match=reason):
            count_registrations([line])


def test_fail_and_drop_modes_match_on_valid_lines(spark):
    for parse, lines in [
        (parsing.page_hits, EXPECTED_PAGE_BY_LINE),
        (parsing.user_actions, VALID_REGISTRATIONS),
    ]:
        valid_df = make_lines_df(spark, lines)
        assert collect_sorted_rows(parse(valid_df, "fail")) == collect_sorted_rows(
            parse(valid_df, "drop")
        )


def test_unknown_error_mode_is_rejected(spark):
    with pytest.raises(ValueError, match="on_error"):
        parsing.page_hits(make_lines_df(spark, []), on_error="ignore")


def test_request_fields_are_typed_and_utc_offset_is_applied(spark):
    line = 'h - ann [01/Jan/1970:00:00:05 +0130] "PUT /a;x=1?y HTTP/2.0" 007 - "agent"'
    (request,) = collect_sorted_rows(
        parsing.parse_requests(make_lines_df(spark, [line])), *parsing.REQUEST_COLUMNS
    )
    assert request[:4] == ("h", "ann", -5395, date(1969, 12, 31))
    assert request[4:] == ("PUT", "/a;x=1?y", "/a", "HTTP/2.0", 7, None)


def test_accepts_only_valid_dates_from_1970_to_2099(spark):
    lines, expected = [], []
    for year, month, day in product(
        range(1969, 2101), range(1, 13), (0, 1, 19, *range(28, 33))
    ):
        timestamp = f"{day:02}/{calendar.month_abbr[month]}/{year}:23:59:58 -0030"
        if 1970 <= year <= 2099 and 1 <= day <= calendar.monthrange(year, month)[1]:
            expected.append(
                (len(lines), calendar.timegm((year, month, day, 23, 59, 58)) + 1800)
            )
        lines.append(f'h - - [{timestamp}] "GET / HTTP/1.1" 200 1')
    requests_df = parsing.parse_requests(make_lines_df(spark, lines))
    assert collect_sorted_rows(requests_df, "line_id", "request_time") == expected


def test_very_long_target_is_not_truncated(spark):
    target = "/" + "x" * 500_000
    assert (
        parsing.parse_requests(make_lines_df(spark, [access_line(target)])).first().path
        == target
    )
