import pytest
from pyspark.sql.functions import col

from footfall.functions.clock import Windows
from footfall.operators.windows import window_counts
from tests.support import T0, at, make_df, collect_sorted_rows

MATCHES_PER_SLIDE = [0, 0, 1, 1, 0, 2, 0, 0, 2, 0, 0]


def counts(spark, fill, windows=Windows(), matches_per_slide=MATCHES_PER_SLIDE):
    rows = [(at(5 * slide), "view") for slide in (0, len(matches_per_slide) - 1)]
    for slide, match_count in enumerate(matches_per_slide):
        rows += [(at(5 * slide + 4.999999 * i), "register") for i in range(match_count)]
    df = make_df(spark, rows, "time timestamp, behavior string")
    result = window_counts(
        df, "time", col("behavior") == "register", "n", windows, fill
    )
    return {
        start - T0: n for start, n in collect_sorted_rows(result, "window_start", "n")
    }


def test_fill_all_emits_every_window_in_input_range(spark):
    expected = [0, 0, 1, 2, 1, 2, 2, 0, 2, 2, 0, 0]
    assert counts(spark, "all") == dict(zip(range(-5, 55, 5), expected, strict=True))


def test_fill_after_first_starts_at_first_match(spark):
    expected = [1, 2, 1, 2, 2, 0, 2, 2, 0, 0]
    assert counts(spark, "after_first") == dict(
        zip(range(5, 55, 5), expected, strict=True)
    )
    assert counts(spark, "after_first", matches_per_slide=[0, 0]) == {}


@pytest.mark.parametrize(
    "windows", [Windows.tumbling(5), Windows(10, 5), Windows(60, 2)], ids=str
)
def test_matches_are_counted_in_every_containing_window(spark, windows):
    counts_by_window = counts(spark, "none", windows)
    assert all(counts_by_window.values())
    assert sum(counts_by_window.values()) == windows.overlap * sum(MATCHES_PER_SLIDE)


@pytest.mark.parametrize("length, slide", [(10, 0), (5, 10), (10, 3)])
def test_length_must_be_a_multiple_of_the_slide(length, slide):
    with pytest.raises(ValueError):
        Windows(length, slide)
