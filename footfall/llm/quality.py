"""Quality rules: per-document text metrics and per-host boilerplate removal.

Everything here is a Spark built-in; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.scratch import store
from footfall.llm.text import (
    WORD_PATTERN,
    let,
    unique_column_name,
    sanitize_text,
    words,
)
from footfall.operators.joins import skew_join

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``line_documents`` of a host's documents,
    regardless of host size. Lines of at most ``short_line_words`` words also recur by chance,
    especially on large hosts, so they must also appear in more than ``line_share`` of its documents.

    A document must have at least ``min_words`` words before and after boilerplate removal. Repeated
    and removed words must not exceed ``repeat_percent`` and ``removed_percent``, respectively.
    """

    line_documents: int = 3
    line_share: float = 0.005
    min_words: int = 20
    repeat_percent: int = 30
    removed_percent: int = 50
    short_line_words: int = 2


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Evaluate the quality of each text, without truncation, and strip its boilerplate. Adds:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line), ``n_repeat_words`` (words in 8-word windows that occur
      more than once in the text) and ``base_failed`` (too few words, or too many repeated ones);
    - ``removed_lines``, ``removed_words`` and ``clean_text`` (the text without boilerplate lines);
    - ``kept``: true unless ``base_failed`` is set or too little text remains after removal.

    Boilerplate matching ignores case, spacing and numeric values; blank lines are preserved.
    Identical texts on a host count once, so duplicate documents and rows do not cause false
    positives. A count equal to its threshold passes. A null text has no words, fails and stays null.
    Null hosts form a single group. ``key`` only distributes duplicates across tasks, so it may be
    null or non-unique. Empty input gives empty output, and other columns pass through unless an
    output column has the same name.
    """
    content = sanitize_text(text)
    row_col, metrics_col, removed_col = (
        unique_column_name(docs, name) for name in ("row", "measured", "removed")
    )
    row_key = struct(
        xxhash64(key).alias("key"),
        xxhash64(host).alias("host"),
        xxhash64(content).alias("content"),
    )
    boilerplate = _find_boilerplate(
        docs.select(row_key.alias("row"), content.alias("text")), thresholds
    )

    n_words = col("n_words")
    removed_words = col("removed_words")
    removed_lines = coalesce(removed_col, array())
    is_repetitive = 100 * col("n_repeat_words") > thresholds.repeat_percent * n_words
    fails_after_removal = (n_words - removed_words < thresholds.min_words) | (
        100 * removed_words > thresholds.removed_percent * n_words
    )
    return (
        # Use a generator so the metrics are computed once, however many filters reference them.
        docs.select(
            "*",
            row_key.alias(row_col),
            explode(array(measures(content))).alias(metrics_col),
        )
        .join(boilerplate.toDF(row_col, removed_col), row_col, "left")
        .withColumns({name: col(metrics_col)[name] for name in METRIC_COLUMNS})
        .withColumns(
            {
                "base_failed": (n_words < thresholds.min_words) | is_repetitive,
                "removed_lines": size(removed_lines).cast("long"),
                "removed_words": _array_sum(removed_lines["n_words"]),
                "clean_text": _remove_lines(col(text), removed_lines["place"]),
            }
        )
        .withColumn("kept", ~col("base_failed") & ~fails_after_removal)
        .drop(row_col, metrics_col, removed_col)
    )


def measures(text: Column) -> Column:
    """Compute a struct of the ``METRIC_COLUMNS`` for a non-null text."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(word_array: Column) -> Column:
        values = (
            size(word_array),
            length(concat_ws("", word_array)),
            regexp_count(text, lit(SYMBOL)),
            let(non_blank_lines, _count_duplicates),
            _count_repeated_words(word_array),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return let(words(text), build_metrics)


def _find_boilerplate(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the positions and word counts of the boilerplate lines for each row that has any."""
    normalised = regexp_replace(lower(concat_ws(" ", "words")), "[0-9]+", "0")
    lines = store(
        texts.select("row", posexplode(split("text", "\n")).alias("place", "line"))
        .select("row", "place", words(col("line")).alias("words"))
        .select(
            "row.*",
            "place",
            size("words").alias("n_words"),
            xxhash64(normalised).alias("line"),
        )
    )
    # Every text has a line at position 0, even if it is empty.
    host_counts = store(
        lines.filter(col("place") == 0)
        .groupBy("host")
        .agg(count_distinct("content").alias("host_documents"))
    )
    lines = lines.filter(col("n_words") > 0)
    repeated_lines = store(
        lines.groupBy("host", "line")
        .agg(
            count_distinct("content").alias("documents"),
            count("*").alias("uses"),
            F.max("n_words").alias("n_words"),
        )
        .filter(col("documents") > thresholds.line_documents)
    )
    exceeds_share = col("documents") > thresholds.line_share * col("host_documents")
    boilerplate_lines = store(
        skew_join(repeated_lines, host_counts, ["host"], weight="host_documents")
        .filter((col("n_words") > thresholds.short_line_words) | exceeds_share)
        .select("host", "line", "uses")
    )
    return (
        skew_join(lines, boilerplate_lines, ["host", "line"], weight="uses")
        .groupBy(struct("key", "host", "content").alias("row"))
        .agg(collect_set(struct("place", "n_words")).alias("lines"))
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    A cheap hash check rules out most texts. For the rest, the windows are sorted so that
    duplicates are adjacent.
    """
    width = REPEAT_WINDOW_WORDS
    starts = sequence(lit(1), size(word_array) - width + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(word_array, start, width))
    )

    def build_window(start: Column) -> Column:
        text = concat_ws(" ", F.slice(word_array, start, width))
        return struct(text.alias("text"), start.alias("start"))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            before = get(sorted_windows, index - 1)
            after = get(sorted_windows, index + 1)
            return (window["text"] == before["text"]) | (
                window["text"] == after["text"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(lit(width), start - get(sorted_starts, index - 1))

        return _array_sum(transform(sorted_starts, count_new_words))

    exact_count = let(
        let(sort_array(transform(starts, build_window)), find_repeated_starts),
        count_covered_words,
    )
    return (
        when(size(word_array) <= width, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda index: lines[index]), "\n")

    return when(
        size(positions) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
