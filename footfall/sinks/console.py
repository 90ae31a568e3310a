"""Human-readable console output."""

from itertools import chain, islice

from pyspark.sql import DataFrame


def report(caption: str, df: DataFrame, limit: int | None = None) -> None:
    """Print a caption followed by tab-separated rows, up to ``limit`` rows if given."""
    row_iter = df.toLocalIterator() if limit is None else iter(df.take(limit))
    # Prefetch the first row so that a failing query prints no header.
    prefetched = list(islice(row_iter, 1))
    print(caption)
    print(*df.columns, sep="\t")
    for row in chain(prefetched, row_iter):
        print(*map(_escape_control_chars, row), sep="\t")
    print(flush=True)


def _escape_control_chars(value: object) -> str:
    """Format a value for display, escaping control characters because log text is untrusted."""
    text = "null" if value is None else str(value)
    return text if text.isprintable() else repr(text)
