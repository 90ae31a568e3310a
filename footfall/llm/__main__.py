"""Run a report over the tables of a corpus."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.catalog import summary
from footfall.llm import queries
from footfall.session import build_session
from footfall.sinks.console import report
from footfall.sinks.tables import write_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m footfall.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report_fn in inspect.getmembers(queries, inspect.isfunction):
        if report_fn.__module__ == queries.__name__:
            command = commands.add_parser(name, help=summary(report_fn))
            command.set_defaults(report=report_fn)
            command.add_argument("data_dir", help="folder of the corpus tables")
            command.add_argument(
                "--output", help="write all rows to this new Parquet table"
            )
            command.add_argument(
                "--rows", type=int, default=20, help="rows to print (default: 20)"
            )
    args = parser.parse_args(argv)

    spark = spark or build_session(args.master, {"spark.log.level": "ERROR"})
    df = args.report(spark, args.data_dir)
    report(
        summary(args.report),
        write_table(df, args.output) if args.output else df,
        args.rows,
    )


if __name__ == "__main__":
    main()
