"""Run one of the ready-made corpus queries from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickwarden.llm import queries
from tickwarden.session import job_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv`` and write it as Parquet, creating a session if needed."""
    parser = argparse.ArgumentParser(
        prog="python -m tickwarden.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="the folder of tables, each as NAME.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or job_session(f"tickwarden {args.name}")
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
