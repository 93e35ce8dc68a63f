"""Run one of the ready-made corpus queries from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from arenamart.llm import queries
from arenamart.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if inspect.signature(function) == inspect.signature(queries.exact_copies)
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="arenamart.llm",
        description=__doc__,
        epilog="queries:\n"
        + "\n".join(
            f"  {name:20}{function.__doc__}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](
        SparkSession.getActiveSession() or get_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
