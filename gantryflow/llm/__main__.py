"""Run a query on a corpus directory and write its result: ``python -m gantryflow.llm QUERY DATA OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from gantryflow.llm import queries
from gantryflow.session import open_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet. Exit with status 2 on invalid arguments."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        "python -m gantryflow.llm", description="Analyses a corpus of training texts."
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="QUERY",
        help=f"one of {', '.join(queries_by_name)}",
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args(argv)
    queries_by_name[arguments.query](
        open_session(arguments.query), arguments.data
    ).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
