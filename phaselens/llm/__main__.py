"""CLI for the corpus queries: `python -m phaselens.llm QUERY --data FOLDER [--save FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from phaselens.llm import queries
from phaselens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and either show its first rows or write the full result to Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="phaselens.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, dest="query")
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
    args = parser.parse_args(argv)

    result_df = queries_by_name[args.query](build_session(), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
