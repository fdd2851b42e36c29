"""Run one corpus query on the tables in a directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from voltatlas.llm import queries
from voltatlas.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m voltatlas.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="query", metavar="query", required=True)
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"voltatlas {args.query}")
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
