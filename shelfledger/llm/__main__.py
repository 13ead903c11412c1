"""Run one corpus query over a folder of input tables and write its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelfledger.llm import queries
from shelfledger.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="shelfledger.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="new Parquet folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    args = parser.parse_args(argv)
    queries_by_name[args.name](start_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
