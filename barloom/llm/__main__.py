"""Run a corpus query over a folder of tables: `python -m barloom.llm minhash_dedup --data DIR --output DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from barloom.llm import queries
from barloom.llm.frames import set_worker_idle_timeout
from barloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m barloom.llm",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(function)}"
            for name, function in queries_by_name.items()
        ),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    parser.add_argument(
        "--idle-seconds",
        type=int,
        help="stop and retry a Python worker that is silent for so long",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if args.idle_seconds:
        set_worker_idle_timeout(spark, args.idle_seconds)
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
