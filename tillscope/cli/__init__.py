"""Command-line interface. Run `python -m tillscope <command> --help` for usage."""

import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillscope.cli.parser import parse_arguments
from tillscope.plans.registry import named_queries
from tillscope.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query_fn in named_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    args.run(
        spark or build_session(f"tillscope {args.command}", args.master, args.hive),
        args,
    )
