"""The commands' options."""

from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from tillscope import defaults
from tillscope.cli import commands
from tillscope.cli.live_jobs import STREAMING_JOBS
from tillscope.plans.registry import named_queries

_STARTING_OFFSETS = ("latest", "earliest")


def _build_option_groups() -> dict[str, ArgumentParser]:
    """The options that several commands share."""
    groups = defaultdict(lambda: ArgumentParser(add_help=False))

    add = groups["session"].add_argument
    add("--master", help="Spark master URL, unless spark-submit sets it")
    add("--hive", action="store_true", help="keep tables in the Hive metastore")

    add = groups["history"].add_argument
    add("--input", required=True, help="folder of invoice lines")
    add("--input-format", choices=("csv", "parquet"), default="csv")
    for name in ("history", "dates"):
        groups[name].add_argument(
            "--date-pattern", default=defaults.INVOICE_DATE_PATTERN
        )

    for name in ("model", "as_of"):
        groups[name].add_argument(
            "--reference-date",
            type=date.fromisoformat,
            default=defaults.AS_OF,
            help="the day to which recency is counted",
        )

    add = groups["model"].add_argument
    add("--k", type=int, default=defaults.SEGMENT_COUNT, help="number of segments")
    add("--seed", type=int, default=defaults.SEED)
    add("--centres-table", help="catalog table in which to store the fitted model")
    add("--buckets", type=int, help="bucket the customer tables by customer")
    add(
        "--take-over",
        action="store_true",
        help="replace tables that another program made",
    )

    required = {
        "values": ("--values-table", "catalog table of customer values"),
        "segments": ("--segments-table", "catalog table of customer and segment"),
        "centres": ("--centres-table", "catalog table of segment centres"),
        "releases": ("--releases", "folder of segment releases"),
        "inbox": ("--inbox", "folder into which invoice CSV files are delivered"),
        "requests": ("--requests", "folder of Parquet files of lookup requests"),
        "output": ("--output", "folder to write to"),
    }
    for name, (option, purpose) in required.items():
        groups[name].add_argument(option, required=True, help=purpose)
    groups["watermark"].add_argument(
        "--watermark", help="drop state older than this, as '2 days'"
    )

    add = groups["log"].add_mutually_exclusive_group(required=True).add_argument
    add("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    add("--log-folder", help="folder of Parquet files of messages")
    groups["log"].add_argument(
        "--log-options",
        type=Path,
        help="file of key=value connector options, such as credentials",
    )
    groups["offsets"].add_argument(
        "--start",
        choices=_STARTING_OFFSETS,
        default="earliest",
        help="where a topic is first read from",
    )

    add = groups["streaming"].add_mutually_exclusive_group().add_argument
    add(
        "--interval",
        default=defaults.TRIGGER_INTERVAL,
        help="time between micro-batches",
    )
    add(
        "--once",
        action="store_true",
        help="stop at the end of the input instead of running on",
    )
    groups["streaming"].add_argument(
        "--table", help="catalog table that is to show the result"
    )
    return dict(groups)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillscope", description="Customer value analytics.")
    choices = parser.add_subparsers(dest="command", required=True)
    groups = _build_option_groups()

    def options(*names: str) -> list[ArgumentParser]:
        return [groups[name] for name in (*names, "session")]

    def command(
        run: Callable, parents: Sequence[ArgumentParser] = (), **fixed
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        added = choices.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run, **fixed)
        return added

    add = command(
        commands.segment, options("history", "model", "values", "segments")
    ).add_argument
    add(
        "--named", action="store_true", help="number the four segments by their meaning"
    )

    add = command(
        commands.tag, options("log", "segments", "output", "streaming")
    ).add_argument
    add(
        "--start",
        choices=_STARTING_OFFSETS,
        default="latest",
        help="applies to the first start only",
    )
    add(
        "--console",
        action="store_true",
        help="print the orders instead of storing them",
    )

    layers = options(
        "history", "model", "values", "segments", "log", "offsets", "output"
    )
    add = command(commands.all_layers, layers, named=True).add_argument
    add("--orders-table", required=True, help="catalog name for the tagged orders")

    command(commands.summary, options("values", "segments", "output"))
    command(
        commands.dashboard,
        options("values", "segments", "log", "output"),
        start="earliest",
    )
    command(commands.audiences, options("values", "segments", "output"))

    add = command(commands.lookup, options("segments")).add_argument
    add("--customer-id", type=int, default=defaults.LOOKUP_CUSTOMER_ID)
    add("--order-value", type=float, default=defaults.LOOKUP_ORDER_VALUE)

    command(commands.lookups, options("requests", "segments", "output"))
    command(commands.answer, options("requests", "segments", "output", "streaming"))
    command(commands.publish, options("history", "log"), start="latest")
    command(commands.load, options("inbox", "dates", "output", "streaming"))
    command(commands.merge, options("history", "inbox", "as_of", "output", "streaming"))

    add = command(commands.backfill, options("history", "output")).add_argument
    add("days", nargs="+", type=date.fromisoformat, metavar="DAY")

    add = command(commands.release, options("segments", "releases")).add_argument
    add(
        "--at",
        required=True,
        type=datetime.fromisoformat,
        help="when the release takes effect",
    )
    add("--history", required=True, help="folder of the segment history")
    add("--table", help="catalog table that is to show the newest release")

    live = ("log", "offsets", "output", "streaming")
    command(commands.conversions, options("requests", *live))
    jobs = command(commands.stream).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in STREAMING_JOBS.items():
        purpose, parents = job.kind.__doc__, options(*job.inputs, *live)
        jobs.add_parser(
            name, parents=parents, help=_docstring_to_help(purpose), description=purpose
        )

    add = command(commands.query, options()).add_argument
    add("name", choices=named_queries(), metavar="NAME", help="see the list command")
    add("--data-dir", required=True, help="folder of the shop's Parquet tables")
    add("--output", help="new folder for the result")

    choices.add_parser("list", help="List the named queries.")
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "tag" and args.console and args.once:
        parser.error("--console runs until it is stopped and does not go with --once")
    return args


def _docstring_to_help(docstring: str) -> str:
    """The first line of a docstring as a help text, in which argparse expands percent signs."""
    return docstring.splitlines()[0].replace("%", "%%")
