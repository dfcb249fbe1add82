"""Run lakehouse jobs and queries. Every job is idempotent, so a scheduler can safely retry it."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args

from rxlake import commands
from rxlake.catalog import get_all_queries, get_optional_parameters
from rxlake.events.domains import DOMAINS_BY_NAME, Domain
from rxlake.session import build_session
from rxlake.sources.broker import EARLIEST, LATEST
from rxlake.storage.lake import LayerNotReady
from rxlake.warehouse.quality import QualityError

log = logging.getLogger("rxlake")


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _domain(name: str) -> Domain:
    if name not in DOMAINS_BY_NAME:
        raise ArgumentTypeError(f"choose from {', '.join(DOMAINS_BY_NAME)}")
    return DOMAINS_BY_NAME[name]


_ARGUMENTS = {
    "domain": {"type": _domain, "help": ", ".join(DOMAINS_BY_NAME)},
    "table": {"choices": commands.LIVE_TABLES},
    "report": {"choices": commands.MONITORS},
    "statement": {"help": "for example SHOW VIEWS"},
    "--start": {
        "choices": (EARLIEST, LATEST),
        "default": EARLIEST,
        "help": "where to begin without a checkpoint",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every so often, such as '1 minute'",
    },
    "--check-references": {
        "action": "store_true",
        "help": "also quarantine events whose ids lead nowhere",
    },
    "--database": {
        "default": "rxlake",
        "help": "the database of Spark's catalog that gets the views",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop with an error if a quality check fails",
    },
    "--target-database": {
        "metavar": "JDBC_URL",
        "help": "stage into this database instead of the lake",
    },
    "--source": {
        "action": "append",
        "help": "count only the alerts of this domain, or of compliance",
    },
}

_COMMANDS = {
    commands.ingest: ("domain", "--start", "--every"),
    commands.recover: ("domain",),
    commands.silver: ("domain", "--check-references"),
    commands.repair: (),
    commands.stage: ("domain", "--target-database"),
    commands.load_live: ("domain",),
    commands.dimensions: (),
    commands.facts: ("domain",),
    commands.check: ("domain",),
    commands.gold: ("domain", "--strict"),
    commands.warehouse: ("--database",),
    commands.drift: (),
    commands.balances: (),
    commands.reorder: (),
    commands.inventory_flow: ("--strict",),
    commands.stock_requests: (),
    commands.order_requests: (),
    commands.operator_stock: (),
    commands.policy_requests: (),
    commands.publish: (),
    commands.live_silver: ("domain", "--every"),
    commands.live: ("table", "--every"),
    commands.compact: (),
    commands.monitor: ("report", "--source"),
    commands.sql: ("statement",),
}

# Maps each query parameter type to its argparse options.
_PARAMETER_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    str: {},
    date: {"type": date.fromisoformat},
    datetime: {"type": _instant},
    Sequence[str]: {"nargs": "+"},
}


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands and queries."""
    parser = ArgumentParser(prog="rxlake", description=__doc__)
    parser.add_argument(
        "--data", metavar="FOLDER", help="the folder of the input tables"
    )
    parser.add_argument(
        "--lake",
        metavar="FOLDER",
        help="the folder in which the jobs keep their tables",
    )
    parser.add_argument(
        "--checkpoints",
        metavar="FOLDER",
        help="where streams keep their position, if not in the lake",
    )
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read and publish events through these brokers",
    )
    parser.add_argument(
        "--source-database",
        metavar="JDBC_URL",
        help="read the operational tables from there",
    )
    parser.add_argument(
        "--run-time",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO time of the run; default now",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print without --output",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    for command, arguments in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=_get_help_summary(command)
        )
        subcommand.set_defaults(command=command)
        for argument in arguments:
            subcommand.add_argument(argument, **_ARGUMENTS[argument])

    query_subcommands = subcommands.add_parser(
        "query", help=_get_help_summary(commands.query)
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in get_all_queries().items():
        subcommand = query_subcommands.add_parser(name, help=_get_help_summary(query))
        subcommand.set_defaults(command=commands.query, query=query)
        for parameter in get_optional_parameters(query):
            annotation = parameter.annotation
            argument_options = _PARAMETER_TYPES[
                (
                    get_args(annotation)[0]
                    if isinstance(annotation, UnionType)
                    else annotation
                )
            ]
            subcommand.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                **argument_options,
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a required layer is missing or a quality check fails."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.command(commands.Run(build_session(), options))
    except commands.MissingOption as error:
        parser.error(str(error))
    except (QualityError, LayerNotReady) as error:
        log.error("%s", error)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0
