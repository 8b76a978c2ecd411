"""Command-line interface for running warehouse jobs from a scheduler or a shell.

A command loads as many days as it can, then exits with status 1 if any day failed.
"""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from paymart import commands
from paymart.operators.insert_only import Audit
from paymart.plans.turnover import RateMatch
from paymart.registry import DATED_TABLES, STREAMS, all_queries
from paymart.storage import maintenance


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("paymart").setLevel(logging.INFO)
    any_day_failed = args.command(args)
    return 1 if any_day_failed else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="paymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _build_options_by_command().items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=options, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
    return parser


def _build_options_by_command() -> dict[commands.Command, list[ArgumentParser]]:
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    location = _build_option_parser(
        "location", help="a path or URI that every executor can reach"
    )
    day = _build_option_parser(
        "--day", required=True, type=date.fromisoformat, help="the (first) day"
    )
    date_range = _build_option_parser(
        "--through", day, type=date.fromisoformat, help="the last day of a range"
    )
    run_window = _build_option_parser(
        "--window-days",
        date_range,
        type=int,
        default=1,
        help="the days that one run reads",
    )
    source = _build_option_parser(
        "--source",
        run_window,
        required=True,
        help="Parquet files, a SQL table or query",
    )
    source.add_argument(
        "--connection", type=Path, help="JSON file with JDBC url and properties"
    )
    reextract = _build_option_parser(
        "--again", action="store_true", help="extract days that are staged already"
    )
    load_src = _build_option_parser(
        "--load-src", default=Audit.load_src, help="the source label of new rows"
    )
    rate_match = _build_option_parser(
        "--rate-match", required=True, type=RateMatch, choices=list(RateMatch)
    )
    table = _build_option_parser("table", choices=DATED_TABLES)
    compaction = _build_option_parser(
        "--as-of", required=True, type=date.fromisoformat, help="ages count from here"
    )
    compaction.add_argument("--months", type=int, default=maintenance.MONTHS_APART)
    compaction.add_argument("--years", type=int, default=maintenance.YEARS_APART)
    as_of = _build_option_parser(
        "--as-of", type=date.fromisoformat, help="default: the last day, or today"
    )
    cutoff = _build_option_parser(
        "--after", required=True, type=datetime.fromisoformat, help="a time in UTC"
    )
    segments = _build_option_parser(
        "--segments", type=int, help="default: by the size of table and cluster"
    )
    stream = _build_option_parser("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when up to date"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    query = _build_option_parser(
        "name", choices=all_queries(), metavar="name", help="see list-queries"
    )
    query.add_argument("--output", help="a new folder for the result")
    return {
        commands.create_tables: [warehouse],
        commands.restore: [warehouse, location],
        commands.rebuild: [warehouse, location, load_src, rate_match, as_of],
        commands.stage_events: [warehouse, source, reextract, as_of],
        commands.stage_extracts: [warehouse, location, as_of],
        commands.stage_rates: [warehouse, location, as_of],
        commands.resend_rejects: [warehouse],
        commands.export_events: [source, location],
        commands.load_detail: [warehouse, run_window, load_src, as_of],
        commands.refresh_mart: [warehouse, date_range, rate_match, as_of],
        commands.repair_mart: [warehouse, rate_match],
        commands.roll_back_mart: [warehouse],
        commands.roll_back_loads: [warehouse, cutoff, rate_match],
        commands.distribute_by_key: [warehouse, segments],
        commands.run_all_layers: [
            warehouse,
            source,
            reextract,
            load_src,
            rate_match,
            as_of,
        ],
        commands.reload_late_days: [warehouse, source, load_src, rate_match, as_of],
        commands.merge_corrections: [warehouse, source],
        commands.run_stream: [warehouse, stream, location],
        commands.drop_days: [warehouse, table, date_range],
        commands.compact: [warehouse, table, compaction],
        commands.list_unused: [warehouse],
        commands.list_queries: [],
        commands.run_query: [query, location],
    }


def _build_option_parser(
    name: str, *parents: ArgumentParser, **kwargs
) -> ArgumentParser:
    """Build a reusable parser that adds one argument to those inherited from `parents`."""
    parser = ArgumentParser(add_help=False, parents=parents)
    parser.add_argument(name, **kwargs)
    return parser
