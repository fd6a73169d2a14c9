"""CLI entry point and argument parsing. Exits with status 1 on data errors or failed checks."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

import starmart
from starmart.cli import commands, menus
from starmart.config import DEFAULT_CALENDAR, DEFAULT_FOCUS
from starmart.errors import StarmartError
from starmart.functions.accounts import ACCOUNT_RULES, Rules
from starmart.functions.text import INSURER_KEY_WIDTH
from starmart.jobs.catalogue import JOBS
from starmart.schema import ALL_TABLES, TableSpec
from starmart.session import build_session
from starmart.sources.delimited import LATIN_1, UTF_8
from starmart.sources.layouts import SOURCES_BY_NAME, HeaderMap, Source
from starmart.warehouse.maintenance import TARGET_FILE_BYTES

log = logging.getLogger("starmart")

Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = args.run(spark or build_session(), args)
    except StarmartError as exc:
        log.error("%s", exc)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)
    return 0


def build_parser() -> Parser:
    """Build a parser with one subcommand per `run_*` function, using its docstring as help text."""
    parser = Parser(prog="starmart", description=starmart.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streams = {name: start_stream for name, (start_stream, _) in menus.STREAMS.items()}
    command_args: dict[Callable, list[Callable[[Parser], None]]] = {
        commands.run_refresh: [
            _warehouse,
            _batch,
            _load,
            _rules,
            _focus,
            _minimums,
            _output,
        ],
        commands.run_extract: [_warehouse, _files, _output],
        commands.run_profile: [
            _make_choice_argument("profile", menus.PROFILES),
            _files,
            _output,
        ],
        commands.run_audit: [
            _make_choice_argument("audit", menus.AUDITS),
            _warehouse,
            _batch,
            _rules,
            _output,
        ],
        commands.run_check: [_warehouse, _focus, _minimums, _constraints, _output],
        commands.run_report: [
            _make_choice_argument("report", menus.REPORTS),
            _warehouse,
            _slice,
            _focus,
            _output,
        ],
        commands.run_lookup: [_insurers, _warehouse, _output],
        commands.run_sql: [_query, _warehouse, _output],
        commands.run_show: [_table, _warehouse, _output],
        commands.run_quarantine: [_table, _warehouse, _output],
        commands.run_reclassify: [_warehouse, _rules, _output],
        commands.run_compact: [_warehouse, _compaction],
        commands.run_unused: [_warehouse, _output],
        commands.run_views: [_warehouse],
        commands.run_export: [_warehouse, _database],
        commands.run_stream: [
            _make_choice_argument("stream", streams),
            _warehouse,
            _stream,
            _rules,
            _focus,
        ],
        commands.run_job: [_make_choice_argument("job", JOBS), _data, _output],
    }
    for handler, argument_groups in command_args.items():
        subparser = subparsers.add_parser(
            handler.__name__.removeprefix("run_"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)
    return parser


def _make_choice_argument(
    kind: str, functions: dict[str, Callable]
) -> Callable[[Parser], None]:
    """Return a callback that adds a function-name argument and describes its choices in `--help`."""

    def add_argument(parser: Parser) -> None:
        parser.add_argument("name", choices=functions, metavar=kind.upper())
        entries = (
            f"  {name:28}{f.__doc__.splitlines()[0]}" for name, f in functions.items()
        )
        parser.epilog = "\n".join([f"{kind}s:", *entries])

    return add_argument


def _warehouse(parser: Parser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")


def _output(parser: Parser) -> None:
    parser.add_argument(
        "--output", help="save the whole result as Parquet in this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )


def _batch(parser: Parser) -> None:
    sources = parser.add_mutually_exclusive_group(required=True)
    sources.add_argument(
        "--files", help="a folder with the four sources' delimited files"
    )
    sources.add_argument(
        "--staged", help="a folder with the four raw_*.parquet text tables"
    )
    _add_file_layout_args(parser)
    _add_calendar_args(parser)


def _load(parser: Parser) -> None:
    parser.add_argument(
        "--snapshot", help="start absent tables from this folder's stored_* tables"
    )
    parser.add_argument(
        "--load-time", type=_moment, help="ISO time, UTC by default; else now"
    )
    parser.add_argument("--quarter", help="one tag for all ledger rows, such as 3T2025")
    parser.add_argument(
        "--strict", action="store_true", help="refuse a batch with any bad row"
    )
    parser.add_argument(
        "--run-id", help="on a restart with the same id, skip finished tables"
    )
    parser.add_argument(
        "--retry-wait", type=float, default=300, help="seconds between attempts"
    )


def _files(parser: Parser) -> None:
    parser.add_argument("--files", required=True, help="a folder with delimited files")
    parser.add_argument("--source", choices=SOURCES_BY_NAME, help="default: all four")
    _add_file_layout_args(parser)


def _add_file_layout_args(parser: Parser) -> None:
    parser.add_argument(
        "--file",
        nargs="+",
        action="extend",
        type=_source_file,
        default=[],
        metavar="SOURCE=NAME",
        help="the files of a source in the folder; default: guessed from their names",
    )
    parser.add_argument(
        "--headers",
        type=_header_map_file,
        help="a JSON file with, for each source, other header names and the columns they stand for",
    )
    parser.add_argument(
        "--charset", choices=[UTF_8, LATIN_1], help="default: detected per file"
    )


def _add_calendar_args(parser: Parser) -> None:
    parser.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=[DEFAULT_CALENDAR.start, DEFAULT_CALENDAR.end],
        metavar=("FIRST", "LAST"),
        help="the days that facts may be dated on",
    )


def _focus(parser: Parser) -> None:
    group = parser.add_argument_group("focus insurer")
    group.add_argument(
        "--focus", type=_key, default=DEFAULT_FOCUS.key, help="its registry number"
    )
    group.add_argument(
        "--focus-name", default=DEFAULT_FOCUS.name, help="its label in reports"
    )
    group.add_argument(
        "--focus-state", default=DEFAULT_FOCUS.state, help="its home state"
    )
    group.add_argument(
        "--brand", default=DEFAULT_FOCUS.brand, help="a word in its brand's names"
    )
    group.add_argument(
        "--brand-label", default=DEFAULT_FOCUS.brand_label, help="the brand's label"
    )
    group.add_argument(
        "--peer-type", default=DEFAULT_FOCUS.peer_type, help="the type of its peers"
    )


def _rules(parser: Parser) -> None:
    parser.add_argument(
        "--rules",
        type=_rules_file,
        default=ACCOUNT_RULES,
        help="a JSON file of account groups, in order, and their keywords; replaces the defaults",
    )


def _minimums(parser: Parser) -> None:
    parser.add_argument(
        "--min-rows",
        nargs="+",
        type=_minimum,
        default=[],
        metavar="TABLE=N",
        help="row minimums that replace all default ones",
    )


def _constraints(parser: Parser) -> None:
    parser.add_argument(
        "--constraints", action="store_true", help="also check keys and sizes"
    )


def _slice(parser: Parser) -> None:
    group = parser.add_argument_group("filters, each with one or more values")
    group.add_argument("--year", nargs="+", type=int)
    group.add_argument("--quarter", nargs="+", type=int)
    group.add_argument("--insurer-state", nargs="+")
    group.add_argument("--insurer-type", nargs="+")
    group.add_argument("--contract-type", nargs="+")


def _insurers(parser: Parser) -> None:
    parser.add_argument("insurers", nargs="+", type=_key, metavar="REGISTRY_NUMBER")


def _compaction(parser: Parser) -> None:
    parser.add_argument(
        "--target-mib", type=int, default=TARGET_FILE_BYTES >> 20, help="per file"
    )
    parser.add_argument(
        "--take-in", action="store_true", help="also sort in an adopted snapshot"
    )


def _query(parser: Parser) -> None:
    parser.add_argument("query")


def _table(parser: Parser) -> None:
    parser.add_argument("table", choices=menus.TABLES)


def _database(parser: Parser) -> None:
    parser.add_argument("--url", required=True, help="a JDBC address")
    parser.add_argument(
        "--properties",
        type=_json_file,
        default={},
        help="a JSON file of user, password and so on",
    )
    parser.add_argument("--schema", help="the database schema that holds the tables")
    parser.add_argument(
        "--connections", type=int, default=8, help="at most this many per table"
    )


def _stream(parser: Parser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="the folder for the stream's progress"
    )
    parser.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes', say"
    )
    parser.add_argument(
        "--bytes-per-batch", type=int, help="default: all that has arrived"
    )
    _add_calendar_args(parser)


def _data(parser: Parser) -> None:
    parser.add_argument("--data", required=True, help="the data folder")


def _key(text: str) -> str:
    return text.rjust(INSURER_KEY_WIDTH, "0")


def _json_file(path: str) -> dict:
    try:
        content = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {exc}") from exc
    if not isinstance(content, dict):
        raise argparse.ArgumentTypeError(f"{path} must hold a JSON object")
    return content


def _rules_file(path: str) -> Rules:
    rules = _json_file(path)
    for group, keywords in rules.items():
        if not isinstance(keywords, list) or not all(
            k and isinstance(k, str) for k in keywords
        ):
            raise argparse.ArgumentTypeError(
                f"{group} needs a list of keywords, none empty"
            )
    return rules


def _parse_source(name: str) -> Source:
    if name not in SOURCES_BY_NAME:
        raise argparse.ArgumentTypeError(
            f"{name} is none of {', '.join(SOURCES_BY_NAME)}"
        )
    return SOURCES_BY_NAME[name]


def _source_file(text: str) -> tuple[Source, str]:
    source_name, _, file_name = text.partition("=")
    return _parse_source(source_name), file_name


def _header_map_file(path: str) -> HeaderMap:
    header_map = {
        _parse_source(name): aliases for name, aliases in _json_file(path).items()
    }
    for source, aliases in header_map.items():
        if not isinstance(aliases, dict) or not all(
            isinstance(c, str) for c in aliases.values()
        ):
            raise argparse.ArgumentTypeError(
                f"{source.name} needs an object of column names"
            )
    return header_map


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _minimum(text: str) -> tuple[TableSpec, int]:
    name, _, min_rows = text.partition("=")
    tables = {spec.name: spec for spec in ALL_TABLES}
    if name not in tables or not min_rows.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected TABLE=N with one of {', '.join(tables)}"
        )
    return tables[name], int(min_rows)
