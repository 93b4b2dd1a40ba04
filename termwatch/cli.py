"""Command-line interface: `termwatch NAME --input DIR [--output DIR]`, with one subcommand per query and job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from termwatch.catalog import Query, get_queries_by_topic
from termwatch.errors import SettingsError, TermwatchError
from termwatch.jobs import refresh
from termwatch.jobs.stages import STAGES
from termwatch.plans.program import Refreshed
from termwatch.session import create_cluster_session, create_local_session
from termwatch.settings import DEFAULTS, Settings
from termwatch.sources.delivery import Delivery
from termwatch.sources.files import FolderPath
from termwatch.sources.store import TableStore
from termwatch.streaming.runner import Pace


def _read_secret(file: str) -> str:
    """Read a secret from a file, since command-line arguments are visible to other users on the machine."""
    try:
        return Path(file).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Each option is added to a subcommand only if its function has a parameter of the same name.
_OPTIONS = {
    "strict": {
        "action": "store_true",
        "help": "fail on bad data instead of recording it",
    },
    "stage": {
        "choices": [stage.name for stage in STAGES],
        "help": "run only this stage",
    },
    "csv_dir": {"metavar": "DIR", "help": "read uploads from this folder of CSV files"},
    "database": {"help": "also register the tables in this database of the catalog"},
    "review_days": {
        "metavar": "DAY",
        "type": int,
        "nargs": "+",
        "help": "replace only these days' snapshots",
    },
    "learners": {"metavar": "ID", "nargs": "+", "help": "show only these learners"},
    "secret": {
        "metavar": "FILE",
        "type": _read_secret,
        "required": True,
        "help": "file with the pseudonyms' secret",
    },
    "statement": {
        "metavar": "SQL",
        "required": True,
        "help": "the query, in Spark SQL",
    },
}


def sql(spark: SparkSession, data_dir: FolderPath, statement: str) -> DataFrame:
    """Run an ad hoc SQL query against the four input tables, registered as views under their own names."""
    session = spark.newSession()
    Delivery(session, data_dir).register_views()
    return session.sql(statement)


def _get_commands_by_topic() -> dict[str, dict[str, Query]]:
    return get_queries_by_topic() | {"Anything else": {"sql": sql}}


def _add_arguments(subparser: argparse.ArgumentParser, query: Query) -> None:
    parameters = inspect.signature(query, eval_str=True).parameters
    needs_input = not isinstance(None, parameters["data_dir"].annotation)
    subparser.set_defaults(query=query, reuse=None)
    subparser.add_argument(
        "--input", metavar="DIR", required=needs_input, help="folder of the delivery"
    )
    if "output_dir" in parameters:
        subparser.add_argument(
            "--output", metavar="DIR", required=True, help="folder for the job's tables"
        )
    else:
        subparser.add_argument(
            "--output", metavar="DIR", help="write the result into this folder"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="write it as CSV instead of Parquet"
        )
    if needs_input and inspect.getmodule(query) is not refresh and query is not sql:
        subparser.add_argument(
            "--reuse",
            metavar="DIR",
            help="start from the tables that term_refresh wrote here",
        )
    for name, option in _OPTIONS.items():
        if name in parameters:
            subparser.add_argument(f"--{name.replace('_', '-')}", **option)
    if "pace" in parameters:
        subparser.add_argument(
            "--files-per-batch", metavar="N", type=int, help="limit the size of a batch"
        )
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, for example every '5 minutes'",
        )
    if "settings" in parameters:
        subparser.add_argument(
            "--settings",
            metavar="FILE",
            type=Path,
            help="TOML file of changed settings",
        )
        subparser.add_argument(
            "--set",
            metavar="KEY=VALUE",
            action="append",
            default=[],
            help="one setting, such as term.days=60",
        )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default 20)",
    )
    subparser.add_argument(
        "--local",
        metavar="CORES",
        type=int,
        help="run on this machine, without spark-submit",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termwatch", description="Engagement analytics for one term."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="list all other commands; each has its own --help"
    )
    for queries in _get_commands_by_topic().values():
        for name, query in queries.items():
            _add_arguments(
                subparsers.add_parser(name, description=inspect.getdoc(query)), query
            )
    return parser


def read_settings(file: Path | None, overrides: Sequence[str]) -> Settings:
    """Return the default settings, overridden first by a TOML file and then by individual TOML assignments."""
    settings = DEFAULTS
    for toml_text in [file.read_text(encoding="utf-8") if file else "", *overrides]:
        try:
            settings = settings.updated(tomllib.loads(toml_text))
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(f"Settings must be valid TOML: {error}") from error
    return settings


def _print_commands() -> None:
    for topic, queries in _get_commands_by_topic().items():
        print(topic)
        for name, query in queries.items():
            print(f"  {name:<30} {inspect.getdoc(query).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    parameters = inspect.signature(args.query).parameters
    options = {name: getattr(args, name) for name in _OPTIONS if name in parameters}
    if "output_dir" in parameters:
        options["output_dir"] = args.output
    if "settings" in parameters:
        options["settings"] = read_settings(args.settings, args.set)
    if "pace" in parameters:
        options["pace"] = Pace(args.files_per_batch, args.every)

    spark = SparkSession.getActiveSession() or (
        create_local_session(args.local) if args.local else create_cluster_session()
    )
    result = args.query(
        spark,
        Refreshed(args.input, args.reuse) if args.reuse else args.input,
        **options,
    )
    if args.output and "output_dir" not in parameters:
        store = TableStore(spark, args.output)
        (store.write_csv if args.csv else store.write)(args.command, result)
    elif args.show:
        result.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _print_commands()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("termwatch").setLevel(logging.INFO)
    try:
        _run(args)
    except (TermwatchError, FileNotFoundError) as error:
        print(f"termwatch: {error}", file=sys.stderr)
        return 1
    return 0
