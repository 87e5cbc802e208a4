"""Shared CLI options and helpers for declaring subcommands."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from newsflow.rules import EMBEDDING_SIZE
from newsflow.sources import layouts
from newsflow.sources.table import Table
from newsflow.streaming.runner import Runner

Option = tuple[str, dict[str, Any]]
Action = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A subcommand definition: its name, the options passed to ``add_argument``, and its handler."""

    name: str
    options: Sequence[Option]
    run: Action

    def add_to(self, subparsers: Any) -> None:
        parser = subparsers.add_parser(
            self.name, help=self.run.__doc__, description=self.run.__doc__
        )
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def command(name: str, *options: Option) -> Callable[[Action], Command]:
    """Turn a function into a subcommand whose help text is the function's docstring."""
    return lambda handler: Command(name, options, handler)


def option(flag: str, description: str, **kwargs: Any) -> Option:
    return flag, {"help": description, **kwargs}


def required_option(flag: str, description: str, **kwargs: Any) -> Option:
    return option(flag, description, required=True, **kwargs)


def day(text: str) -> date:
    return datetime.strptime(text, "%Y-%m-%d").date()


def build_runner(args: Namespace) -> Runner:
    return Runner(args.checkpoint, args.drain, timedelta(seconds=args.interval))


def open_journal(spark: SparkSession, args: Namespace) -> Table:
    return layouts.JOURNAL.at(spark, args.journal or f"{args.store}/_journal")


STORE_OPTION = required_option("--store", "the article store")
JOURNAL_OPTION = option("--journal", "the journal of loads (default: STORE/_journal)")
INDEX_OPTION = required_option("--index", "the search index")
LANDING_OPTION = required_option("--landing", "the landing table")
ARCHIVE_OPTION = required_option("--archive", "the archive")
REPORTS_OPTION = required_option("--reports", "the table of saved reports")
REPORT_DATE_OPTION = required_option(
    "--date",
    "the report date; its report covers the day before",
    type=day,
    metavar="YYYY-MM-DD",
)
EMBEDDING_SIZE_OPTION = option(
    "--embedding-size",
    "numbers per vector (default: %(default)s)",
    type=int,
    default=EMBEDDING_SIZE,
)
TRIGGER_OPTIONS = (
    option("--drain", "stop the stream once its input is drained", action="store_true"),
    option(
        "--interval",
        "seconds between batches (default: %(default)s)",
        type=float,
        default=60,
    ),
)
STREAMING_OPTIONS = (
    option("--checkpoint", "run as a stream that keeps its progress in this folder"),
    *TRIGGER_OPTIONS,
)
