"""The ``newsflow`` CLI, with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from newsflow.cli import collect, maintain, report, tables, watch
from newsflow.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsflow",
        description="Collect, enrich, load and report on news articles.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (
        *collect.COMMANDS,
        *report.COMMANDS,
        *maintain.COMMANDS,
        *watch.COMMANDS,
        *tables.COMMANDS,
    ):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsflow").setLevel(logging.INFO)
    args.run(build_session(), args)
