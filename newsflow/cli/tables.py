"""Commands for importing, exporting and compacting tables, and for running named queries."""

import importlib
import inspect
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsflow.cli.options import command, option, required_option
from newsflow.cli.report import read_landing
from newsflow.sources import database, layouts, search_engine
from newsflow.sources.dataset import read_rows
from newsflow.sources.folder import Folder
from newsflow.sources.keys import KeyIndex
from newsflow.sources.table import Table

_LAYOUTS = {
    layout.name: layout
    for layout in vars(layouts).values()
    if isinstance(layout, layouts.TableLayout)
}


def parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"newsflow.queries.{module_name}"),
            function_name,
            None,
        )
    except ModuleNotFoundError:
        query = None
    if not inspect.isfunction(query):
        raise ArgumentTypeError(f"there is no query {name} in newsflow.queries")
    return query


TABLE_OPTIONS = (
    option("kind", "the kind of table", choices=sorted(_LAYOUTS)),
    required_option("--table", "the table's folder"),
)
CONNECTOR_OPTIONS = (
    option(
        "--database-table",
        "the article table, if the other side is a jdbc: url",
        default="articles",
    ),
    option(
        "--option",
        "an option of the connector",
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    ),
)


@command(
    "import",
    *TABLE_OPTIONS,
    required_option(
        "--source", "Parquet files, JSON files, or a jdbc: url for the store"
    ),
    option(
        "--json",
        "the source is JSON: landing files, or a search engine's dump of hits",
        action="store_true",
    ),
    *CONNECTOR_OPTIONS,
)
def import_table(spark: SparkSession, args: Namespace) -> None:
    """Create a new table from existing data without modifying the source."""
    table = _table(spark, args)
    if table.version().number:
        raise SystemExit(f"{args.table} already exists.")
    if args.source.startswith("jdbc:"):
        table.append(
            database.read_articles(
                spark, args.source, args.database_table, dict(args.option)
            )
        )
    elif args.kind == layouts.LANDING.name:
        table.append(
            read_landing(spark, args.source, "json" if args.json else "parquet")
        )
    elif args.kind == layouts.INDEX.name and args.json:
        table.append(search_engine.read_hits(spark, args.source))
    else:
        table.append(read_rows(spark, args.source, _LAYOUTS[args.kind].schema))


@command(
    "export",
    *TABLE_OPTIONS,
    required_option(
        "--target", "a folder, a connector's resource, or a jdbc: url for the store"
    ),
    option(
        "--format",
        "any Spark data source, such as a search engine's (default: %(default)s)",
        default="parquet",
    ),
    *CONNECTOR_OPTIONS,
)
def export_table(spark: SparkSession, args: Namespace) -> None:
    """Append a table's current rows to an external system. Search documents are flattened for non-Parquet formats."""
    df = _table(spark, args).existing().read()
    if args.kind == layouts.INDEX.name and args.format != "parquet":
        df = search_engine.to_flat_documents(df)
    if args.target.startswith("jdbc:"):
        database.append_new_articles(
            df, args.target, args.database_table, dict(args.option)
        )
    else:
        df.write.format(args.format).options(**dict(args.option)).mode("append").save(
            args.target
        )


@command("compact", *TABLE_OPTIONS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and list its unreferenced folders and files."""
    table = _table(spark, args).existing()
    table.compact()
    if args.kind == layouts.LANDING.name:
        # Update the key indexes so deduplication still works after the files of archived records are deleted.
        for key in ("file_name", "link"):
            KeyIndex(table, key, lasting=True).catch_up()
    key_tables = [
        KeyIndex(table, key).saved
        for key in Folder(spark, f"{table.path}/_keys").names()
    ]
    print(
        "\n".join(path for tbl in (table, *key_tables) for path in tbl.unused_paths())
    )


@command(
    "query",
    option(
        "query",
        "a function of newsflow.queries, such as analytics.keyword_trending",
        type=resolve_query,
    ),
    required_option("--data", "the dataset folder"),
    option(
        "--output",
        "a new folder for the result as Parquet; without it the first rows are shown",
    ),
)
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a dataset folder."""
    result = args.query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


COMMANDS = (import_table, export_table, compact, run_query)


def _table(spark: SparkSession, args: Namespace) -> Table:
    return _LAYOUTS[args.kind].at(spark, args.table)
