"""Default settings for a dataset folder, and scratch copies of its tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsflow.jobs.ingest import Sinks
from newsflow.operators.landing import parse_landing_files
from newsflow.plans.staging import scratch_folder
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table, table_path
from newsflow.sources.landing_folder import read_landing_folder
from newsflow.sources.layouts import TableLayout
from newsflow.sources.table import Table
from newsflow.streaming.runner import Runner

# Overridable parameter defaults: the dataset's embedding dimension, the nightly report date, and the first
# day that is held out of training.
STORED_EMBEDDING_SIZE = 64
REPORT_DATE = date(2024, 1, 3)
TEST_START_DATE = date(2023, 12, 30)


def read_landing_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the dataset's landing files, or the single-article JSON files in ``folder`` if given."""
    return parse_landing_files(
        read_landing_folder(spark, folder)
        if folder
        else read_table(spark, data_dir, "landing_files")
    )


class Workspace:
    """A new scratch folder on shared storage for all output of a single query."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.root = scratch_folder(spark, "workspace")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, layout: TableLayout) -> Table:
        return layout.at(self.spark, self.path(layout.name))

    def runner(self) -> Runner:
        return Runner(self.path("progress"), drain=True)

    def copy_store(self) -> Table:
        return self.table(layouts.STORE).clone_from(
            table_path(self.data_dir, "article_store")
        )

    def copy_index(self) -> Table:
        return self.table(layouts.INDEX).clone_from(
            table_path(self.data_dir, "search_index")
        )

    def copy_archive(self) -> Table:
        return self.table(layouts.ARCHIVE).clone_from(
            table_path(self.data_dir, "archive_records")
        )

    def copy_landing(self) -> Table:
        """Load the landing files into a JSON Lines landing table partitioned by day."""
        landing = self.table(layouts.LANDING)
        landing.append(read_landing_records(self.spark, self.data_dir))
        return landing

    def copy_sinks(self, embedding_size: int) -> Sinks:
        journal = self.table(layouts.JOURNAL)
        return Sinks(
            journal,
            self.copy_store(),
            self.copy_index(),
            self.copy_landing(),
            embedding_size,
        )
