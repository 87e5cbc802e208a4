"""Read-only access to a landing folder that continuously receives single-article JSON files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.times import instant_to_local_time, local_now, time_literal
from newsflow.operators.landing import parse_landing_files
from newsflow.plans.joins import broadcast_if_small
from newsflow.plans.staging import materialize, task_count
from newsflow.sources.table import Batch, Table

_MODIFICATION_HOUR_EXPR = "unix_seconds(_metadata.file_modification_time) div 3600"
_FILES_PER_TASK = 8192


@dataclass(frozen=True)
class LandingFolder:
    """Exposes a folder as a landing table for the nightly jobs. Files listed in ``retired`` are treated as deleted."""

    path: str
    retired: Table

    def read(self) -> DataFrame:
        """Read records from a snapshot of the file listing. Files that arrive later do not affect the result."""
        return parse_landing_files(
            read_landing_folder(self.retired.spark, self.path, skip=self.retired.read())
        )

    def has(self, batch: Batch) -> bool:
        return self.retired.has(batch)

    def remove(self, files: DataFrame, *batches: Batch) -> None:
        self.retired.append(files, *batches)


def read_landing_folder(
    spark: SparkSession, folder: str, skip: DataFrame | None = None
) -> DataFrame:
    """Return ``(file_name, landed_at, body)`` for each ``*.json`` file, read as text to retain malformed files.

    Files whose ``file_name`` is in ``skip`` are excluded, and are only opened if a selected file was modified in
    the same hour.
    """
    file_name = _decode_file_name(F.col("_metadata.file_name")).alias("file_name")
    listing = spark.read.load(folder, "binaryFile", pathGlobFilter="*.json")
    listed_files, num_tasks = _get_listed_files(listing)
    # The scan skips zero-byte files, so their hour is null.
    selected_files = listed_files.join(
        listing.select(
            file_name, F.expr(_MODIFICATION_HOUR_EXPR).alias("hour")
        ).coalesce(num_tasks),
        "file_name",
        "left",
    )
    selected_files = materialize(
        selected_files
        if skip is None
        else selected_files.join(skip, "file_name", "left_anti")
    )
    hours = selected_files.agg(F.collect_set("hour")).first()[0]
    files = listing.filter(F.expr(_MODIFICATION_HOUR_EXPR).isin(hours)).select(
        file_name,
        instant_to_local_time(F.col("modificationTime")).alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    empty_files = selected_files.filter("hour IS NULL").select(
        "file_name", time_literal(local_now()), F.lit("")
    )
    return (
        files.coalesce(num_tasks)
        .join(broadcast_if_small(selected_files), "file_name", "left_semi")
        .union(empty_files)
    )


def _get_listed_files(listing: DataFrame) -> tuple[DataFrame, int]:
    """Return the scan's input file names and the number of tasks that should read them.

    The list stays in the JVM, which already holds it. By default Spark would start a task for every 32 files, however
    small, and each task would write a tiny file to every downstream table.
    """
    spark = listing.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing._jdf.inputFiles()
    )
    num_partitions = input_files.length() // _FILES_PER_TASK + 1
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_rdd = spark.sparkContext._jsc.sc().parallelize(
        input_files, num_partitions, encoder.clsTag()
    )
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    )
    return paths_df.select(
        _decode_file_name(F.substring_index("value", "/", -1)).alias("file_name")
    ), max(num_partitions, task_count(spark))


def _decode_file_name(name: Column) -> Column:
    # File names are percent-encoded, but "+" is literal and must not be decoded as a space.
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
