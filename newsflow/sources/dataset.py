"""Input tables: a dataset folder with one ``<name>.parquet`` per table, or any folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.schemas import DATASET_TABLES
from newsflow.sources.folder import Folder
from newsflow.sources.table import Table, is_table

_ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), DATASET_TABLES[name], spread)


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read plain Parquet files.

    Set ``spread`` before expensive per-row work to repartition a table that has too few files and row groups to use
    every core. Large tables are never shuffled by this option.
    """
    df = spark.read.schema(schema).parquet(path)
    if spread:
        parallelism = spark.sparkContext.defaultParallelism
        file_count, total_bytes = Folder(spark, path).usage()
        if max(file_count, total_bytes // _ROW_GROUP_BYTES) < parallelism:
            return df.repartition(parallelism)
    return df


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain Parquet files, or the current version of an unpartitioned table written by a job."""
    if is_table(spark, path):
        return Table(spark, path, schema).read()
    return spark.read.schema(schema).parquet(path)


def stream_rows(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, reading at most ``max_files_per_trigger`` per micro-batch."""
    if is_table(spark, folder):
        raise ValueError(
            f"{folder} is a versioned table. A stream needs a plain folder that only ever gains files."
        )
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(folder)
