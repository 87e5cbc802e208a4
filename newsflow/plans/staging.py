"""Helpers that avoid recomputation: shared checkpoints for DataFrames and an optimizer barrier for expressions."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIN_TASKS = 8


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="newsflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    # Re-alias the columns; otherwise Spark cannot always join a checkpoint back to its source DataFrame.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet for compression, column pruning and size statistics for the planner."""
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the shared checkpoint directory and delete the files on exit.

    Prefer this to ``materialize`` for rows with article text, since later reads benefit from column pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "staged")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            path
        )
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` only once per row.

    Catalyst inlines a column's expression into every filter on it, which would parse a document several times. A
    generator acts as an optimizer barrier, even when it yields a single row.
    """
    return rows.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for work that adaptive execution cannot size: salts, tiles, requests and streaming state.

    A cluster may still be scaling up, so its shuffle partition count is used as a lower bound. Local mode gains
    nothing from more tasks than cores, and each idle state store adds overhead to every micro-batch.
    """
    min_tasks = (
        _MIN_TASKS
        if _is_local(spark)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(spark.sparkContext.defaultParallelism, min_tasks)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
