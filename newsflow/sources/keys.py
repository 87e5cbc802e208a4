"""Look up which of a batch's keys already exist in a table. Cost scales with batch size rather than table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.plans.staging import materialize, with_settings
from newsflow.sources.table import Batch, Table

_WRITER_ID = "keys up to version"
_MAX_UNINDEXED_WRITES = 3
_MAX_PUSHDOWN_KEYS = 1000
_MAX_SMALL_PARTS = 16


class KeyIndex:
    """An index of one column of ``table``, stored alongside it in narrow Parquet files sorted by hash.

    A small batch's hashes are pushed down to the scan, which then reads about one page per key. The index syncs
    with table writes automatically, so jobs do not need to maintain it. With ``lasting``, it also retains the keys
    of deleted rows; otherwise it is rebuilt when the table is replaced.
    """

    def __init__(self, table: Table, key_col: str, lasting: bool = False):
        self._table = table
        self._column = key_col
        self._lasting = lasting
        schema = (
            f"hash bigint, {key_col} {table.schema[key_col].dataType.simpleString()}"
        )
        self.saved = Table(table.spark, f"{table.path}/_keys/{key_col}", schema)

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the existing keys that match the staged ``batch_df``. May contain duplicates."""
        # Read the last few writes directly from the table, which is cheaper than indexing after every write.
        if (
            self._table.version().number > self._saved_version() + _MAX_UNINDEXED_WRITES
            or self._is_outdated()
        ):
            self.catch_up()
        unindexed_keys = self._table.written_since(self._saved_version()).select(
            self._column
        )
        if not self.saved.version().parts:
            return unindexed_keys
        hashes = [
            row[0]
            for row in batch_df.select(F.xxhash64(self._column))
            .distinct()
            .take(_MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(hashes) > _MAX_PUSHDOWN_KEYS:
            return unindexed_keys.union(self.saved.read().drop("hash"))
        # Above this threshold, Spark would push down only the min and max hash.
        with with_settings(
            self.saved.spark,
            {"spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_PUSHDOWN_KEYS)},
        ):
            return unindexed_keys.union(
                materialize(
                    self.saved.read().filter(F.col("hash").isin(hashes)).drop("hash")
                )
            )

    def catch_up(self) -> None:
        """Index all writes so far, so that lookups no longer depend on their data files."""
        batch = Batch(_WRITER_ID, self._table.version().number)
        if self._is_outdated():
            self.saved.replace(self._sorted(self._table.read()), batch)
        else:
            self.saved.append(
                self._sorted(self._table.written_since(self._saved_version())), batch
            )
        if len(self.saved.small_parts()) > _MAX_SMALL_PARTS:
            self.saved.compact(self._sorted)

    def _is_outdated(self) -> bool:
        return not self._lasting and self._table.replaced_since(self._saved_version())

    def _saved_version(self) -> int:
        return max(self.saved.last_batch(_WRITER_ID).number, 0)

    def _sorted(self, df: DataFrame) -> DataFrame:
        keys = df.select(self._column).dropna().distinct()
        return keys.withColumn("hash", F.xxhash64(self._column)).orderBy("hash")
