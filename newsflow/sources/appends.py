"""Streaming source for a JSON Lines table. Offsets are table versions, so only committed writes are visible."""

import io
import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from newsflow.sources.folder import Folder, resolve_arrow_filesystem
from newsflow.sources.table import FORMAT_OPTIONS, Table, manifest_path

_LINES_PER_BATCH = 1000


def stream_appended_rows(table: Table) -> DataFrame:
    """Stream every row ever appended to ``table`` once, excluding the partition column."""
    table.spark.dataSource.register(_AppendedLinesDataSource)
    lines = table.spark.readStream.format(_AppendedLinesDataSource.name()).load(
        Folder(table.spark, table.existing().path).uri()
    )
    schema = StructType(
        [field for field in table.schema if field.name != table.partition_by]
    )
    return lines.select(
        F.from_json("line", schema, FORMAT_OPTIONS["json"]).alias("row")
    ).select("row.*")


class _AppendedLinesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "newsflow_appends"

    def schema(self) -> str:
        return "line string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _AppendedLinesStreamReader(self.options["path"])


class _AppendedLinesStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str):
        self._uri, self._latest = uri, 0

    def initialOffset(self) -> dict:
        return {"version": 0}

    def latestOffset(self) -> dict:
        fs, root = resolve_arrow_filesystem(self._uri)
        while fs.get_file_info(manifest_path(root, self._latest + 1)).is_file:
            self._latest += 1
        return {"version": self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        (fs, root), files = resolve_arrow_filesystem(self._uri), []
        for version in range(start["version"] + 1, end["version"] + 1):
            with fs.open_input_stream(manifest_path(root, version)) as manifest:
                appended_parts = [
                    part
                    for part in json.load(manifest)["added"]
                    if part.startswith("write=append-")
                ]
            files += [
                file
                for part in appended_parts
                for file in fs.get_file_info(FileSelector(f"{root}/{part}"))
            ]
        return [
            InputPartition(file.path)
            for file in files
            if file.base_name.startswith("part-")
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            with io.BufferedReader(
                resolve_arrow_filesystem(self._uri)[0].open_input_file(partition.value)
            ) as file:
                while lines := list(islice(file, _LINES_PER_BATCH)):
                    yield pa.record_batch({"line": pa.array(lines, pa.string())})
