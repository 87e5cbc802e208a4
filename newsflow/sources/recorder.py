"""A stub for a model's HTTP endpoint, used in dry runs to record a job's requests and estimate their cost."""

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.sources.folder import Folder, resolve_arrow_filesystem

_REQUEST_SCHEMA = "messages array<struct<role string, content string>>, input array<string>, max_tokens int"


class RecordingSession:
    """A ``requests.Session`` stub that logs each request to a file in ``folder`` and returns an empty reply."""

    def __init__(self, folder: str):
        fs, path = resolve_arrow_filesystem(folder)
        fs.create_dir(path)
        self.headers: dict[str, str] = {}
        self._log = fs.open_output_stream(
            f"{path}/{uuid.uuid4().hex}.json", buffer_size=2**20
        )

    def post(self, url: str, **kwargs: Any) -> "_Answer":
        request = kwargs["json"]
        self._log.write(json.dumps(request, ensure_ascii=False).encode() + b"\n")
        embeddings = [
            {"index": i, "embedding": []} for i in range(len(request.get("input", [])))
        ]
        return _Answer({"choices": [{"message": {"content": ""}}], "data": embeddings})

    def close(self) -> None:
        self._log.close()


class _Answer(NamedTuple):
    body: dict
    status_code: int = 200

    def raise_for_status(self) -> None:
        """Do nothing, since recorded requests always succeed."""

    def json(self) -> dict:
        return self.body


def read_recorded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(instruction, text, reply_limit)`` for each recorded text. Embedding inputs have a null instruction."""
    requests = spark.read.schema(_REQUEST_SCHEMA).json(
        [folder] if Folder(spark, folder).exists() else []
    )
    return requests.select(
        F.get("messages.content", 0).alias("instruction"),
        F.explode(F.coalesce("input", F.slice("messages.content", 2, 1))).alias("text"),
        F.col("max_tokens").alias("reply_limit"),
    )
