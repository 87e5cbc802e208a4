"""Write and read a corpus as binary shards of token ids in the ``bit_planes`` format.

Texts are sorted by id, and each task tokenizes and writes its own range, so token ids are never shuffled. Every task
attempt writes to a unique file name, and only the shards listed in the ``manifest``, which Spark commits last, are
valid. Orphaned files from a lost executor are therefore never read.
"""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsflow.llm import words
from newsflow.llm.bit_planes import DOCUMENT, ShardReader, ShardWriter
from newsflow.llm.corpus import share, stage, slice_text_batches, select_texts
from newsflow.llm.tokenizing import Encoder
from newsflow.plans.ordering import with_running_total
from newsflow.plans.staging import task_count
from newsflow.sources.folder import Folder, resolve_arrow_filesystem

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MANIFEST_SCHEMA = (
    "file string, start bigint, n_tokens bigint, n_documents bigint, n_bytes bigint"
)
_COUNT_COLUMNS = ("n_tokens", "n_documents", "n_bytes")
_SHARD_METADATA_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(("order", *_COUNT_COLUMNS), pa.int64())}
)
_TOKENS_PER_BATCH = 2**20


class ShardLayout(NamedTuple):
    """Tokens per block, bits per plane (8 or 1), zstandard level, and the token count that triggers a file rollover."""

    block_size: int = 2**16
    plane_bits: int = 8
    level: int = 1
    shard_tokens: int = 2**27


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to ``folder`` in ascending ``doc_id`` order.

    ``tokenizer_file`` is read on the driver, by default from the directory named by ``TOKENIZER_DIR``. ``folder`` must
    be on a file system that executors can access through pyarrow, and must not already contain a manifest.

    Null text is treated as empty and produces only ``end_id``. Rows are not deduplicated, so documents upsampled by a
    data mix keep all their copies. Rows with the same id are ordered by a hash of the text, and null ids sort last.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    output_dir = Folder(documents.sparkSession, folder)
    if layout.plane_bits not in (1, 8) or layout.block_size < 1:
        raise ValueError("A plane has 1 or 8 bits, and a block at least one id.")
    if output_dir.has("manifest"):
        raise FileExistsError(f"{folder} already holds token shards.")
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    encoder = share(spark, Encoder(tokenizer_json))
    # The last key is a salt that lets a heavily duplicated row spread over several range partitions. It does not depend
    # on row order within a partition, so a retried task sends each row to the same partition as its first attempt.
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "copy"]
    shards_df = stage(
        select_texts(documents)
        .withColumns({"tie": F.xxhash64("text"), "copy": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.monotonically_increasing_id().alias("order"))
        .mapInArrow(
            partial(_write_shards, output_dir.uri(), encoder, end_id, layout),
            from_arrow_schema(_SHARD_METADATA_SCHEMA),
        )
    )
    encoder.destroy()
    manifest_df = with_running_total(
        shards_df, ["order"], "n_tokens", "end"
    ).withColumn("start", F.expr("end - n_tokens"))
    manifest_df.select("file", "start", *_COUNT_COLUMNS).write.parquet(
        f"{folder}/manifest"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the shards and return ``(doc_id, start, n_tokens, ids)`` for each written row.

    ``start`` is the row's global token offset, and ``ids`` holds its token ids as little-endian 32-bit integers.
    """
    manifest_df = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .repartition(task_count(spark))
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest_df.mapInArrow(
        partial(_read_shards, Folder(spark, folder).uri()), schema
    )


def _write_shards(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    layout: ShardLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    text_batches = slice_text_batches(batches, 2**21)
    for first_batch in text_batches:
        fs, path = resolve_arrow_filesystem(folder)
        fs.create_dir(path)
        shard = {
            "order": first_batch["order"][0].as_py(),
            "n_tokens": 0,
            "n_documents": 0,
        }
        shard["file"] = f"shard-{shard['order']:016x}-{uuid.uuid4().hex}.bin"
        with fs.open_output_stream(f"{path}/{shard['file']}") as stream:
            writer = ShardWriter(
                stream, layout.block_size, layout.plane_bits, layout.level
            )
            for batch in chain([first_batch], text_batches):
                token_ids, offsets = encoder.value.encode(batch["text"])
                doc_index = np.zeros(batch.num_rows, DOCUMENT)
                doc_index["doc_id"], doc_index["has_id"] = (
                    batch["doc_id"].fill_null(0),
                    batch["doc_id"].is_valid(),
                )
                doc_index["n_tokens"] = np.diff(offsets) + 1
                writer.append(doc_index, np.insert(token_ids, offsets[1:], end_id))
                shard["n_tokens"] += len(token_ids) + len(doc_index)
                shard["n_documents"] += len(doc_index)
                if shard["n_tokens"] >= layout.shard_tokens:
                    break
            writer.finish()
            shard["n_bytes"] = stream.tell()
        yield pa.RecordBatch.from_pylist([shard], _SHARD_METADATA_SCHEMA)


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{shard['file']}") as stream:
            reader = ShardReader(stream)
            doc_offsets = words.counts_to_offsets(reader.documents["n_tokens"])
            batch_bounds = [
                *np.flatnonzero(
                    words.differs_from_previous(doc_offsets[:-1] // _TOKENS_PER_BATCH)
                ),
                len(reader.documents),
            ]
            for start, end in zip(batch_bounds, batch_bounds[1:]):
                doc_index, offsets = (
                    reader.documents[start:end],
                    doc_offsets[start : end + 1],
                )
                token_bytes = reader.ids(offsets[0], offsets[-1]).view(np.uint8)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_index["doc_id"].copy(), mask=~doc_index["has_id"]
                        ),
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": words.from_bytes(
                            token_bytes, 4 * (offsets - offsets[0]), pa.binary()
                        ),
                    }
                )
