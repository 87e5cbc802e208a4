"""Tests that tokenization and model requests use bounded memory. All texts are synthetic."""

import tracemalloc
from functools import partial

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsflow.functions.batches import slice_by_text_size
from newsflow.models import byte_pairs
from newsflow.models.hosted import HostedModel
from newsflow.schemas import MODEL_ANSWERS, TOKEN_RANKS
from newsflow.sources.recorder import RecordingSession
from tests.support.compare import assert_same_rows


def test_slice_by_text_size_yields_each_row_once():
    batch = pa.record_batch({"text": [None, "", "a" * 2**21, *["b" * 2**18] * 9]})
    slices = list(slice_by_text_size(batch, "text"))
    assert list(map(len, slices)) == [3, 4, 4, 1]
    assert pa.concat_batches(slices) == batch
    assert not list(slice_by_text_size(batch.slice(0, 0), "text"))


def test_splitter_does_not_cache_long_inputs():
    split = byte_pairs._make_cached_splitter({})
    tracemalloc.start()
    token_counts = {len(split(f"{i:02000}")) for i in range(40)}
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert token_counts == {2000}
    assert retained_bytes < 100_000


def test_truncate_to_tokens_is_consistent_across_slices(spark):
    texts_df = spark.range(100, 400, 1, 1).selectExpr(
        "id", "concat(id, repeat(' ab', int(id) * 10)) AS content"
    )
    truncated_df = byte_pairs.truncate_to_tokens(
        texts_df, spark.createDataFrame([(0, b"ab")], TOKEN_RANKS), limit=5
    )
    assert_same_rows(
        truncated_df, [(id, 3 + 20 * id, True, f"{id} ab") for id in range(100, 400)]
    )


def test_hosted_model_chunks_large_batch_without_underfilling_requests(spark, tmp_path):
    digests = list(map(str, range(320)))
    batch = pa.record_batch(
        {
            "digest": digests,
            "model_input": ["a" * 10_000] * 320,
            "task": ["embedding"] * 320,
        }
    )
    model = HostedModel(
        "recorder",
        "chat",
        "embedding",
        new_session=partial(RecordingSession, tmp_path.as_uri()),
    )
    output_batches = list(
        model._answer(iter([batch]), to_arrow_schema(StructType.fromDDL(MODEL_ANSWERS)))
    )
    assert max(map(len, output_batches)) <= 128
    assert pa.concat_batches(output_batches)["digest"].to_pylist() == digests
    assert len(next(tmp_path.iterdir()).read_text().splitlines()) == 10
