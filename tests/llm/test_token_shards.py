"""Tests for token shards against encoding each full text directly with the tokenizer."""

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from newsflow.llm import queries
from newsflow.llm.bit_planes import DOCUMENT, ShardReader, ShardWriter
from newsflow.llm.corpus import read_corpus
from newsflow.llm.token_shards import (
    DEFAULT_TOKENIZER,
    read_token_shards,
    write_token_shards,
)
from newsflow.llm.tokenizing import Encoder
from tests.llm.support import make_documents_df
from tests.support.compare import assert_same_rows


def reference_token_ids(tokenizer_path, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_shard(token_ids: np.ndarray, plane_bits: int) -> io.BytesIO:
    stream = io.BytesIO()
    writer = ShardWriter(stream, block_size=100, plane_bits=plane_bits, level=1)
    for doc_id, doc_tokens in enumerate(np.array_split(token_ids, 7)):
        writer.append(np.array([(doc_id, True, len(doc_tokens))], DOCUMENT), doc_tokens)
    writer.finish()
    return stream


def test_query_round_trips_token_ids_in_order(spark, corpus_dir, tokenizers):
    doc_ids, texts = zip(
        *sorted(read_corpus(spark, corpus_dir).select("doc_id", "text").collect())
    )
    token_arrays = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids(tokenizers / DEFAULT_TOKENIZER, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_arrays), initial=0),
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert_same_rows(queries.token_checksums(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("name", "by_word"), [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(tokenizers, name, by_word):
    fragments = [
        *"ab.,'!1 \n\x1c\u00a0\u0301\u0338ΣİK=🌧",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "  ",
        "word",
    ]
    rng = random.Random(0)
    encoder = Encoder((tokenizers / name).read_text(), remembered_words=700)
    assert encoder.by_word == by_word
    for _ in range(25):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(150)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(tokenizers / name, texts)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_chunk_index_supports_arbitrary_range_reads(plane_bits):
    token_ids = np.append(
        np.random.default_rng(0).integers(2**32, size=803), np.zeros(250)
    ).astype("<u4")
    reader = ShardReader(make_shard(token_ids, plane_bits))
    for start, end in [
        (0, 1053),
        (0, 0),
        (99, 101),
        (100, 200),
        (1052, 1053),
        (1000, 5000),
    ]:
        assert reader.ids(start, end).tolist() == token_ids[start:end].tolist()


def test_corrupt_chunk_raises_and_other_chunks_remain_readable():
    stream = make_shard(np.arange(300, dtype="<u4"), 8)
    # Deliberately flip a bit to corrupt the first chunk.
    stream.getbuffer()[20] ^= 1
    assert ShardReader(stream).ids(100, 102).tolist() == [100, 101]
    with pytest.raises(zstandard.ZstdError):
        ShardReader(stream).ids(0, 1)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, tmp_path, tokenizers, texts):
    result_df = queries.token_round_trip(make_documents_df(spark, texts), str(tmp_path))
    assert_same_rows(result_df.drop("ids_crc32"), [(0, 0, 1)] * len(texts))
