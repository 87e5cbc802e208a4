"""Tests for word- and byte-level substring deduplication against a reference that stores every window in a set."""

import hashlib
import os
import random
from collections.abc import Iterator, Sequence
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsflow.llm import queries, queries_sql, suffix_runs
from newsflow.llm.corpus import read_corpus
from newsflow.llm.substring_dedup import find_repeats, remove_repeats
from newsflow.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import run_corpus_sql, make_documents_df, generate_text
from tests.support.compare import assert_same_rows


def reference_keep_masks(
    texts: dict[int, Sequence], size: int
) -> Iterator[tuple[int, list[bool]]]:
    """Yield each document ID with a mask that is False for symbols covered by a previously seen window."""
    seen = set()
    for doc_id, symbols in sorted(texts.items()):
        keep_mask = [True] * len(symbols)
        for start in range(len(symbols) - size + 1):
            if symbols[start : start + size] in seen:
                keep_mask[start : start + size] = [False] * size
            seen.add(symbols[start : start + size])
        yield doc_id, keep_mask


def reference_word_dedup(texts: dict, size: int) -> list[tuple]:
    words_by_id = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    return [
        (id, keep_mask.count(False), list(compress(words_by_id[id], keep_mask)))
        for id, keep_mask in reference_keep_masks(words_by_id, size)
    ]


def collect_remaining_words(deduplicated_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_removed, row.text.encode().split())
        for row in deduplicated_df.collect()
    ]


def reference_byte_dedup(texts: dict, size: int) -> list[tuple]:
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return [
        (
            id,
            len(keep_mask),
            sum(not keep for keep, _ in groupby(keep_mask)),
            bytes(compress(bytes_by_id[id], keep_mask)),
        )
        for id, keep_mask in reference_keep_masks(bytes_by_id, size)
    ]


def generate_repetitive_texts(symbols: Sequence[str], seed: int) -> dict[int, str]:
    """Generate texts from a small alphabet so that repeats of varying lengths overlap. A third share one passage."""
    rng = random.Random(seed)
    passage = "".join(rng.choices(symbols, k=40))
    texts = ["".join(rng.choices(symbols, k=rng.randint(0, 150))) for _ in range(90)]
    texts[::3] = [text + passage for text in texts[::3]]
    return dict(zip(rng.sample(range(-500, 500), 90), texts))


@pytest.fixture
def small_batches(as_if_large, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "13")


def test_word_dedup_query_matches_sql(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, queries_sql.SUBSTRING_DEDUP_SQL)
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_byte_dedup_query_matches_reference(spark, corpus_dir):
    texts = dict(read_corpus(spark, corpus_dir).select("doc_id", "text").collect())
    expected = [
        (
            id,
            size,
            size - len(remaining_bytes),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for id, size, n_spans, remaining_bytes in reference_byte_dedup(texts, 100)
    ]
    assert_same_rows(queries.repeated_bytes(spark, corpus_dir), expected)


@pytest.mark.parametrize("crowd", [1, 150, 10**6])
def test_word_dedup_is_exact_regardless_of_anchor_partitioning(
    spark, small_batches, crowd
):
    texts = generate_repetitive_texts(["a ", "é\n"], crowd)
    deduplicated_df = remove_repeats(
        make_documents_df(spark, texts), min_words=14, anchor_words=4, crowd=crowd
    )
    assert_same_rows(
        collect_remaining_words(deduplicated_df), reference_word_dedup(texts, 14)
    )


@pytest.mark.parametrize(("crowd", "fan_out"), [(1, 512), (20, 3), (10**6, 512)])
def test_byte_dedup_is_exact_regardless_of_run_partitioning(
    spark, small_batches, crowd, fan_out
):
    texts = generate_repetitive_texts(["\x00", "é"], crowd)
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, texts),
        21,
        8,
        run_size=200,
        fan_out=fan_out,
        crowd=crowd,
    )
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        reference_byte_dedup(texts, 21),
    )


def test_removes_maximal_repeat_and_preserves_remaining_whitespace(spark):
    passage = generate_text(137, "shared")
    short_prefix = " ".join(passage.split()[:19])
    documents_df = make_documents_df(
        spark, [f"A {passage} B", f"C  D\n{passage}\nE\tF", f"G {short_prefix} H"]
    )
    assert_same_rows(find_repeats(documents_df), [(1, 2, 139, 0, 1)])
    assert (
        remove_repeats(documents_df).filter("doc_id = 1").first().text == "C  D\nE\tF"
    )


@pytest.mark.parametrize("remove", [remove_repeats, remove_repeated_bytes])
@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, remove, texts):
    assert [row.text for row in remove(make_documents_df(spark, texts)).collect()] == [
        ""
    ] * len(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\x00ab", min_size=4, max_size=4).map(str.encode)),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_merges_front_coded_runs_with_correct_common_prefix_lengths(runs):
    def make_sorted_run(strings: list[bytes]) -> suffix_runs.Run:
        matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 4)
        matrix = matrix[suffix_runs.argsort_rows(matrix)]
        prefix_lengths = suffix_runs.common_prefix_lengths(matrix)
        return suffix_runs.front_decode(
            suffix_runs.front_code(matrix, prefix_lengths).tobytes(),
            prefix_lengths.tolist(),
            4,
        )

    merged = list(suffix_runs.merge_runs(list(map(make_sorted_run, runs))))
    sorted_strings = sorted(sum(runs, []))
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert [row[1:] for row in merged] == list(zip(sorted_strings, prefix_lengths))
    assert all(string in runs[run_index] for run_index, string, _ in merged)
