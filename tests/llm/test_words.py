"""Tests for the array helpers shared by the corpus operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsflow.llm import anchors, words
from newsflow.llm.corpus import deduplicate_by_id, slice_text_batches
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_documents_df
from tests.support.compare import assert_same_rows

TEXTS = st.lists(st.text("ab \n\x0b\x00\u00a0é🌧", max_size=30), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_match_only_for_equal_words(texts):
    result = words.split_words(pa.array(["sliced off", *texts]).slice(1))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    actual_words = result.to_arrow().cast(pa.large_string()).to_pylist()
    assert actual_words == sum(expected, []) and result.counts().tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(actual_words))
        == len(set(result.hashes()))
        == len(set(zip(actual_words, result.hashes())))
    )


def test_terms_ignore_case_and_punctuation():
    terms = words.split_terms(pa.array(["«École» — it’s 2nd,\u00a0BEST!! 가나。"]))
    assert terms.to_arrow().cast(pa.large_string()).to_pylist() == [
        "école",
        "it",
        "s",
        "2nd",
        "best",
        "가나",
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_hashes_match_only_for_equal_ngrams(values, size):
    ngrams = [tuple(values[i : i + size]) for i in range(len(values) - size + 1)]
    hashes = words.hash_grams(np.array(values, np.uint64), size)
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(0, 60))
def test_winnowing_selects_leftmost_minimum_hash_per_window(values, split_index):
    bounds = np.array([0, min(split_index, len(values)), len(values)])
    hashes = words.hash_grams(np.array(values, np.uint64), 2)
    selected_anchors = zip(*anchors.winnow(hashes, bounds, gram=2, window=7))
    actual = [
        (position - offset, position)
        for position, min_offset, max_offset in selected_anchors
        for offset in range(min_offset, max_offset + 1)
    ]
    assert sorted(actual) == [
        (start, start + hashes[start : start + 6].argmin())
        for start in words.window_starts(bounds, 7)
    ]


def test_batch_slicing_does_not_split_texts():
    texts = ["a" * size for size in (3, 0, 50, 4, 4, 4)]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], size=10))
    assert (
        len(slices) > 1
        and [text for batch in slices for text in batch["text"].to_pylist()] == texts
    )


def test_deduplicate_keeps_one_row_per_id(spark):
    deduplicated_df = deduplicate_by_id(make_edge_case_documents_df(spark))
    assert deduplicated_df.columns == make_edge_case_documents_df(spark).columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), EDGE_CASE_TEXTS.items())
