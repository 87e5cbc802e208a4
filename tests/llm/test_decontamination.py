"""Tests for benchmark decontamination. All benchmark items and paraphrases are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsflow.llm import latent, queries, words
from newsflow.llm.corpus import CORPUS_TABLES, read_corpus
from newsflow.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows


def make_benchmark_df(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), CORPUS_TABLES["benchmark"])


def test_benchmark_leaks_query_matches_substring_search(spark, samples):
    def read_normalized(table: str) -> list[tuple]:
        rows = read_corpus(spark, data_dir, table).collect()
        return [
            (row[0], " ".join(re.findall(r"\w+", row.text.lower()))) for row in rows
        ]

    data_dir = str(samples / "sf0.01")
    items = read_normalized("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized("documents")
        for item_id, item in items
        if item in text
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected
    )


def test_paraphrase_recall_with_far_more_items_than_dimensions(spark):
    rng = random.Random(0)
    items = [generate_text(rng.randint(12, 150), ("item", seed)) for seed in range(400)]
    paraphrases = [
        replace_words(item, range(2, len(item.split()), 4))
        .upper()
        .replace(" ", ", ", 3)
        for item in items
    ]
    texts = [
        f"{generate_text(seed % 91, seed)} {text} {generate_text(seed % 53, -seed)}"
        for seed, text in enumerate(paraphrases)
    ]
    scrambled = [
        " ".join(sorted(item.split())) for item in items if len(item.split()) > 30
    ]
    documents = make_documents_df(spark, texts + scrambled)
    leaks = find_leaks(
        documents, make_benchmark_df(spark, items), LeakSearchConfig(block_size=400)
    ).collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks) and len(
        leaks
    ) >= 0.97 * len(items)


def test_low_overlap_paraphrase_matches_only_when_answer_is_present(spark):
    question = generate_text(40, "question")
    paraphrase = replace_words(question, range(0, 40, 2))
    benchmark = spark.createDataFrame(
        [(7, question, "Forty-two")], "item_id bigint, text string, answer string"
    )
    documents = make_documents_df(
        spark,
        [
            f"{paraphrase} It is forty two.",
            f"{paraphrase} It is nine.",
            f"{generate_text(40, 1)} forty-two",
        ],
    )
    leaks = find_leaks(documents, benchmark)
    assert_same_rows(leaks.drop("cosine"), [(0, 7, 0.5, True)])


def test_distributed_svd_recovers_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    slots = 1 + 10 * (np.arange(300)[:, None] % 3) + rng.integers(10, size=(300, 32))
    idf = rng.uniform(1, 2, latent.TERM_SLOTS).astype(np.float32)
    matrix = np.zeros((300, 31))
    np.add.at(matrix, (np.arange(300)[:, None], slots), idf[slots])
    expected = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[2][
        :3
    ]
    df = spark.createDataFrame(
        [(row,) for row in slots.tolist()], "slots array<bigint>"
    )
    actual = latent.randomised_svd(
        latent.row_gram_operator(df, idf), latent.gaussian_test_matrix(3), rank=3
    )
    assert np.abs(expected @ actual[:31]) == pytest.approx(np.eye(3), abs=0.02)


def test_gram_operator_includes_every_passage(spark):
    texts = [
        "",
        "one",
        "ha " * 400,
        generate_text(140_000, "long"),
        *(generate_text(7 * seed, seed) for seed in range(30)),
    ]
    idf = np.append(
        0, np.random.default_rng(0).uniform(1, 2, latent.TERM_SLOTS - 1)
    ).astype(np.float32)
    basis = latent.gaussian_test_matrix(1)
    terms = words.split_terms(pa.array(texts))
    expected = np.zeros(basis.shape)
    for passage in latent.split_passages(terms.hashes(), terms.bounds).slots():
        slots, counts = np.unique_counts(passage)
        row = counts * idf[slots] / np.linalg.norm(counts * idf[slots])
        expected[slots] += np.outer(row, row @ basis[slots])
    product = latent.passage_gram_operator(
        make_documents_df(spark, texts), idf, passages=9000
    )(basis)
    np.testing.assert_allclose(product, expected, rtol=1e-3, atol=1e-2)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[6].split()[-9:])
    decontaminated = drop_contaminated(
        make_edge_case_documents_df(spark),
        make_benchmark_df(spark, [None, "", "one", suffix, suffix]),
    )
    assert decontaminated.columns == make_edge_case_documents_df(spark).columns
    assert_same_rows(
        decontaminated.select("doc_id"),
        [(doc_id,) for doc_id in EDGE_CASE_TEXTS if doc_id != 6],
    )


@pytest.mark.parametrize("texts", [[], [None], [generate_text(50, 0)]])
def test_empty_benchmark_returns_no_leaks(spark, texts):
    assert find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, [])
    ).isEmpty()


def pad_with_unique_words(text: str, seed: int) -> str:
    """Pad ``text`` on both sides with words that appear in no other document."""
    prefix, suffix = (
        replace_words("x " * n, range(n), f"{seed}{side}")
        for side, n in (("a", 30 + seed % 16), ("b", 40))
    )
    return f"{prefix} {text} {suffix}"


def find_contaminated_pairs(
    spark,
    texts: list[str],
    items: list[str],
    config: LeakSearchConfig = LeakSearchConfig(),
) -> list[tuple]:
    leaks = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), config
    )
    return sorted((leak.doc_id, leak.item_id) for leak in leaks.collect())


@pytest.mark.parametrize("every", [3, 1])
def test_leaks_of_heavily_duplicated_items_match_substring_search(spark, every):
    items = [
        generate_text(10, "ten"),
        generate_text(15, "fifteen"),
        *(generate_text(30, ("item", seed)) for seed in range(200)),
    ]
    texts = [
        " ".join(
            pad_with_unique_words(
                items[item_id] * (doc_id % every == 0), 2 * doc_id + item_id
            )
            for item_id in (0, 1)
        )
        for doc_id in range(600)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item in text
    ]
    actual = find_contaminated_pairs(spark, texts, items)
    assert len(actual) == 1200 // every and actual == expected


def test_detects_paraphrases_of_heavily_duplicated_item(spark):
    item = generate_text(15, "fifteen")
    texts = [
        pad_with_unique_words(
            replace_words(item, [3, 7, 11], doc_id) * (doc_id % 3 == 0), doc_id
        )
        for doc_id in range(600)
    ]
    actual = find_contaminated_pairs(spark, texts, [item])
    assert len(actual) == 200 and actual == [(doc_id, 0) for doc_id in range(0, 600, 3)]


@pytest.mark.parametrize(("size", "least"), [(128, 39), (71, 21), (300, 36)])
def test_detects_excerpt_at_any_offset_in_long_item(spark, size, least):
    item = [f"word{i}" for i in range(size)]
    excerpts = [
        item[offset : offset + length]
        for length in (60, least, least - 1)
        for offset in range(size - length - 4)
    ]
    texts = [
        pad_with_unique_words(" ".join(excerpt), doc_id)
        for doc_id, excerpt in enumerate(excerpts)
    ]
    expected = [
        (doc_id, 0) for doc_id, excerpt in enumerate(excerpts) if len(excerpt) >= least
    ]
    actual = find_contaminated_pairs(spark, texts, [" ".join(item)])
    assert len(actual) == len(expected) and actual == expected


def test_detects_paraphrased_excerpt_at_any_offset_in_long_item(spark):
    item = [f"word{i}" for i in range(128)]
    texts = [
        pad_with_unique_words(
            replace_words(
                " ".join(item[offset : offset + 48]), range(4, 48, 5), offset
            ),
            offset,
        )
        for offset in range(81)
    ]
    actual = find_contaminated_pairs(
        spark,
        texts + [generate_text(50, seed) for seed in range(900)],
        [" ".join(item)],
    )
    assert len(actual) == 81 and actual == [(doc_id, 0) for doc_id in range(81)]


def test_short_items_require_full_match(spark, caplog):
    # These questions, answers and documents are synthetic test data.
    chinese = "小镇的蓝色灯塔建于哪一年，是谁设计的？"
    japanese = "青い灯台を建てたのは誰ですか"
    items = [
        ("Who founded Zorvania's navy?", "Ada Quill"),
        ("Ruler of Zorv?", "Queen Pell"),
        (chinese, None),
    ]
    items += [
        (japanese, "山田"),
        ("Why?", "No"),
        ("灯塔", None),
        ("1 + 2 + 3 + 4 + 5", "15"),
        ("", "No"),
    ]
    benchmark = spark.createDataFrame(
        [(item_id, *item) for item_id, item in enumerate(items)],
        ["item_id", "text", "answer"],
    )
    texts = [
        pad_with_unique_words("WHO founded Zorvania's navy: it was Ada Quill.", 0),
        "Who founded Zorvania's navy",
        "Who founded Zorvania's new navy? Ada Quill. Who founded Zorvania's navyyard? Who founded",
        "Zorvania's navy? Why? No. 灯塔。Ruler of Zorv?",
        "Queen Pell",
        "Ruler of Zorv? Answer: Queen Pell",
        f"请问{chinese.replace('，', ', ')[:-1]}呢",
        f"では{japanese}答えは山田です",
        "1+2+3+4+5=15",
        "1+2+3+4+5=16",
    ]
    leaks = find_leaks(
        make_documents_df(spark, texts).coalesce(1),
        benchmark,
        LeakSearchConfig(block_size=3),
    )
    expected = [
        (0, 0, True),
        (1, 0, False),
        (5, 1, True),
        (6, 2, True),
        (7, 3, True),
        (8, 6, True),
    ]
    assert leaks.count() == len(expected)
    assert_same_rows(
        leaks.filter("overlap = 1").select("doc_id", "item_id", "answer_found"),
        expected,
    )
    assert "2 benchmark items are too short" in caplog.text
