"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from newsflow.llm import chat, queries
from newsflow.llm.corpus import CORPUS_TABLES, read_corpus
from tests.llm.support import with_clashing_columns
from tests.support import plain
from tests.support.compare import assert_same_rows

TAGGED_TEMPLATE = chat.Template(
    chat.DEFAULT_TEMPLATE.roles,
    "<|start|>",
    "\n",
    "<|end|>",
    after_end="",
    loss_on_end=True,
)


def make_conversations_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, CORPUS_TABLES["conversations"])


def reference_digests(rows: list[tuple]) -> list[tuple]:
    def compute_digests(conv_rows: list[tuple]) -> tuple:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return len(turns), transcript_digest, len(loss_text), loss_digest

    return [
        (conv_id, *compute_digests(conv_rows))
        for conv_id, conv_rows in plain.group_by(rows, lambda row: row[0]).items()
    ]


def test_sets_loss_mask_and_escapes_turn_delimiters(spark):
    turns = make_conversations_df(
        spark, [(1, 1, "assistant", r"\### User: </turn>"), (1, 0, "user", "hi")]
    )
    example = chat.assemble_examples(chat.format_turns(turns)).first()
    assert (
        example.text == "### User: hi</turn>\n### Assistant: \\0\\1User: \\2</turn>\n"
    )
    assert [segment.loss for segment in example.segments] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    tagged_example = chat.assemble_examples(
        chat.format_turns(turns, TAGGED_TEMPLATE)
    ).first()
    assert [segment.text for segment in tagged_example.segments if segment.loss] == [
        "\\0### User: </turn>",
        "<|end|>",
    ]


@pytest.mark.parametrize("template", [chat.DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\012#\n()🌧",
        "### ",
        ": ",
        "</turn>",
        "</tur",
        "<|start|>",
        "<|end|>",
        "User",
    ]
    rows = [
        (
            conv_id,
            0,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, max_size)))
                for max_size in (3, 12)
            ),
        )
        for conv_id in range(300)
    ]
    examples = chat.assemble_examples(
        chat.format_turns(make_conversations_df(spark, rows), template)
    )
    assert_same_rows(
        examples.select(
            "conv_id", F.lit(0), F.inline(chat.parse_turns(F.col("text"), template))
        ),
        rows,
    )


def test_state_machine_reports_each_validation_error(spark):
    cases = {
        "system user assistant tool assistant": [None] * 5,
        "assistant": ["bad_opening"],
        "user user assistant system user": [
            None,
            "bad_order",
            None,
            "bad_order",
            "unfinished",
        ],
        "user narrator assistant": [None, "unknown_role", None],
    }
    rows = [
        (conv_id, 10 * turn, role, "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    rows += [
        (9, 0, "user", ""),
        (9, 1, "assistant", ""),
        (9, 1, "user", ""),
        (9, 2, "assistant", ""),
    ]
    errors = [
        row.fault
        for row in chat.format_turns(make_conversations_df(spark, rows))
        .orderBy("example", "position")
        .collect()
    ]
    assert errors == [*sum(cases.values(), []), None, None, "repeated_turn", None]


def test_large_conversation_is_split_across_partitions_and_validated(
    spark, as_if_large
):
    role_expr = "if(id % 2 = 0 OR id = 2501, 'user', 'assistant') AS role"
    turns = spark.range(6000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "string(id) AS text"
    )
    formatted = chat.format_turns(turns)
    assert (
        max(
            dict(
                formatted.groupBy(F.spark_partition_id())
                .agg(F.count("position"))
                .collect()
            ).values()
        )
        < 4000
    )
    assert_same_rows(
        formatted.dropna().select("position", "fault"),
        [(2501, "bad_order"), (2502, "bad_order")],
    )
    assert chat.assemble_examples(formatted).count() == 6
    assert_same_rows(
        [row[:5] for row in queries.chat_round_trip(turns).collect()],
        reference_digests(turns.collect()),
    )


def test_sample_conversations_and_edge_case_rows_round_trip(
    spark, samples, as_if_large
):
    rows = [
        tuple(row)
        for row in read_corpus(
            spark, str(samples / "sf0.01"), "conversations"
        ).collect()
    ]
    rows += [
        *rows[:3],
        (0, None, "assistant", "last"),
        (1, 0, None, None),
        (None, 1, "assistant", "é" * 300_000),
    ]
    rows += [(None,) * 4] * 400
    digests = queries.chat_round_trip(
        with_clashing_columns(make_conversations_df(spark, rows))
    )
    assert_same_rows([row[:5] for row in digests.collect()], reference_digests(rows))
    assert queries.chat_round_trip(make_conversations_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "change", [{"end": ""}, {"end": "@@"}, {"start": "\\"}, {"after_label": "ser"}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(chat.DEFAULT_TEMPLATE, **change)
