"""Chat formatting from a declarative template, using only built-in Spark functions.

The template defines a finite-state machine over roles, which validates turn order, and the markers that delimit each
turn. The output is text segments with loss flags. Long conversations are split into parts so that no conversation has
to fit in a single task.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.arrays import let
from newsflow.llm.corpus import stage, text_or_empty
from newsflow.plans.joins import lookup_join, broadcast_if_small
from newsflow.plans.ordering import with_row_number

_ESCAPE = "\\"
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


class Role(NamedTuple):
    """A state in the role state machine: which roles may follow, and whether it may open or close a conversation."""

    label: str
    then: tuple[str, ...]
    may_open: bool = False
    may_close: bool = False
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Formats a turn as ``start``, the role's label, ``after_label``, the text, ``end`` and ``after_end``.

    Text is escaped so that it cannot inject a turn: a backslash becomes ``\\0``, ``start`` becomes ``\\1`` and ``end``
    becomes ``\\2``. An unknown role is labelled with its URL-encoded name in parentheses.
    """

    roles: Mapping[str, Role]
    start: str
    after_label: str
    end: str
    after_end: str = "\n"
    loss_on_end: bool = False

    def __post_init__(self):
        labels = [role.label for role in self.roles.values()]
        if (
            not (self.start and self.end)
            or self.start == self.end
            or set(self.start + self.end) & set(_ESCAPE + "012")
        ):
            raise ValueError(
                "The two markers must differ, and be neither empty nor hold a backslash, 0, 1 or 2."
            )
        if any(self.end.endswith(self.end[:size]) for size in range(1, len(self.end))):
            raise ValueError(
                "The end marker must not begin as it ends, or the end of a text could run into it."
            )
        if len(set(labels)) < len(labels) or any(
            self.after_label in label or label[:1] == "(" for label in labels
        ):
            raise ValueError(
                "Labels must differ, and neither hold after_label nor begin with a bracket."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.start, self.end


DEFAULT_TEMPLATE = Template(
    roles={
        "system": Role("System", then=("user",), may_open=True),
        "user": Role("User", then=("assistant",), may_open=True),
        "assistant": Role(
            "Assistant", then=("user", "tool"), may_close=True, loss=True
        ),
        "tool": Role("Tool", then=("assistant", "tool")),
    },
    start="### ",
    after_label=": ",
    end="</turn>",
)


def format_turns(
    turns: DataFrame, template: Template = DEFAULT_TEMPLATE, turns_per_part: int = 1024
) -> DataFrame:
    """Validate and format each row of ``turns`` (conv_id, turn, role, text).

    Returns ``(example, position, is_last, role, fault, segments)``. ``example`` is a struct of ``conv_id`` and
    ``part``, and ``position`` is the turn's index in the conversation; ``part`` and ``position`` are zero-based.
    ``segments`` lists ``(text, loss)`` for the header, the escaped text and the end marker. ``fault`` is null for a
    valid turn, and otherwise ``unknown_role``, ``bad_opening``, ``bad_order``, ``repeated_turn`` or ``unfinished``.
    Invalid turns are still formatted, and the state machine continues from their role.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text; duplicate rows are kept. A null role
    or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input returns no rows.
    """
    role, state = F.col("role"), F.col("state")

    def role_has_flag(flag: str) -> Column:
        return role.isin(
            [name for name, rule in template.roles.items() if getattr(rule, flag)]
        )

    allowed_roles = _map_lookup(
        {name: list(rule.then) for name, rule in template.roles.items()}, state
    )
    fault = (
        F.when(~role.isin(list(template.roles)), "unknown_role")
        .when(state.isNull() & ~role_has_flag("may_open"), "bad_opening")
        .when(~F.array_contains(allowed_roles.cast("array<string>"), role), "bad_order")
        .when(
            state.isNotNull() & F.col("turn").eqNullSafe(F.col("previous_turn")),
            "repeated_turn",
        )
        .when(F.col("is_last") & ~role_has_flag("may_close"), "unfinished")
    )
    known_label = _map_lookup(
        {name: rule.label for name, rule in template.roles.items()}, role
    )
    label = F.coalesce(
        known_label, F.concat(F.lit("("), F.url_encode(role), F.lit(")"))
    )
    segments = F.array(
        _build_segment(
            F.concat(F.lit(template.start), label, F.lit(template.after_label)),
            F.lit(False),
        ),
        _build_segment(escape(F.col("text"), template), role_has_flag("loss")),
        _build_segment(
            F.lit(template.end + template.after_end),
            role_has_flag("loss") & F.lit(template.loss_on_end),
        ),
    )
    ordered = _add_turn_context(_split_conversations(turns, turns_per_part))
    return ordered.select(
        "example",
        "position",
        "is_last",
        "role",
        fault.alias("fault"),
        segments.alias("segments"),
    )


def assemble_examples(formatted_turns: DataFrame) -> DataFrame:
    """Aggregate formatted turns into training examples ``(conv_id, part, is_last, n_faults, segments, text)``."""
    segments = F.flatten(
        F.sort_array(F.collect_list(F.struct("position", "segments")))["segments"]
    )
    examples = formatted_turns.groupBy("example").agg(
        F.bool_or("is_last").alias("is_last"),
        F.count("fault").alias("n_faults"),
        segments.alias("segments"),
    )
    return examples.select(
        "example.*", "*", F.array_join("segments.text", "").alias("text")
    ).drop("example")


def parse_turns(text: Column, template: Template = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text back into an array of ``(role, text)`` turns."""
    role_by_label = {rule.label: name for name, rule in template.roles.items()}

    def parse_turn(fields: Column) -> Column:
        label = F.substr(fields[0], F.lit(len(template.start) + 1))
        role = F.coalesce(
            _map_lookup(role_by_label, label),
            F.try_url_decode(F.btrim(label, F.lit("()"))),
        )
        return F.struct(role.alias("role"), unescape(fields[1], template).alias("text"))

    raw_turns = F.array_remove(
        F.split(text, re.escape(template.end + template.after_end)), ""
    )
    return F.transform(
        raw_turns,
        lambda turn: let(F.split(turn, re.escape(template.after_label), 2), parse_turn),
    )


def escape(text: Column, template: Template = DEFAULT_TEMPLATE) -> Column:
    for code, control in enumerate(template.controls):
        text = F.replace(text, F.lit(control), F.lit(f"{_ESCAPE}{code}"))
    return text


def unescape(text: Column, template: Template = DEFAULT_TEMPLATE) -> Column:
    for code, control in reversed(list(enumerate(template.controls))):
        text = F.replace(text, F.lit(f"{_ESCAPE}{code}"), F.lit(control))
    return text


def _build_segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        key
    ]


def _split_conversations(turns: DataFrame, size: int) -> DataFrame:
    """Split conversations into parts of at most ``size`` turns, identified by a new ``example`` column.

    Only long conversations need row numbers, which are computed over balanced partitions.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct("conv_id").alias("conversation")
    rows = turns.select(
        join_key, F.isnull("turn").alias("unnumbered"), "turn", role, text_or_empty()
    )
    long_ids = broadcast_if_small(
        stage(
            rows.groupBy("conversation")
            .count()
            .filter(F.col("count") > size)
            .drop("count")
        )
    )
    long_rows = rows.join(long_ids, "conversation", "left_semi").withColumn(
        "copy", F.spark_partition_id()
    )
    ranked = with_row_number(
        long_rows, ["conversation", *_TURN_SORT_COLUMNS, "copy"], "rank"
    )
    min_ranks = ranked.groupBy("conversation").agg(F.min("rank").alias("first"))
    split_rows = lookup_join(ranked, min_ranks, "conversation", "rank").selectExpr(
        *rows.columns, f"(rank - first) div {size}"
    )
    unsplit_rows = rows.join(long_ids, "conversation", "left_anti").withColumn(
        "part", F.lit(0)
    )
    return unsplit_rows.union(split_rows).withColumn(
        "example", F.struct("conversation.conv_id", "part")
    )


def _add_turn_context(turns: DataFrame) -> DataFrame:
    """Add ``position``, ``is_last``, and the previous turn's role (``state``) and number (``previous_turn``).

    Windows over turns are partitioned by part. One summary row per part carries the state across part boundaries.
    """
    last_turn = F.max(F.struct(*_TURN_SORT_COLUMNS[:-1]))
    summaries = turns.groupBy("example").agg(
        F.count("*").alias("size"), last_turn.alias("last")
    )
    conversation_window = Window.partitionBy("example.conv_id")
    cross_part_window = conversation_window.orderBy("example.part")
    part_context = summaries.select(
        "example",
        (F.sum("size").over(cross_part_window) - F.col("size")).alias("turns_before"),
        F.sum("size").over(conversation_window).alias("turns_in_all"),
        F.lag("last").over(cross_part_window).alias("entry"),
    )
    turn_window = Window.partitionBy("example").orderBy(*_TURN_SORT_COLUMNS)
    position = F.col("turns_before") + F.row_number().over(turn_window) - 1
    previous = F.coalesce(
        F.lag(F.struct(*_TURN_SORT_COLUMNS[:-1])).over(turn_window), "entry"
    )
    return turns.join(part_context, "example").withColumns(
        {
            "position": position,
            "is_last": position == F.col("turns_in_all") - 1,
            "state": previous["role"],
            "previous_turn": previous["turn"],
        }
    )
