"""Finding credentials by known patterns and by sliding-window Shannon entropy, in built-in functions only.

The scan is one projection: nothing is shuffled, and nothing leaves the JVM.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.arrays import let
from newsflow.llm.corpus import select_texts
from newsflow.plans.staging import with_column_evaluated_once


class Rule(NamedTuple):
    """A known shape of secret. A match is reported whole if its ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


class CharacterClass(NamedTuple):
    """Candidates that match ``pattern`` look random if a window of theirs has ``min_bits`` of entropy per character."""

    kind: str
    pattern: str
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, 6, group=2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)
# A candidate has the first class that it matches. Plain words and plain numbers have none.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    CharacterClass(
        "entropy_base36", "^(?=.*[0-9])(?=.*[A-Za-z])(?:[0-9A-Z]+|[0-9a-z]+)$", 3.6
    ),
    CharacterClass("entropy_base64", "^(?=.*[0-9+/])(?=.*[A-Z])(?=.*[a-z])", 3.9),
)
# Strings that look random but are public: UUIDs, placeholders, alphabets, integrity hashes and inline images.
ALLOW_LIST = (
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "(?i)example|placeholder|changeme|redacted|dummy",
    "(?i)abcdefgh|01234567|12345678",
    "^sha(256|384|512)-",
    "^(iVBORw0KGgo|R0lGOD|/9j/)",
)
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_PREFIX_SUM_BLOCK_SIZE = 256


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = 20,
) -> DataFrame:
    """``(doc_id, findings)`` for each row, where a finding is ``(kind, start, end)`` in code points, end exclusive.

    Each rule reports its leftmost non-overlapping matches that are long enough. A candidate for the entropy test is a
    maximal run of at least ``window`` letters, digits and ``+/_-``. It is reported whole if any window reaches the
    threshold of its class, unless it holds a pattern of ``allow_list``, which never suppresses a rule's match.
    Findings may overlap. They are ordered by start and then by kind, rules before classes, as listed.

    A null or empty text has no findings. Repeated rows and rows without an id are each scanned. Other columns are
    ignored, and an empty table gives no rows.
    """
    text = F.col("text")
    found = [_rule_findings(text, rule, rank) for rank, rule in enumerate(rules)]
    found.append(_entropy_findings(text, classes, len(rules), allow_list, window))
    kinds = F.lit([finder.kind for finder in (*rules, *classes)])

    def named(finding: Column) -> Column:
        return F.struct(
            kinds[finding["rank"]].alias("kind"),
            *(finding[edge].alias(edge) for edge in ("start", "end")),
        )

    findings = F.transform(F.sort_array(F.concat(*found)), named)
    return with_column_evaluated_once(
        select_texts(documents), "findings", findings
    ).drop("text")


def max_window_entropy(candidate: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters of a candidate.

    The entropy of a window is ``log2(window) - sum(c * log2(c)) / window`` over its character counts ``c``. Each step
    changes two counts, and the sum by the matching two differences.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    rise_from = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def state(counts: Column, total: Column, least: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide(before: Column, step: Column) -> Column:
        # Slot 0 stands for the blanks that fill the first window. Until they have left, no window counts.
        counts = before["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        change = F.when(
            entering != leaving,
            rise_from[counts[entering]] - rise_from[counts[leaving] - 1],
        ).otherwise(0)
        total = before["total"] + change
        moved = F.transform(
            counts,
            lambda n, slot: n
            + (slot == entering).cast("int")
            - (slot == leaving).cast("int"),
        )
        return state(
            moved, total, F.least(before["least"], F.when(counts[0] <= 1, total))
        )

    def steps(slots: Column) -> Column:
        def step(slot: Column, at: Column) -> Column:
            return F.struct(
                slot.alias("entering"),
                F.coalesce(F.get(slots, at - window), F.lit(0)).alias("leaving"),
            )

        return F.transform(slots, step)

    slots = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(_ALPHABET)),
    )
    blank = state(
        F.lit([window] + [0] * len(_ALPHABET)), F.lit(terms[-1]), F.lit(terms[-1])
    )
    return F.aggregate(
        let(slots, steps),
        blank,
        slide,
        lambda last: math.log2(window) - last["least"] / window,
    )


def _rule_findings(text: Column, rule: Rule, rank: int) -> Column:
    def finding(match: Column) -> Column:
        value = match["value"]
        secret = (
            F.regexp_extract(value, rule.pattern, rule.group) if rule.group else value
        )
        return F.when(
            F.length(secret) >= rule.min_length,
            _build_finding(F.lit(rank), match["end"], F.length(value)),
        )

    return F.array_compact(F.transform(_find_matches(text, rule.pattern), finding))


def _entropy_findings(
    text: Column,
    classes: Sequence[CharacterClass],
    first_rank: int,
    allow_list: Sequence[str],
    window: int,
) -> Column:
    min_bits = F.lit([float(one.min_bits) for one in classes]).cast("array<double>")
    allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def finding(match: Column) -> Column:
        def if_random(number: Column) -> Column:
            is_suspect = number.isNotNull() & ~value.rlike(allowed)
            is_random = (
                F.round(max_window_entropy(value, window), 9) >= min_bits[number]
            )
            return F.when(
                is_suspect & is_random,
                _build_finding(number + first_rank, match["end"], F.length(value)),
            )

        value = match["value"]
        numbers = (
            F.when(value.rlike(one.pattern), number)
            for number, one in enumerate(classes)
        )
        return let(F.coalesce(*numbers, F.lit(None).cast("int")), if_random)

    return F.array_compact(
        F.transform(
            _find_matches(text, f"(?<![{_ALPHABET}])[{_ALPHABET}]{{{window},}}"),
            finding,
        )
    )


def _build_finding(rank: Column, end: Column, length: Column) -> Column:
    return F.struct((end - length).alias("start"), rank.alias("rank"), end.alias("end"))


def _find_matches(text: Column, pattern: str) -> Column:
    """``(value, end)`` of each match. The ends add up the lengths of the matches and of the gaps between them."""

    def with_ends(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        located = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        return F.when(F.size(values) > 0, located).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_ends)


def _prefix_sums(numbers: Column) -> Column:
    """Of a non-empty array. Appending copies an array, so long ones are summed in blocks."""

    def sums_from(start: Column, items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(start),
            lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n),
        )

    def in_blocks(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(items), F.lit(_PREFIX_SUM_BLOCK_SIZE))
        return F.transform(
            firsts, lambda first: F.slice(items, first, _PREFIX_SUM_BLOCK_SIZE)
        )

    def summed(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n),
        )
        starts = F.slice(sums_from(F.lit(0), totals), 1, F.size(blocks))
        sums = F.zip_with(
            starts,
            blocks,
            lambda start, block: F.slice(
                sums_from(start, block), 2, _PREFIX_SUM_BLOCK_SIZE
            ),
        )
        return F.flatten(sums)

    return let(let(numbers, in_blocks), summed)
