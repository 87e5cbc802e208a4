"""Text quality filtering with adaptive thresholds per language and source.

Metrics are computed in a single pass and summarized in mergeable quantile sketches. Outlier thresholds are derived
from the interquartile range (IQR) and joined back to the metrics. No text is shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm import quantile_sketch, words
from newsflow.llm.corpus import (
    map_text_batches,
    deduplicate_by_id,
    stage,
    text_or_empty,
    exclude_ids,
)
from newsflow.plans.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


class Signal(NamedTuple):
    """A ratio of quality metrics. ``least_spread`` is an IQR floor that keeps thresholds apart on low-variance data."""

    name: str
    formula: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.7, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.04),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    Signal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.15),
    Signal("capitals", "try_divide(n_capitals, word_chars)", 0.06),
    Signal("digits", "try_divide(n_digits, word_chars)", 0.08),
)


def evaluate_quality(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the metrics, ``base_failed``, ``kept`` and ``outliers`` for each (doc_id, text, lang, source) row.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` of
    them are repeated. Other documents are kept unless a signal is more than ``iqr_multiplier`` IQRs outside the
    quartiles for their language and source; ``outliers`` lists those signals. Quartiles are computed over documents
    that pass the base rules. With fewer than ``min_documents`` of them, thresholds fall back from source to language
    to corpus level. If the corpus is also too small, no thresholds apply.

    Null text is treated as empty and fails. A null language or source forms its own group. Duplicate rows and rows
    with a null id are each counted and evaluated. Other columns are ignored, and empty input returns no rows.
    """
    stratum = F.to_json(F.array("lang", "source")).alias("stratum")
    metrics = stage(compute_quality_metrics(documents))
    thresholds = compute_adaptive_thresholds(
        sketch_signals(metrics, signals), signals, iqr_multiplier, min_documents
    )
    bounds = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("low", "high")))
    ).alias("fences")
    joined = lookup_join(
        metrics.select("*", stratum),
        thresholds.groupBy(stratum).agg(bounds),
        "stratum",
        "doc_id",
        "left",
    )
    outliers = F.array_compact(
        F.array(*(F.when(_is_outlier(signal), signal.name) for signal in signals))
    )
    is_kept = ~F.col("base_failed") & (F.size("outliers") == 0)
    return joined.withColumn("outliers", outliers).select(
        *metrics.columns, is_kept.alias("kept"), "outliers"
    )


def drop_low_quality(documents: DataFrame, **kwargs) -> DataFrame:
    """Deduplicate by id and return the documents that pass ``evaluate_quality``, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents,
        evaluate_quality(documents, **kwargs).filter("NOT kept").select("doc_id"),
    )


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Compute the counts used by the signals over each full text, and flag documents that fail the base rules."""
    group_cols = (F.col(name).cast("string") for name in ("lang", "source"))
    texts = documents.select(
        F.col("doc_id").cast("bigint"), *group_cols, text_or_empty()
    )
    schema = "doc_id bigint, lang string, source string, " + ", ".join(
        f"{name} bigint" for name in _COUNT_COLUMNS
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return map_text_batches(texts, _count, schema).withColumn(
        "base_failed", base_failed
    )


def sketch_signals(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per language, source and signal. Sketches from separate runs can be unioned."""
    values = F.array(
        *(
            F.struct(F.lit(sig.name).alias("signal"), F.expr(sig.formula).alias("x"))
            for sig in signals
        )
    )
    exploded = metrics.filter("NOT base_failed").select(
        "lang", "source", F.inline(values)
    )
    return quantile_sketch.sketch(exploded, ["lang", "source", "signal"], "x")


def compute_adaptive_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return ``(lang, source, signal, low, high)``, using the finest aggregation level that has enough documents."""
    sketches = stage(
        sketches.withColumn("lang_signal", F.to_json(F.array("lang", "signal")))
    )

    def estimate_quartiles(name: str, *keys: str) -> DataFrame:
        estimates = quantile_sketch.estimate_quantiles(
            sketches, keys, {"lower": 0.25, "upper": 0.75}
        )
        return estimates.select(
            *keys,
            F.when(F.col("n") >= min_documents, F.struct("lower", "upper")).alias(name),
        )

    def get_signal_setting(field: str) -> Column:
        values = F.map_from_arrays(
            *(
                F.lit([getattr(sig, attr) for sig in signals])
                for attr in ("name", field)
            )
        )
        return values[F.col("signal")]

    levels = estimate_quartiles("of_source", "lang", "source", "signal", "lang_signal")
    levels = lookup_join(
        levels,
        estimate_quartiles("of_language", "lang_signal"),
        "lang_signal",
        spread_by="source",
    )
    levels = levels.join(
        F.broadcast(estimate_quartiles("of_corpus", "signal")), "signal"
    )
    quartiles = F.coalesce("of_source", "of_language", "of_corpus")
    margin = iqr_multiplier * F.greatest(
        quartiles["upper"] - quartiles["lower"], get_signal_setting("least_spread")
    )
    low = F.when(get_signal_setting("two_sided"), quartiles["lower"] - margin)
    return levels.select(
        "lang",
        "source",
        "signal",
        low.alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )


def _is_outlier(signal: Signal) -> Column:
    value = F.expr(signal.formula)
    bounds = F.col("fences")[signal.name]
    return (value < bounds["low"]) | (value > bounds["high"])


def _count(batch: pa.RecordBatch) -> dict:
    data, offsets = words.to_byte_buffer(batch["text"])
    spans = words.split_words(batch["text"])

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    n_whitespace = np.diff(offsets) - np.diff(
        words.counts_to_offsets(spans.ends - spans.starts)[spans.bounds]
    )
    n_lines, n_distinct_lines = _count_lines(spans, offsets)
    return {
        **{name: batch[name] for name in ("doc_id", "lang", "source")},
        "n_words": spans.counts(),
        "word_chars": pc.utf8_length(batch["text"]).to_numpy() - n_whitespace,
        "n_symbols": count_per_text(np.isin(data, _SYMBOLS, kind="sort")),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(spans),
        "n_lines": n_lines,
        "n_capitals": count_per_text(words.between(data, "A", "Z")),
        "n_digits": count_per_text(words.between(data, "0", "9")),
    }


def _count_lines(
    spans: words.WordSpans, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    newlines = np.flatnonzero(spans.data == ord("\n"))
    starts = np.sort(np.append(offsets[:-1], newlines + 1))
    ends = np.sort(np.append(offsets[1:], newlines))
    non_blank = np.searchsorted(spans.starts, starts) < np.searchsorted(
        spans.starts, ends
    )
    row_idx = np.searchsorted(offsets, starts[non_blank], "right") - 1
    keys = words.mix64(
        words.hash_spans(spans.data, starts[non_blank], ends[non_blank])
    ) + row_idx.astype(np.uint64)
    first_idx = np.unique(keys, return_index=True)[1]
    return np.bincount(row_idx, minlength=len(offsets) - 1), np.bincount(
        row_idx[first_idx], minlength=len(offsets) - 1
    )


def _count_repeated_words(spans: words.WordSpans) -> np.ndarray:
    starts = words.window_starts(spans.bounds, _REPEAT_WINDOW)
    row_idx = spans.owners()
    keys = words.hash_grams(spans.hashes(), _REPEAT_WINDOW)[starts] + row_idx[
        starts
    ].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~words.differs_from_previous(keys[order]))
    repeat_starts = starts[order[np.append(duplicate_idx, duplicate_idx - 1)]]
    is_repeated = words.span_coverage_mask(
        len(row_idx), repeat_starts, repeat_starts + _REPEAT_WINDOW
    )
    return np.bincount(row_idx[is_repeated], minlength=len(spans.bounds) - 1)
