"""Vectorized word tokenization and hashing on the byte buffers of Arrow string arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\x{30FC}]"
)
_WIDE_PUNCTUATION = (
    r"[\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)


class WordSpans(NamedTuple):
    """Word offsets: word ``k`` is ``data[starts[k]:ends[k]]``, and text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sizes(self) -> np.ndarray:
        """Return the total byte length of the words in each text."""
        return np.diff(counts_to_offsets(self.ends - self.starts)[self.bounds])

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.LargeBinaryArray:
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return from_bytes(self.data, word_and_gap_offsets, pa.large_binary()).take(
            2 * np.arange(len(self.starts))
        )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array without nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets or bytes(8), np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        data_type
    )


def rows_as_binary(rows: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a matrix, or each record of a structured array, as one binary value."""
    data = np.frombuffer(rows.tobytes(), np.uint8)
    return from_bytes(
        data, np.arange(len(rows) + 1) * (len(data) // max(len(rows), 1)), pa.binary()
    )


def split_words(texts: pa.Array, split_before: bytes = b"") -> WordSpans:
    """Split texts on ASCII whitespace without normalizing them.

    Also split before any byte in ``split_before`` that follows an ASCII letter.
    """
    data, offsets = to_byte_buffer(texts)
    split_points = offsets
    if split_before:
        is_letter = between(data | 0x20, "a", "z")
        letter_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        split_points = np.append(
            split_points,
            letter_ends[np.isin(data[letter_ends], list(split_before), kind="table")],
        )
    return _find_word_spans(
        data, (data != ord(" ")) & ~between(data, "\t", "\r"), split_points, offsets
    )


def split_terms(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase alphanumeric terms.

    All non-ASCII characters count as letters, except those in the Latin-1, general and CJK punctuation blocks.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    lead_positions = np.flatnonzero(data[:-1] >= 0xC2)
    prefixes = data[lead_positions].astype(np.int32) << 8 | data[lead_positions + 1]
    for width, is_punctuation in (
        (2, prefixes >> 8 == 0xC2),
        (3, np.isin(prefixes, (0xE280, 0xE281, 0xE380))),
    ):
        in_word[lead_positions[is_punctuation, None] + np.arange(width)] = False
    return _find_word_spans(data, in_word, offsets, offsets)


def split_unspaced(texts: pa.Array) -> WordSpans:
    """Tokenize like ``split_terms``, also splitting on full-width punctuation and per letter in unspaced scripts."""
    cleaned = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
    return split_terms(pc.replace_substring_regex(cleaned, _UNSPACED_LETTER, r" \0 "))


def between(data: np.ndarray, lower: str, upper: str) -> np.ndarray:
    return data - np.uint8(ord(lower)) <= ord(upper) - ord(lower)


def _find_word_spans(
    data: np.ndarray, in_word: np.ndarray, split_points: np.ndarray, offsets: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[split_points] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = values + ODD_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end of the buffer."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``. Spans can be of any length."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = enumerate_groups((lengths[long_spans] - 1) // 8)
    pos = starts[long_spans][span_idx] + 8 * block_idx + 8
    tail_hashes = mix64(
        mix64(
            blocks[pos]
            & LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_idx] - pos, 8)]
        )
        + block_idx.astype(np.uint64)
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, np.flatnonzero(block_idx == 0))
    return hashes


def hash_grams(values: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``size`` values spaced ``step`` apart."""
    gram_size = 1
    while gram_size < size:
        increment = min(gram_size, size - gram_size)
        values = (
            mix64(values[: -increment * step])
            + values[increment * step :] * ODD_MULTIPLIER
        )
        gram_size += increment
    return mix64(values)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of each window of ``size`` items that fits in one group delimited by ``bounds``."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - size + 1, 0))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each ``(start, count)`` pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and index within that group, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one half-open span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
