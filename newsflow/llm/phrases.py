"""Hash-based multi-pattern matching of word sequences. A bitmap prefilter avoids most of the lookups."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from newsflow.llm import words

_PREFIX_WORDS = 6
_BITMAP_SLOTS_PER_KEY = 8
_MIN_BITMAP_SIZE = 2**19
# Allowed offsets of a triple's second and third words, relative to its first.
_TRIPLE_OFFSETS = ((1, 2), (1, 3), (2, 3), (2, 4))


class PhraseIndex(NamedTuple):
    """Index of sorted phrase hashes (``keys``) and their ``labels``. ``openings`` is a bitmap of prefix hashes."""

    keys: np.ndarray
    labels: np.ndarray
    sizes: set[int]
    openings: np.ndarray

    def find(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(text index, start word, labels)`` for each phrase match in the texts delimited by ``offsets``."""
        starts = np.arange(len(hashes))
        keys = np.zeros_like(hashes)
        for size in range(1, max(self.sizes, default=0) + 1):
            keys = words.mix64(keys + hashes.take(starts + size - 1, mode="clip"))
            if size <= _PREFIX_WORDS:
                candidates = np.flatnonzero(
                    self.openings.take(_bitmap_indices(keys, self.openings))
                )
                starts = starts[candidates]
                keys = keys[candidates]
            if size in self.sizes:
                lows = np.searchsorted(self.keys, keys)
                hits = np.flatnonzero(self.keys.take(lows, mode="clip") == keys)
                highs = np.searchsorted(self.keys, keys[hits], "right")
                text_ids = np.searchsorted(offsets, starts[hits], "right") - 1
                for text_id, start, low, high in np.column_stack(
                    [text_ids, starts[hits], lows[hits], highs]
                ).tolist():
                    if start + size <= offsets[text_id + 1]:
                        yield text_id, start - offsets[text_id], self.labels[low:high]


class TripleIndex(NamedTuple):
    """Index of sorted hashes (``keys``) of three-word skip-grams, with at most one word skipped between neighbours."""

    keys: np.ndarray
    flags: np.ndarray

    def cover(self, hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words that are part of an indexed triple within a single text.

        Most words of a reworded copy still match.
        """
        covered = np.zeros(len(hashes), bool)
        for second, third in _TRIPLE_OFFSETS:
            keys = _triple_keys(hashes, second, third)
            starts = np.flatnonzero(self.flags.take(_bitmap_indices(keys, self.flags)))
            is_match = (
                self.keys.take(np.searchsorted(self.keys, keys[starts]), mode="clip")
                == keys[starts]
            )
            covered[
                starts[is_match & (text_ids[starts] == text_ids[starts + third]), None]
                + (0, second, third)
            ] = True
        return covered


def index_phrases(sequences: list[np.ndarray], sizes: list[int]) -> PhraseIndex:
    """Index every n-gram of length ``sizes[i]`` in the word hashes ``sequences[i]`` under label ``i``."""
    hashes, counts = _flatten_sequences(sequences)
    labels, positions = words.enumerate_groups(counts - np.array(sizes, int) + 1)
    starts = words.counts_to_offsets(counts)[labels] + positions
    lengths = np.array(sizes, int)[labels]
    keys = np.zeros(len(starts), np.uint64)
    prefix_bitmap = _empty_bitmap(len(starts))
    for size in range(1, max(sizes, default=0) + 1):
        active = np.flatnonzero(lengths >= size)
        keys[active] = words.mix64(keys[active] + hashes[starts[active] + size - 1])
        if size <= _PREFIX_WORDS:
            prefix_bitmap[_bitmap_indices(keys[active], prefix_bitmap)] = True
    order = np.argsort(keys)
    return PhraseIndex(
        keys[order], labels[order].astype(np.int32), set(sizes), prefix_bitmap
    )


def index_triples(sequences: list[np.ndarray]) -> TripleIndex:
    """Index every three-word skip-gram within each of the ``sequences`` of word hashes."""
    hashes, counts = _flatten_sequences(sequences)
    offsets = words.counts_to_offsets(counts)
    pattern_keys = [
        _triple_keys(hashes, *pattern)[words.window_starts(offsets, pattern[1] + 1)]
        for pattern in _TRIPLE_OFFSETS
    ]
    keys = np.unique(np.concatenate(pattern_keys))
    bitmap = _empty_bitmap(len(keys))
    bitmap[_bitmap_indices(keys, bitmap)] = True
    return TripleIndex(keys, bitmap)


def _triple_keys(hashes: np.ndarray, second: int, third: int) -> np.ndarray:
    pair_hashes = (
        hashes[:-third] * words.ODD_MULTIPLIER + hashes[second : second - third]
    )
    return pair_hashes * words.ODD_MULTIPLIER + hashes[third:]


def _flatten_sequences(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, np.uint64), *sequences]), np.fromiter(
        map(len, sequences), int
    )


def _empty_bitmap(n_keys: int) -> np.ndarray:
    return np.zeros(
        max(1 << (_BITMAP_SLOTS_PER_KEY * n_keys).bit_length(), _MIN_BITMAP_SIZE), bool
    )


def _bitmap_indices(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) & len(bitmap) - 1
