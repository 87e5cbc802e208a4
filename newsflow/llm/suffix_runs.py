"""Front coding and longest common prefix (LCP) aware merging for sorted runs of fixed-width byte strings.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", IPDPS 2020.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Pairs of a string and its LCP length with the previous string in the run.
Run = Iterator[tuple[bytes, int]]
_EXHAUSTED = (b"", -1)


def argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)


def front_code(strings: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Concatenate the rows of a byte matrix, omitting the first ``lcps[i]`` bytes of row ``i``."""
    return strings[np.arange(strings.shape[1]) >= lcps[:, None]]


def front_decode(encoded: bytes, lcps: Sequence[int], width: int) -> Run:
    string, offset = b"", 0
    for lcp in lcps:
        string = string[:lcp] + encoded[offset : offset + width - lcp]
        offset += width - lcp
        yield string, lcp


def merge_runs(runs: Sequence[Run]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs with a loser tree, yielding (run index, string, LCP length with the previous string).

    Each loser stores its LCP with the string it lost to. Along the path of the last winner, all LCPs are relative to
    that winner, so the longer LCP identifies the smaller string without reading any bytes. Strings are compared only
    when their LCPs are equal, starting from that offset.
    """
    num_runs = len(runs)
    heads, lcps = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))
    width = max(map(len, heads))

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        lcp = lcps[left]
        if lcp != lcps[right] or lcp < 0:
            return (left, right) if lcp > lcps[right] else (right, left)
        if lcp < width and heads[left][lcp] != heads[right][lcp]:
            return (
                (left, right) if heads[left][lcp] < heads[right][lcp] else (right, left)
            )
        left_tail = int.from_bytes(heads[left][lcp:])
        right_tail = int.from_bytes(heads[right][lcp:])
        winner, loser = (left, right) if left_tail <= right_tail else (right, left)
        lcps[loser] = width - ((left_tail ^ right_tail).bit_length() + 7) // 8
        return winner, loser

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    min_run = winners[1]
    while lcps[min_run] >= 0:
        yield min_run, heads[min_run], lcps[min_run]
        heads[min_run], lcps[min_run] = next(runs[min_run], _EXHAUSTED)
        node = (min_run + num_runs) // 2
        while node:
            if lcps[losers[node]] >= lcps[min_run]:
                min_run, losers[node] = compare_heads(min_run, losers[node])
            node //= 2
