"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_positions(source: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return the ascending positions in `source` of one LCS of `source` and `target`."""
    common_items = set(source).intersection(target)
    positions = [
        position for position, item in enumerate(source) if item in common_items
    ]
    left = [source[position] for position in positions]
    right = [item for item in target if item in common_items]
    if left == right:
        return positions
    return [positions[index] for index in _align(np.array(left), np.array(right), 0)]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    if np.array_equal(left, right) or len(left) == 1 and left[0] in right:
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        prefix_lengths = _lcs_prefix_lengths(left[:mid], right)
        suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(prefix_lengths + suffix_lengths))
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)
