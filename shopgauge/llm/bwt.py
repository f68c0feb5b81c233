"""Burrows-Wheeler transform (BWT), longest common prefix (LCP) and suffix arrays for many strings.

The arrays are built column by column, following Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
Construction for Next-Generation Sequencing Datasets" (2012). Step k inserts the length-k suffix of
every string. Its position is derived from the partial BWT and its LCP values from range minima
between equal symbols, so suffixes are never compared directly. The three arrays are spilled to
disk between steps, and each step reads and rewrites them once, sequentially.
"""

import os
import tempfile
from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np


class SuffixIndex(NamedTuple):
    """One entry per suffix, including empty ones, sorted with ties broken by string index."""

    # BWT: the value of the preceding byte plus one, or 0 at the start of a string.
    transform: np.ndarray
    # LCP: the number of leading bytes shared with the previous suffix.
    common: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray


class _SpilledArray:
    """An array spilled to an unnamed file in Spark's local directory. Never outlives its task."""

    def __init__(self, stack: ExitStack, values: np.ndarray) -> None:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        self._file = stack.enter_context(tempfile.TemporaryFile(dir=spill_dir))
        self.write(values)

    def write(self, values: np.ndarray) -> None:
        self._length, self._type = len(values), values.dtype
        self._file.seek(0)
        self._file.write(values)

    def read(self) -> np.ndarray:
        values = np.empty(self._length, self._type)
        self._file.seek(0)
        self._file.readinto(values)
        return values


def _merge_arrays(
    old: np.ndarray, is_old: np.ndarray, new_indices: np.ndarray, new: np.ndarray
) -> np.ndarray:
    values = np.empty(len(is_old), old.dtype)
    values[is_old] = old
    values[new_indices] = new
    return values


def _extend_lcp(
    bwt: np.ndarray, lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of suffixes after prepending their BWT symbols.

    Pairs are given by `start_rows` and `end_rows`, one of which must be in ascending order.
    """
    matches = np.flatnonzero(
        (start_rows < end_rows) & (bwt[start_rows] == bwt[end_rows])
    )[::-1]
    # In reverse order, the slices between the target ranges are empty and cost nothing to reduce.
    bounds = np.column_stack([start_rows[matches] + 1, end_rows[matches] + 1]).ravel()
    extended_lcp = np.zeros(len(start_rows), lcp.dtype)
    extended_lcp[matches] = (
        np.minimum.reduceat(np.append(lcp, lcp[:1]), bounds)[::2] + 1
    )
    return extended_lcp


def build_suffix_index(strings: Sequence[bytes], min_length: int = 0) -> SuffixIndex:
    """Build a suffix index over `strings` in O(total size * maximum string length) time.

    Suffixes shorter than `min_length` bytes are omitted, which avoids tracking their IDs.
    """
    num_strings = len(strings)
    lengths = np.fromiter(map(len, strings), np.int64, num_strings)
    ends = np.cumsum(lengths + 1) - 1
    # A suffix's ID is its index in this array, which holds the symbol preceding the suffix.
    symbols = np.frombuffer(b"\0".join([b"", *strings]), np.uint8) + np.uint16(1)
    symbols[ends - lengths] = 0
    symbols = symbols.astype(np.min_scalar_type(symbols.max(initial=0)))
    max_length = lengths.max(initial=0)
    sentinel_id = len(symbols)

    current_ids = ends.astype(np.min_scalar_type(len(symbols)))
    rows = np.arange(num_strings)
    with ExitStack() as stack:
        bwt_file = _SpilledArray(stack, symbols[current_ids])
        lcp_file = _SpilledArray(
            stack, np.zeros(num_strings, np.min_scalar_type(max_length))
        )
        suffix_file = _SpilledArray(stack, current_ids)
        for length in range(1, max_length + 1):
            bwt, lcp = bwt_file.read(), lcp_file.read()
            is_active = symbols[current_ids] > 0
            current_ids, rows = current_ids[is_active], rows[is_active]

            # LF mapping: a symbol's rank in the sorted BWT is the row of the suffix it starts,
            # offset by one empty-suffix row for each string whose 0 has not been inserted yet.
            symbol_order = np.argsort(bwt, kind="stable")
            is_current = np.zeros(len(bwt), bool)
            is_current[rows] = True
            order = np.argsort(bwt[rows], kind="stable")
            ranks = np.empty_like(rows)
            ranks[order] = np.flatnonzero(is_current.take(symbol_order))
            prev_rows, next_rows = symbol_order.take(
                [ranks - 1, ranks + 1], mode="clip"
            )
            prev_lcp = _extend_lcp(bwt, lcp, prev_rows, rows)[order]
            next_lcp = _extend_lcp(bwt, lcp, rows, next_rows)[order]
            current_ids, rows = current_ids[order] - 1, ranks[order] + len(rows)

            is_old = np.ones(len(bwt) + len(rows), bool)
            is_old[rows] = False
            lcp = _merge_arrays(lcp, is_old, rows, prev_lcp)
            has_next = rows + 1 < len(lcp)
            lcp[rows[has_next] + 1] = next_lcp[has_next]
            lcp_file.write(lcp)
            bwt_file.write(_merge_arrays(bwt, is_old, rows, symbols[current_ids]))
            if length == min_length:
                suffix_file.write(np.full(len(bwt), sentinel_id, current_ids.dtype))
            if length >= min_length:
                suffix_file.write(
                    _merge_arrays(suffix_file.read(), is_old, rows, current_ids)
                )

        suffixes = suffix_file.read()
        valid_rows = np.flatnonzero(
            (suffixes != sentinel_id) & (max_length >= min_length)
        )
        suffixes = suffixes[valid_rows]
        string_ids = np.repeat(np.arange(num_strings, dtype=np.int32), lengths + 1)[
            suffixes
        ]
        offsets = suffixes - (ends - lengths)[string_ids]
        return SuffixIndex(
            bwt_file.read()[valid_rows],
            lcp_file.read()[valid_rows],
            string_ids,
            offsets,
        )
