"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999) of one block of bytes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import sizes_to_offsets, concat_ranges, is_run_start

_COMPARISON_BATCH_SIZE = 1 << 14


def sort_suffixes(data: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions selected by ``mask``, sorted by their first ``depth`` bytes.

    ``data`` must end in a zero byte. Only *S-type* suffixes, which are smaller than their
    successor, are sorted directly. The order of the rest (*L-type*) is induced from their successors.
    """
    is_s_type = _s_type_mask(data)
    is_required = _with_successors(mask, is_s_type)
    s_positions = np.flatnonzero(is_required & is_s_type)
    prefixes = _sliding_windows(data, depth)[s_positions].view(f"S{depth}").ravel()
    suffix_array = _induced_sort(
        data, s_positions[np.argsort(prefixes, kind="stable")], is_required & ~is_s_type
    )
    return suffix_array[mask[suffix_array]]


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, up to ``depth``."""
    windows = _sliding_windows(data, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        prefixes = windows[suffix_array[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = prefixes[1:] != prefixes[:-1]
        mismatches[:, depth] = True
        lcp[start : start + len(mismatches)] = mismatches.argmax(axis=1)
    return lcp


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Mark the S-type suffixes. In a run of equal bytes, the byte after the run sets the type."""
    run_starts = np.flatnonzero(is_run_start(data))
    run_values = data[run_starts]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], True),
        np.diff(run_starts, append=len(data)),
    )


def _with_successors(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend each run in ``mask`` to end at an S-type suffix, from which its tail can be induced."""
    run_ends = np.flatnonzero(mask[:-1] & ~mask[1:])
    s_positions = np.flatnonzero(is_s_type)
    is_required = mask.copy()
    is_required[
        concat_ranges(
            run_ends + 1, s_positions[np.searchsorted(s_positions, run_ends)] - run_ends
        )
    ] = True
    return is_required


def _induced_sort(
    data: np.ndarray, sorted_s_positions: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Scan the first-byte buckets in ascending order, inserting each suffix's L-type predecessor.

    Within a bucket, L-type suffixes precede S-type ones. Every L-type suffix is inserted before the
    scan reaches it, because its successor is smaller.
    """
    l_counts = np.bincount(data[is_l_type], minlength=256)
    s_counts = np.bincount(data[sorted_s_positions], minlength=256)
    bucket_offsets = sizes_to_offsets(l_counts + s_counts)
    suffix_array = np.empty(bucket_offsets[-1], np.int64)
    suffix_array[concat_ranges(bucket_offsets[:-1] + l_counts, s_counts)] = (
        sorted_s_positions
    )
    write_offsets = bucket_offsets[:-1].copy()

    def induce_range(start: int, end: int) -> int:
        predecessors = suffix_array[start:end] - 1
        predecessors = predecessors[is_l_type[predecessors]]
        buckets = data[predecessors]
        counts = np.bincount(buckets, minlength=256)
        suffix_array[concat_ranges(write_offsets, counts)] = predecessors[
            np.argsort(buckets, kind="stable")
        ]
        write_offsets[:] += counts
        return end

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_offset = bucket_offsets[byte]
        while scan_offset < write_offsets[byte]:
            scan_offset = induce_range(scan_offset, write_offsets[byte])
        induce_range(scan_offset, bucket_offsets[byte + 1])
    return suffix_array
