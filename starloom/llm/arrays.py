"""Vectorized helpers and hashing for ragged arrays stored as flat values plus offsets."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

# SplitMix64 constants. The first is also the base of the polynomial hash.
_BASE = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_POWER_CACHE_SIZE = 1 << 20


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask that is False for UTF-8 continuation bytes."""
    return data & np.uint8(0xC0) != 0x80


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64, copy=False) + np.uint64(_BASE)
    for shift, multiplier in ((30, _MIX_A), (27, _MIX_B)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def random_odd_multipliers(seed: int, *shape: int) -> np.ndarray:
    """Generate seeded random multipliers. They are odd, and so invertible modulo 2**64."""
    counter = mix64(np.array([seed])) + np.arange(np.prod(shape), dtype=np.uint64)
    return (mix64(counter) | np.uint64(1)).reshape(shape)


class RollingHash:
    """Computes the 64-bit polynomial hash of any slice of an array in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        self._inverse = _get_powers(_INVERSE_BASE, size + 1)
        self._prefix = np.zeros(size + 1, np.uint64)
        terms = np.add(values, np.uint64(1), out=self._prefix[1:])
        terms *= _get_powers(_BASE, size + 1)[1:]
        np.cumsum(terms, out=terms)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefix[ends] - self._prefix[starts]) * self._inverse[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` values. The high bits are the best distributed."""
        hashes = self._prefix[width:] - self._prefix[:-width]
        hashes *= self._inverse[: len(hashes)]
        return hashes


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _get_cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else _compute_powers(base, count)
    )


@cache
def _get_cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _POWER_CACHE_SIZE)


def _compute_powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)
