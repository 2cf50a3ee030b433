"""Hash the words of many texts at once with numpy.

A word's hash depends on its bytes alone. Words are runs of bytes other than the
six ASCII white-space characters.
"""

from __future__ import annotations

import ctypes
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
SLICE_BYTES = 1_000_000  # a slice takes about 50 times as much memory at work


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, base, np.uint64))])


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each values[start:end], the same wherever the range lies."""
    n = 1 << max(10, len(values).bit_length())  # few sizes, so that the powers are found again
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(int(BASE), n)[:len(values)])])
    return (sums[ends] - sums[starts]) * _powers(int(BASE_INVERSE), n)[starts]


def ranges(sizes, most: int = SLICE_BYTES):
    """Index ranges of items whose sizes add up to about `most`; a larger item stays whole."""
    if not len(sizes):
        return
    at = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1), len(sizes)]
    yield from zip(cuts, cuts[1:])


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker lives on after its task, beside those of other stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


_kept: dict[str, object] = {}


def kept(name: str, make):
    """What a Python worker keeps from task to task, such as an encoder with its cache: one thing, until other work comes."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def in_slices(batches, text: int | str, most: int = SLICE_BYTES):
    """The batches cut so that column `text` holds about `most` bytes in each, before any text becomes a Python object."""
    if _kept:  # a job before this one used the worker; its caches would take memory for nothing
        _kept.clear()
        release_memory()
    for batch in batches:
        for a, b in ranges(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), most):
            yield batch.slice(a, b - a)
        release_memory()


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, text after text, and the offsets of the texts in them."""
    joined = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", np.uint8)
    space = IS_SPACE[joined]
    edge = np.diff(space, prepend=True)
    edges = np.flatnonzero(edge)
    starts, ends = edges[::2], edges[1::2]
    hashes = mix(_range_sums(BYTE_HASH[joined], starts, ends))
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def grams(hashes: np.ndarray, offsets: np.ndarray, k: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of k words in a row and their offsets; with `short`, a text of fewer words has one gram, all its words."""
    sizes = np.diff(offsets)
    counts = np.where(sizes >= k, sizes - k + 1, (sizes > 0) if short else 0)
    at = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(at[-1]) + np.repeat(offsets[:-1] - at[:-1], counts)
    ends = np.minimum(starts + k, np.repeat(offsets[1:], counts))
    return mix(_range_sums(hashes, starts, ends)), at
