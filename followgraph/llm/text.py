"""Words and hashes that the text operators share.

Two notions of a word are used. `words` are the maximal runs of characters other
than ASCII white space, unchanged. `terms` are lower-cased runs of letters and
digits, so punctuation and case make no difference. NULL texts have neither.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_A_TERM = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_A_TERM), "")


def hashes(tokens: Column) -> Column:
    """64-bit hash of every token."""
    return F.transform(tokens, lambda token: F.xxhash64(token))


def list_parts(lists: pa.ListArray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lists of 64-bit numbers as (values, offsets), a bounded number of values at a time.

    A part holds at most ``most`` values, or one list if that alone is longer.
    """
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    first = 0
    while first < len(lists):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(lists))
        yield values[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def run_hashes(values: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` consecutive values of one list, with the lists' offsets."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], counts)
    mixed = np.zeros(len(at), np.uint64)
    for step in range(length):
        mixed = (mixed ^ values[at + step]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed, bounds
