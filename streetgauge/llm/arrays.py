"""Array and hashing helpers for processing Arrow batches on executors."""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_TARGET_BATCH_SIZE = 2**21


class Ragged(NamedTuple):
    """A ragged array: variable-length lists stored as flattened values and per-list sizes."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow list array, treating null lists as empty."""
        return cls(
            np.asarray(pc.list_flatten(lists)),
            np.asarray(pc.list_value_length(lists).fill_null(0)),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each list, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The position of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each list of integers, modulo 2**64."""
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.offsets]
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each list with a boolean mask."""
        return Ragged(self.values[mask], Ragged(mask, self.sizes).sums())

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return ``range(start, start + size)`` for each start and size, as a ragged array."""
    return Ragged(
        np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes),
        sizes,
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning a mask of the ``targets`` found and the indices of their matches."""
    indices = np.searchsorted(sorted_values, targets)
    found = (
        sorted_values.take(indices, mode="clip") == targets
        if len(sorted_values)
        else np.zeros(targets.shape, bool)
    )
    return found, indices[found]


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about two million bytes or list items in ``column``. Larger rows stay whole."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(np.asarray(length_fn(batch[column]).fill_null(0)))
        for start, size in zip(
            *find_runs(cumulative_sizes // _TARGET_BATCH_SIZE), strict=True
        ):
            yield batch.slice(start, size)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and dictionary-encode, returning the distinct words and each text's word indices."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = Ragged(
        np.asarray(encoded.indices), np.asarray(pc.list_value_length(word_lists))
    )
    return encoded.dictionary, word_ids.where(
        np.asarray(pc.binary_length(encoded.dictionary))[word_ids.values] > 0
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a bijective bit mixer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


def next_prime(minimum: int) -> int:
    """Return the smallest prime greater than or equal to ``minimum``."""
    candidates = itertools.count(max(minimum, 2))
    return next(
        n
        for n in candidates
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )


class HashedWords:
    """A rolling hash over the concatenated words of several texts, for O(1) 64-bit fingerprints of short spans."""

    def __init__(self, texts: pa.Array):
        distinct_words, word_ids = split_words(texts)
        word_bytes = distinct_words.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[word_ids.values]
        self.count = len(hashes)
        self.sizes = word_ids.sizes
        self.starts = word_ids.offsets[:-1]
        powers = np.cumprod(np.full(self.count, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(self.count, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each word span ``[start, end)``. Identical spans get the same fingerprint regardless of position."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
