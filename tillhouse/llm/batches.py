"""Shared executor-side helpers for Arrow batch slicing and vectorized word operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use many times the memory of their text, so batches are processed in slices.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of at most `target_bytes`, not counting the last text of each slice."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(get_run_offsets(start_offsets // target_bytes).tolist())
    ]


def slice_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split each batch by applying `slice_by_bytes` to `column`."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column]):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Batches:
    """Rebatch so that consecutive rows with equal integer `keys` end up in the same batch."""
    buffered, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy() for key in keys]
        split_at = int(get_run_offsets(*key_columns)[-2])
        if buffered_rows + split_at >= min_rows and (
            split_at or last_key != [column[0] for column in key_columns]
        ):
            yield pa.concat_batches([*buffered, batch[:split_at]])
            buffered, buffered_rows, batch = [], 0, batch[split_at:]
        buffered.append(batch)
        buffered_rows += len(batch)
        last_key = [column[-1] for column in key_columns]
    if buffered:
        yield pa.concat_batches(buffered)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_lengths(word_lists)


def lookup_indices(reference: pa.Array, unique_values: pa.Array) -> np.ndarray:
    """Return each unique value's index in the larger `reference` array, or -1 if it is missing.

    The hash table is built only on the smaller array, `unique_values`.
    """
    matches = pc.index_in(reference, value_set=unique_values).fill_null(-1).to_numpy()
    indices = np.full(len(unique_values), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[encoded.indices.to_numpy()]


def mix(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of 64-bit values, using constants from SplitMix64."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    return mixed


def rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling; the two halves combined may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values
