"""Convert texts to sets of hashed word n-grams (shingles) and compute their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    hash_words,
    mix,
    lengths_to_offsets,
    slice_by_bytes,
    rolling_reduce,
    split_words,
    get_text_bytes,
)

NUM_PERMUTATIONS = 128

_HASH_MULTIPLIERS = (
    mix(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64), 0).astype(np.uint32)[
        :, None
    ]
    | 1
)
_SHINGLE_BATCH_SIZE = 2_048


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `shingle_size`-word shingles.

    A text shorter than `shingle_size` words has one shingle, and a text with no words has none.
    """
    for rows in slice_by_bytes(texts):
        tokens, lengths = split_words(texts[rows])
        padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
        padded = np.insert(
            hash_words(tokens), np.repeat(np.cumsum(lengths), padding), 0
        )
        hashes = rolling_reduce(padded, shingle_size, mix)
        counts = np.maximum(lengths + padding - shingle_size + 1, 0)
        for start, count in zip(
            lengths_to_offsets(lengths + padding).tolist(), counts.tolist()
        ):
            shingles = np.sort(hashes[start : start + count])
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def compute_minhash(shingles: np.ndarray) -> bytes:
    """Return the low 16 bits of the minimum hash under each of NUM_PERMUTATIONS permutations.

    The probability that two signatures match at a position approximates the Jaccard similarity of
    their shingle sets.
    """
    min_hashes = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = _HASH_MULTIPLIERS * shingles[
            start : start + _SHINGLE_BATCH_SIZE
        ].astype(np.uint32)
        min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
    return min_hashes.astype("<u2").tobytes()


def build_signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Return a matrix with one row of 16-bit MinHash values per signature."""
    return get_text_bytes(signatures)[0].view("<u2").reshape(-1, NUM_PERMUTATIONS)
