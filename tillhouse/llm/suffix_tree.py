"""Find repeated word sequences using the internal nodes of a generalized suffix tree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
    split_words,
)


def find_maximal_repeats(
    texts: pa.Array, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start word and exclusive end of each maximal run of repeated suffixes.

    A suffix is repeated if its first `depth` words occur more than once, that is, if its leaf is
    below an internal node of at least that depth. Identical texts are deduplicated before building
    the tree, and their leaves are weighted by occurrence count.
    """
    encoded = texts.dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    words, lengths = split_words(encoded.dictionary)
    word_text_ids = get_parent_indices(lengths)
    offsets = lengths_to_offsets(lengths)
    suffix_lengths = offsets[1:][word_text_ids] - np.arange(len(words))
    repeated_suffixes = _find_repeated_suffixes(
        _dictionary_encode(words),
        suffix_lengths,
        np.bincount(text_ids)[word_text_ids],
        depth,
    )

    run_offsets = get_run_offsets(
        repeated_suffixes - np.arange(len(repeated_suffixes)),
        word_text_ids[repeated_suffixes],
    )
    run_text_ids = word_text_ids[repeated_suffixes[run_offsets[:-1]]]
    starts = repeated_suffixes[run_offsets[:-1]] - offsets[run_text_ids]
    ends = starts + np.diff(run_offsets) + depth - 1

    runs_per_distinct_text = np.bincount(run_text_ids, minlength=len(lengths))
    run_counts = runs_per_distinct_text[text_ids]
    run_indices = concat_ranges(
        lengths_to_offsets(runs_per_distinct_text)[text_ids], run_counts
    )
    return get_parent_indices(run_counts), starts[run_indices], ends[run_indices]


def _find_repeated_suffixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start positions of suffixes whose first `depth` symbols occur more than once.

    Uses prefix doubling from the root: each step identifies a suffix's deeper node by pairing its
    current node with that of the suffix `step` symbols later. A suffix is pruned as soon as its
    prefix is unique or it is too short to reach the next depth.
    """
    suffixes = np.arange(len(symbols))
    nodes = symbols
    current_depth = 1
    while True:
        is_internal = np.bincount(nodes, weights[suffixes])[nodes] > 1
        suffixes = suffixes[is_internal]
        if current_depth == depth:
            return suffixes
        node_by_suffix = np.full(len(symbols), -1)
        node_by_suffix[suffixes] = nodes[is_internal]

        step = min(current_depth, depth - current_depth)
        current_depth += step
        suffixes = suffixes[suffix_lengths[suffixes] >= current_depth]
        suffixes = suffixes[node_by_suffix[suffixes + step] >= 0]
        nodes = _dictionary_encode(
            pa.array(
                node_by_suffix[suffixes] * len(symbols)
                + node_by_suffix[suffixes + step]
            )
        )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
