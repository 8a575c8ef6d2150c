"""Utilities for loading tokenizers and encoding text inside Spark tasks."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import lookup_indices, get_text_bytes

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PUNCTUATION = "!#$%&*,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_WORDS_PER_CALL = 5_000
_CACHE_BYTES = 2**26


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Executors receive a serialized copy, so they do not need access to the file.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Return the token ids of each text, without adding special tokens."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    chunks = [pa.array([], _TOKEN_IDS_TYPE)]
    for start in range(0, len(texts), _WORDS_PER_CALL):
        strings = (
            texts[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )
    return pa.concat_arrays(chunks)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    A byte-level tokenizer never merges a space with a preceding visible character, or punctuation
    with a preceding letter, so texts can be split safely at those boundaries. With any other kind
    of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts_texts = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or {" ", *_PUNCTUATION} & {*token.content}
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        data, offsets = get_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_texts:
            # Known visible characters: ASCII "!" to "~", and two-byte characters from U+00C0 up.
            is_visible = (data > 0x20) & (data < 0x7F)
            is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
            is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
            is_boundary[1:-1] = (is_visible[:-1] & (data[1:] == 0x20)) | (
                is_letter[:-1] & _IS_PUNCTUATION[data[1:]]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        indices = lookup_indices(self._words, words)
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, encode_batch(self._tokenizer, uncached_words)]
        )
        return self._ids.take(indices)
