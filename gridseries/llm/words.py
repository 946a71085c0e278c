"""Word-level token cache that avoids re-tokenizing repeated words in a stream of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridseries.llm.batches import Ragged

# Bytes of text to encode per call.
SLICE_BYTES = 1 << 22


class WordCache:
    """Cache of token ids for up to roughly ``max_bytes`` of words.

    When full, it evicts the most recently added half, since frequent words tend to be seen first.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], Ragged], max_bytes: int = 1 << 24
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = Ragged(np.empty(0, np.int32), np.zeros(1, np.int64))

    def encode(self, texts: Ragged, is_word_start: np.ndarray) -> Ragged:
        """Return the token ids of each text, given its bytes and a mask of the bytes that always start a token."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._rows_of(words.dictionary)
        token_ids = self._ids.take(cache_indices).take(words.indices.to_numpy())
        self._shrink()
        return Ragged(
            token_ids.values,
            token_ids.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_ids = self._encode_words(words.take(misses).cast(pa.string()))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = Ragged(
                np.concatenate([self._ids.values, new_ids.values], dtype=np.int32),
                np.concatenate(
                    [self._ids.offsets, self._ids.offsets[-1] + new_ids.offsets[1:]]
                ),
            )
        return cache_indices

    def _shrink(self) -> None:
        while self._words.nbytes > self._max_bytes:
            self._words = self._words[: len(self._words) // 2]
            offsets = self._ids.offsets[: len(self._words) + 1]
            self._ids = Ragged(self._ids.values[: offsets[-1]], offsets)
