"""Sets of word shingles."""

import numpy as np
import pyarrow as pa
import xxhash

from gridseries.llm.batches import Ragged, mix64, concat_ranges

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_size``
    words yields one shingle covering all of them, and a text with no words yields none.
    """
    word_hashes = _hash_words(Ragged.of_texts(texts))
    word_counts = word_hashes.lengths()
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(word_hashes.offsets[:-1], shingle_counts)
    max_words = np.repeat(word_counts, shingle_counts)
    hashes = word_hashes.values[starts]
    for offset in range(1, shingle_size):
        hashes = np.where(
            offset < max_words,
            mix64(hashes) + word_hashes.values.take(starts + offset, mode="clip"),
            hashes,
        )

    shingles = Ragged.of_lengths(hashes, shingle_counts)
    for row in shingles:
        row.sort()
    is_first_occurrence = np.diff(hashes, prepend=hashes[:1]) != 0
    is_first_occurrence[shingles.offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return Ragged(
        hashes[distinct_indices], np.searchsorted(distinct_indices, shingles.offsets)
    )


def _hash_words(texts: Ragged) -> Ragged:
    in_word = (texts.values != 0x20) & ((texts.values < 0x09) | (texts.values > 0x0D))
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = (
        Ragged.of_lengths(_LOWERCASE_TABLE[texts.values[in_word]], ends - starts + 1)
        .to_binary()
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return Ragged(
        hashes[words.indices.to_numpy()], np.searchsorted(starts, texts.offsets)
    )
