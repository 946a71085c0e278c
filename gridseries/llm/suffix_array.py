"""Find all occurrences of many short patterns using a suffix array."""

import numpy as np

from gridseries.llm.batches import Ragged, concat_ranges


def find_occurrences(
    text: np.ndarray, patterns: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of every match in a code point array. Empty patterns never match.

    Each pass sorts the suffixes by as many characters as fit in a machine word alongside their current rank,
    up to the length of the longest pattern. At each depth, two binary searches per pattern narrow its range
    of matching suffixes.
    """
    in_alphabet = np.zeros(
        max(text.max(initial=0), patterns.values.max(initial=0)) + 1, bool
    )
    in_alphabet[text] = True
    symbol_table = np.cumsum(in_alphabet) * in_alphabet
    symbol_bits = max(int(symbol_table.max()).bit_length(), 1)
    stride = (62 - len(text).bit_length()) // symbol_bits

    lengths = patterns.lengths()
    pattern_symbols = symbol_table[patterns.values]
    may_match = lengths > 0
    may_match[patterns.owners()[pattern_symbols == 0]] = False
    max_length = lengths.max(initial=0)
    packed_text, packed_patterns = (
        _pack_symbols(symbols, symbol_bits, stride, max_length)
        for symbols in (symbol_table[text], pattern_symbols)
    )

    suffix_array = np.arange(len(text))
    ranks = np.zeros(len(text), np.int64)
    low = np.zeros(len(patterns), np.int64)
    high = np.zeros(len(patterns), np.int64)
    active, depth = np.flatnonzero(may_match), 0
    while len(active):
        keys = ranks << (stride * symbol_bits) | packed_text[suffix_array + depth]
        sort_order = np.argsort(keys)
        suffix_array = suffix_array[sort_order]
        keys = keys[sort_order]
        ranks = np.maximum.accumulate(
            np.arange(len(keys)) * (np.diff(keys, prepend=keys[:1]) != 0)
        )

        unused_bits = symbol_bits * np.maximum(depth + stride - lengths[active], 0)
        prefixes = (
            low[active] << (stride * symbol_bits)
            | packed_patterns[patterns.offsets[active] + depth]
        ) >> unused_bits
        low[active], high[active] = np.searchsorted(
            keys, [prefixes << unused_bits, (prefixes + 1) << unused_bits]
        )
        depth += stride
        active = active[(lengths[active] > depth) & (low[active] < high[active])]
    return suffix_array[concat_ranges(low, high - low)], np.repeat(
        np.arange(len(patterns)), high - low
    )


def _pack_symbols(
    symbols: np.ndarray, symbol_bits: int, stride: int, padding: int
) -> np.ndarray:
    """Pack the ``stride`` symbols at each position into one integer, including ``padding`` positions past the end."""
    padded = np.concatenate([symbols, np.zeros(padding + stride, np.int64)])
    packed = np.zeros(len(symbols) + padding, np.int64)
    for offset in range(stride):
        packed <<= symbol_bits
        packed |= padded[offset : offset + len(packed)]
    return packed
