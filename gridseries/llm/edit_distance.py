"""SQL expressions for the bounded edit (Levenshtein) distance between two strings."""

from gridseries.llm.tables import let

# The band of 2 * limit + 1 diagonals must fit into a signed 64-bit word with room for a carry.
MAX_EDITS = 30


def is_within_edits(a: str, b: str, limit: int, pair_limit: str | None = None) -> str:
    """Build a SQL predicate that checks whether the Levenshtein distance is at most ``limit``.

    The common prefix and suffix are stripped first. The rest is compared with the bit-parallel recurrence of
    Myers (1999), restricted to the diagonal band of Hyyrö (2003): one machine word holds a column of the
    band, regardless of string length. ``pair_limit`` is an optional SQL expression for a tighter per-pair limit.
    """
    pair = f"named_struct('a', {a}, 'b', {b})"
    trimmed_pair = f"aggregate(array(1, 2), {pair}, (pair, side) -> {_strip_prefix_and_reverse('pair')})"
    # Prepend a dot to both strings so that neither array is empty.
    char_arrays = (
        "named_struct('a', split('.' || middle.a, ''), 'b', split('.' || middle.b, ''))"
    )
    distance = let(
        "chars",
        let("middle", trimmed_pair, char_arrays),
        _banded_distance("chars.a", "chars.b", limit),
    )
    return f"if(abs(length({a}) - length({b})) > {limit}, false, {distance} <= {pair_limit or limit})"


def bigram_parity(text: str) -> str:
    """Build SQL for a 64-bit fingerprint of a string's bigrams, in which one edit flips at most four bits."""
    bits = "transform(chars, (c, i) -> shiftleft(1L, hash(c, get(chars, i + 1)) & 63))"
    return let(
        "chars",
        f"split({text}, '')",
        f"aggregate({bits}, 0L, (parity, bit) -> parity ^ bit)",
    )


def _strip_prefix_and_reverse(pair: str) -> str:
    """Build SQL that strips the common prefix, found by binary search, and reverses both strings."""
    min_length = f"least(length({pair}.a), length({pair}.b))"
    steps = f"transform(sequence(int(log2({min_length} + 1)), 0, -1), power -> shiftleft(1, power))"
    chunks_match = f"n + step <= {min_length} AND substr({pair}.a, n + 1, step) = substr({pair}.b, n + 1, step)"
    prefix_length = (
        f"aggregate({steps}, 0, (n, step) -> if({chunks_match}, n + step, n))"
    )
    reversed_suffixes = ", ".join(
        f"'{side}', reverse(substr({pair}.{side}, common + 1))" for side in "ab"
    )
    return let("common", prefix_length, f"named_struct({reversed_suffixes})")


def _banded_distance(a: str, b: str, limit: int) -> str:
    """Build SQL for the edit distance between two character arrays. Results above ``limit`` are not exact.

    In column j, bit k represents row j - limit + k. ``up`` and ``down`` mark positive and negative deltas
    from the row above, and ``level`` marks a zero delta along the diagonal.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    low_mask = (1 << limit) - 1
    match_mask = " | ".join(
        f"if(get({a}, j + {k - limit}) = {b}[j], {1 << k}L, 0L)"
        for k in range(2 * limit + 1)
    )
    diagonal_zero = let(
        "eq",
        match_mask,
        f"((((eq & s.up) + s.up) ^ s.up) | eq | s.down) & {band_mask}L",
    )
    horizontal_positive = "(s.down | ~(level | s.up))"
    next_state = f"""named_struct(
        'up', ((level & s.up) | ~(shiftright(level, 1) | {horizontal_positive})) & {band_mask}L,
        'down', shiftright(level, 1) & {horizontal_positive},
        'edits', s.edits + 1 - bit_get(level, {limit} + size({a}) - size({b})))"""
    initial_state = f"named_struct('up', {band_mask ^ low_mask}L, 'down', {low_mask}L, 'edits', abs(size({a}) - size({b})))"
    step = f"if(s.edits > {limit}, s, {let('level', diagonal_zero, next_state)})"
    return f"aggregate(sequence(0, size({b}) - 1), {initial_state}, (s, j) -> {step}).edits"
