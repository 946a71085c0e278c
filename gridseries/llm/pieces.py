"""SentencePiece encoding (using suffix-array matching) and decoding."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from sentencepiece import SentencePieceProcessor

from gridseries.llm.batches import Ragged, concat_ranges, slice_batches
from gridseries.llm.piece_vocabulary import (
    SPACE_MARKER,
    PieceVocabulary,
    to_code_points,
)
from gridseries.llm.suffix_array import find_occurrences
from gridseries.llm.words import SLICE_BYTES, WordCache

_LATTICE_BYTES, _DECODED_IDS = 1 << 17, 1 << 19
_VERDICT_CACHE_SIZE = 1_048_573


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, *, verify: bool = False
) -> DataFrame:
    """Replace ``text`` (and any existing ``ids`` column) with token ``ids`` that match SentencePiece's output.

    With ``verify``, the same task also decodes the ids and sets ``round_trips`` to whether they reproduce the text.

    Rows are encoded independently without a shuffle, and duplicates are preserved. Texts are never truncated;
    null or empty text produces no ids. Ties between segmentations are broken as in SentencePiece.
    Other columns pass through, and empty input returns an empty DataFrame.
    """
    new_cols = {"ids": lit(None).cast("array<int>")} | (
        {"round_trips": lit(None).cast("boolean")} if verify else {}
    )
    input_df = docs.drop(*new_cols).withColumn(
        "text", expr("make_valid_utf8(coalesce(text, ''))")
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker_state.value:
            worker_state.value["encoder"] = PieceEncoder(vocabulary)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids = worker_state.value["encoder"].encode(batch["text"])
            encoded = batch.drop_columns("text").append_column("ids", ids.to_lists())
            if verify:
                round_trips = pc.equal(
                    _decode_ids(ids, vocabulary).to_binary(),
                    batch["text"].cast(pa.binary()),
                )
                encoded = encoded.append_column("round_trips", round_trips)
            yield encoded

    schema = input_df.drop("text").withColumns(new_cols).schema
    return _to_positional_columns_except(input_df, "text").mapInArrow(encode, schema)


def decode_pieces(encoded_df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    Null or empty ids decode to an empty string. Control pieces are skipped, out-of-vocabulary ids are treated
    as unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    input_df = encoded_df.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", _DECODED_IDS):
            yield batch.append_column(
                "text",
                _decode_ids(Ragged.of_lists(batch["ids"]), vocabulary).to_binary(),
            )

    schema = input_df.withColumn("text", lit(None).cast("binary")).schema
    decoded_df = _to_positional_columns_except(input_df, "ids").mapInArrow(
        decode, schema
    )
    return decoded_df.withColumn("text", expr("make_valid_utf8(string(text))"))


def _to_positional_columns_except(df: DataFrame, column: str) -> DataFrame:
    """Give every column except ``column`` a positional name.

    ``mapInArrow`` fails on input column names that contain dots, and matches output columns by position.
    """
    return df.toDF(
        *(name if name == column else f"_{i}" for i, name in enumerate(df.columns))
    )


def _decode_ids(rows: Ragged, vocabulary: PieceVocabulary) -> Ragged:
    is_known = (rows.values >= 0) & (rows.values < len(vocabulary))
    ids = np.where(is_known, rows.values, vocabulary.unknown_id).astype(np.int64)
    starts = vocabulary.surfaces.offsets[ids]
    lengths = vocabulary.surfaces.lengths()[ids]
    # Strip the dummy prefix space added during encoding from each text's first non-empty piece.
    nonempty_idx = np.append(np.flatnonzero(lengths), len(ids))
    first_idx = nonempty_idx[np.searchsorted(nonempty_idx, rows.offsets[:-1])]
    first_idx = first_idx[first_idx < rows.offsets[1:]]
    first_idx = first_idx[vocabulary.hides_space[ids[first_idx]]]
    starts[first_idx] += 1
    lengths[first_idx] -= 1
    surfaces = Ragged.of_lengths(
        vocabulary.surfaces.values[concat_ranges(starts, lengths)], lengths
    )
    return Ragged(surfaces.values, surfaces.offsets[rows.offsets])


class PieceEncoder:
    """Encodes batches of texts within a task.

    A batch's uncached words are concatenated and indexed with a suffix array, which is searched for every
    piece. The matches form the edges of a lattice and are relaxed in order of end position, for all words at
    once. A unigram model selects the edge with the best total score (Viterbi). A BPE model selects the only
    edge compatible with the preceding piece, which gives exactly the same result as applying the merges.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        self._normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        self._widths = np.maximum(vocabulary.spellings.lengths(), 1)
        self._verdicts = np.full(_VERDICT_CACHE_SIZE, -1)
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        normalized = Ragged.of_texts(
            pa.array(
                [self._normalize(text) for text in texts.to_pylist()], pa.large_string()
            )
        )
        marker = SPACE_MARKER.encode()
        is_space = np.zeros(len(normalized.values) + len(marker), bool)
        starts = np.flatnonzero(normalized.values == marker[0])
        is_space[starts] = (normalized.values[starts + 1] == marker[1]) & (
            normalized.values[starts + 2] == marker[2]
        )
        return self._cache.encode(
            normalized, (is_space & ~np.roll(is_space, len(marker)))[: -len(marker)]
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        chunk_ids = np.cumsum(pc.binary_length(words).to_numpy()) // _LATTICE_BYTES
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(words)]
        chunks = [
            self._encode_lattice(words[start:stop])
            for start, stop in pairwise(boundaries)
        ]
        lengths = np.concatenate([chunk.lengths() for chunk in chunks])
        return Ragged.of_lengths(
            np.concatenate([chunk.values for chunk in chunks]), lengths
        )

    def _encode_lattice(self, words: pa.Array) -> Ragged:
        data = Ragged.of_texts(words).values
        text = Ragged.of_lengths(
            to_code_points(data.tobytes().decode()), pc.utf8_length(words).to_numpy()
        )
        starts, ends, pieces = self._edges(text)

        # Positions that no edge spans are cut points. The independent segments between them are relaxed together.
        size = len(text.values) + 1
        is_cut = (
            np.cumsum(
                np.bincount(starts + 1, minlength=size)
                - np.bincount(ends, minlength=size)
            )
            == 0
        )
        depths = ends - np.maximum.accumulate(np.arange(size) * is_cut)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        last_piece = np.full(size, self._vocabulary.unknown_id)
        best_scores = np.full(size, -np.inf)
        for low, high in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            start = starts[low:high]
            end = ends[low:high]
            piece = pieces[low:high]
            if self._vocabulary.is_bpe:
                best = self._stay_apart(
                    np.where(
                        is_cut[start], self._vocabulary.unknown_id, last_piece[start]
                    ),
                    piece,
                )
            else:
                path_scores = (
                    np.where(is_cut[start], 0, best_scores[start])
                    + self._vocabulary.scores[piece]
                )
                ranked = np.lexsort((start, -path_scores, end))
                best = ranked[np.diff(end[ranked], prepend=0) > 0]
                best_scores[end[best]] = path_scores[best]
            last_piece[end[best]] = piece[best]

        is_boundary = is_cut.copy()
        positions = np.flatnonzero(is_cut)[1:]
        while len(positions):
            positions = positions - self._widths[last_piece[positions]]
            positions = positions[~is_cut[positions]]
            is_boundary[positions] = True
        boundaries = np.flatnonzero(is_boundary)
        path = Ragged(
            last_piece[boundaries[1:]], np.searchsorted(boundaries, text.offsets)
        )
        return self._with_fallback(path, text.values[boundaries[:-1]])

    def _edges(self, text: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of each piece match within a word and each out-of-vocabulary character."""
        starts, pieces = find_occurrences(text.values, self._vocabulary.spellings)
        ends = starts + self._widths[pieces]
        is_unknown = np.ones(len(text.values), bool)
        is_unknown[starts[ends == starts + 1]] = False
        unknown_idx = np.flatnonzero(is_unknown)
        is_within_word = ends <= np.repeat(text.offsets[1:], text.lengths())[starts]
        return (
            np.concatenate([starts[is_within_word], unknown_idx]),
            np.concatenate([ends[is_within_word], unknown_idx + 1]),
            np.concatenate(
                [
                    pieces[is_within_word],
                    np.full(len(unknown_idx), self._vocabulary.unknown_id),
                ]
            ),
        )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check each pair for BPE compatibility, using a direct-mapped cache of recent results."""
        keys = left * len(self._vocabulary) + right
        slots = keys % _VERDICT_CACHE_SIZE
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        if len(misses):
            entries[misses] = keys[misses] << 1 | self._vocabulary.stay_apart(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _with_fallback(self, path: Ragged, first_characters: np.ndarray) -> Ragged:
        """Apply byte fallback to unknown characters, or collapse each run into one piece if the model lacks it."""
        is_unknown = path.values == self._vocabulary.unknown_id
        repeats = np.ones(len(is_unknown), np.int64)
        if len(self._vocabulary.byte_ids):
            characters = first_characters[is_unknown]
            repeats[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], characters, side="right"
            )
            utf8_bytes = np.frombuffer(
                characters.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = np.repeat(path.values, repeats)
            ids[np.repeat(is_unknown, repeats)] = self._vocabulary.byte_ids[utf8_bytes]
        else:
            repeats[1:] = ~(is_unknown[1:] & is_unknown[:-1])
            repeats[path.offsets[:-1]] = 1
            ids = np.repeat(path.values, repeats)
        return Ragged(ids, Ragged.of_lengths(ids, repeats).offsets[path.offsets])
