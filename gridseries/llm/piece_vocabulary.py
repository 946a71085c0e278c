"""Array representation of a SentencePiece vocabulary."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gridseries.llm.batches import Ragged

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _PIECE_TYPE, _TRAINER_SPEC, _MODEL_TYPE, _NORMALIZER_SPEC, _DUMMY_PREFIX = (
    1,
    3,
    2,
    3,
    3,
    3,
)
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class PieceVocabulary:
    """Lookup tables for encoding and decoding with a unigram or BPE model.

    Attributes:
        spellings: The code points of each piece; empty for pieces that cannot be matched in text.
        surfaces: The bytes that each piece decodes to.
        byte_ids: The piece id for each byte value; empty when the model has no byte fallback.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        fields = list(_iter_protobuf_fields(model))
        kinds = [
            dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for number, value in fields
            if number == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        names = processor.id_to_piece(list(range(len(kinds))))
        pieces = [name if kind == _NORMAL else "" for name, kind in zip(names, kinds)]
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE} or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        ):
            raise ValueError(
                "user-defined pieces, unused pieces and pieces of several words are not supported"
            )

        self.model = model
        self.is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self.unknown_id = processor.unk_id()
        self.spellings = Ragged.of_lengths(
            to_code_points("".join(pieces)), [len(piece) for piece in pieces]
        )
        self.surfaces = Ragged.of_texts(
            pa.array(map(_decode_piece, names, kinds), pa.binary())
        )
        self.byte_ids = np.array(
            [
                processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in range(256)
                if _BYTE in kinds
            ]
        )
        self.hides_space = np.array(
            [piece.startswith(SPACE_MARKER) for piece in pieces]
        ) & bool(normalizer.get(_DUMMY_PREFIX, True))
        self.scores = np.array(processor.get_score(list(range(len(kinds)))))
        self.scores[self.unknown_id] = self.scores.min() - 10
        if self.is_bpe:
            self._learn_merges(
                {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
            )

    def __len__(self) -> int:
        return len(self.scores)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible, meaning that BPE-encoding its text yields the same two pieces.

        A sequence is the BPE encoding of its text if and only if all adjacent pairs are compatible. The merges that
        formed both pieces are undone in reverse order to check whether a cross-boundary merge would apply first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        next_merge_rank = np.full(len(left), np.inf)
        while len(pair_idx):
            keys = left * len(self) + right
            merge_idx = np.searchsorted(self._merge_keys, keys)
            has_cross_merge = (self._merge_keys[merge_idx] == keys) & (
                self._merge_ranks[merge_idx] < next_merge_rank
            )
            is_compatible[pair_idx[has_cross_merge]] = False
            is_active = ~has_cross_merge & (
                np.maximum(self._ranks[left], self._ranks[right]) >= 0
            )
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
            # Merges of equal rank apply left to right.
            split_right = self._ranks[right] >= self._ranks[left]
            next_merge_rank = np.where(
                split_right, self._ranks[right] + 0.5, self._ranks[left]
            )
            left = np.where(split_right, left, self._halves[left, 1])
            right = np.where(split_right, self._halves[right, 0], right)
        return is_compatible

    def _learn_merges(self, piece_ids: dict[str, int]) -> None:
        """Build the BPE merge table, and record the rank and input pair of the merge that forms each piece."""
        ranks = np.unique(-self.scores, return_inverse=True)[1].tolist()
        self._ranks, self._halves = np.full(len(self), -1), np.zeros(
            (len(self), 2), np.int64
        )
        merges = {len(self) ** 2: 0}
        is_reachable = np.ones(len(self), bool)
        for piece, piece_id in piece_ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    merges[
                        piece_ids[piece[:split]] * len(self) + piece_ids[piece[split:]]
                    ] = ranks[piece_id]
            parts = list(piece)
            while len(parts) > 2:
                bigrams = (parts[i] + parts[i + 1] for i in range(len(parts) - 1))
                candidates = [
                    (ranks[piece_ids[text]], i, text)
                    for i, text in enumerate(bigrams)
                    if text in piece_ids
                ]
                if not candidates:
                    break
                _, i, text = min(candidates)
                parts[i : i + 2] = [text]
            if len(parts) == 2 and all(part in piece_ids for part in parts):
                self._ranks[piece_id], self._halves[piece_id] = ranks[piece_id], [
                    piece_ids[part] for part in parts
                ]
            elif len(parts) > 1:
                is_reachable[piece_id] = False
        if (self._ranks[self._halves].max(axis=1) > self._ranks)[
            self._ranks >= 0
        ].any():
            raise ValueError("a piece of this BPE model outranks one of its own parts")
        self._merge_keys, self._merge_ranks = np.array(sorted(merges.items())).T.copy()
        chars = self.spellings
        self.spellings = Ragged.of_lengths(
            chars.values[is_reachable[chars.owners()]], chars.lengths() * is_reachable
        )


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _decode_piece(name: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(re.fullmatch("<0x(..)>", name)[1])
    return (
        {_NORMAL: name.replace(SPACE_MARKER, " "), _UNKNOWN: " ⁇ "}
        .get(kind, "")
        .encode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value. Needed because SentencePiece does not expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
