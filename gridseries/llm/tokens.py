"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridseries.llm.batches import Ragged, concat_ranges, slice_batches
from gridseries.llm.tables import select_texts
from gridseries.llm.words import SLICE_BYTES, WordCache

_TEXTS_PER_CALL = 64
_WORDS_PER_RUN = 64
_CACHE_BYTES = 1 << 22
# Matches the UTF-8 lead byte of every whitespace character, and of some other characters too.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Appends ``eos_token_id`` to every document, so a null or empty text yields only that token. Only documents
    longer than ``max_tokens`` are split: the first piece holds the remainder and the others are full. Rows with
    a null ID are dropped, duplicate rows are tokenized separately, and empty input returns no rows.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TokenEncoder(
                worker_state.value["definition"]
            )
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            tokens = worker_state.value["encoder"].encode(batch["text"])
            token_ids = np.insert(
                tokens.values, tokens.offsets[1:], eos_token_id
            ).astype("<u4")
            doc_lengths = tokens.lengths() + 1
            piece_counts = -(-doc_lengths // max_tokens)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_ends = (
                np.repeat(doc_lengths - (piece_counts - 1) * max_tokens, piece_counts)
                + piece_indices * max_tokens
            )
            piece_lengths = np.minimum(piece_ends, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_ends - piece_lengths,
                    "length": piece_lengths,
                    "ids": Ragged.of_lengths(token_ids, piece_lengths).to_binary(),
                }
            )

    texts_df = select_texts(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class TokenEncoder:
    """A ``tokenizers.Tokenizer`` wrapper that caches per-word encodings when doing so cannot change the token IDs."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, and every extra tokenizer thread would use additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._widths = _get_token_byte_widths(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text, without adding special tokens."""
        if self._widths is None:
            return self._encode_whole(texts)
        text_bytes = Ragged.of_texts(texts)
        return self._cache.encode(text_bytes, _word_start_mask(text_bytes))

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode each run of words as a single text, which halves the cost, then split the token IDs by byte offset."""
        word_bytes = Ragged.of_texts(words)
        is_run_start = np.append(
            ~_word_start_mask(word_bytes)[word_bytes.offsets[:-1]], True
        )
        is_run_start[::_WORDS_PER_RUN] = True
        token_ids = self._encode_whole(
            Ragged(word_bytes.values, word_bytes.offsets[is_run_start])
            .to_binary()
            .cast(pa.string())
        ).values
        return Ragged(
            token_ids,
            np.searchsorted(
                np.cumsum(self._widths[token_ids]), word_bytes.offsets, side="right"
            ),
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        id_arrays, lengths = [], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids_per_text = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_arrays.append(np.fromiter(chain.from_iterable(ids_per_text), np.int32))
            lengths += map(len, ids_per_text)
        return Ragged.of_lengths(np.concatenate(id_arrays), lengths)


def _word_start_mask(texts: Ragged) -> np.ndarray:
    """Return a mask of the spaces followed by a non-whitespace character in the same text."""
    is_start = texts.values == 0x20
    is_start[:-1] &= ~_IS_WHITESPACE_LEAD_BYTE[texts.values[1:]]
    is_start[texts.offsets[1:][texts.lengths() > 0] - 1] = False
    return is_start


def _get_token_byte_widths(tokenizer_config: dict) -> np.ndarray | None:
    """Return the byte width of each token, indexed by ID, or None if this is not a plain byte-level BPE tokenizer."""
    model = tokenizer_config["model"]
    has_subword_affix = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    covers_all_bytes = model.get("type") == "BPE" and model["vocab"].keys() >= set(
        ByteLevel.alphabet()
    )
    if (
        has_subword_affix
        or not covers_all_bytes
        or not _splits_before_words(tokenizer_config)
    ):
        return None
    widths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    widths |= {
        token["id"]: len(token["content"].encode())
        for token in tokenizer_config["added_tokens"]
    }
    return np.array([widths.get(token_id, 0) for token_id in range(max(widths) + 1)])


def _splits_before_words(tokenizer_config: dict) -> bool:
    """Check whether the tokenizer always splits at the space before a word, as plain byte-level tokenizers do."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = tokenizer_config["added_tokens"]
    consumes_spaces = (
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    return (
        bool(is_plain_byte_level)
        and not tokenizer_config.get("normalizer")
        and not any(consumes_spaces)
    )
