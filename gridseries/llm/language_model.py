"""A naive Bayes language identification model over byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from gridseries.llm.batches import Ragged, slice_batches
from gridseries.operators.columns import require_columns

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes 256 KiB per language.
MAX_LANGUAGES = 256

_BUCKET_BITS, _SLICE_BYTES = 16, 1 << 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Lower-case ASCII letters and map other ASCII characters to zero, the word separator.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalpha()
        for byte in range(256)
    ],
    "u4",
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each trigram bucket in each language.

    The last language is ``und``, which has a uniform distribution over buckets. It scores highest for text
    that matches no other language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, examples_per_language: int = 2000
    ) -> "LanguageModel":
        """Fit the model on the full texts of a deterministic sample of the rows with a ``lang`` label.

        Rows are sampled by a hash of their id, at a rate that yields ``examples_per_language`` on average.
        Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
        """
        require_columns(labelled_docs, ("doc_id", "lang", "text"), "labelled documents")
        doc_counts = dict(
            labelled_docs.where(col("lang") != UNDETERMINED)
            .groupBy("lang")
            .count()
            .take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {MAX_LANGUAGES} values; does it hold language codes?"
            )
        languages = sorted(doc_counts)

        counts = np.zeros((len(languages), _NUM_BUCKETS))
        if languages:
            doc_count = create_map(
                *(lit(item) for entry in doc_counts.items() for item in entry)
            )[col("lang")]
            examples = labelled_docs.where(
                pmod(xxhash64("doc_id"), doc_count) < examples_per_language
            ).select("lang", "text")
            partial_counts = examples.mapInArrow(
                _count_trigrams, "lang string, bucket bigint, count bigint"
            )
            totals = (
                partial_counts.groupBy("lang", "bucket")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            language_indices = np.searchsorted(languages, totals["lang"].to_pylist())
            counts[language_indices, totals["bucket"].to_numpy()] = totals[
                "count"
            ].to_numpy()

        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        # Interpolate with the other languages so that a text quoting them is not classified as undetermined.
        smoothed = (
            0.9 * frequencies
            + 0.09 * frequencies.sum(axis=0) / max(len(languages), 1)
            + 0.01 / _NUM_BUCKETS
        )
        log_probs = np.log(
            np.vstack([smoothed, np.full(_NUM_BUCKETS, 1 / _NUM_BUCKETS)])
        ).astype(np.float32)
        log_probs[:, 0] = 0
        return cls((*languages, UNDETERMINED), log_probs)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``text_scores``, its log-likelihood per language; all zeros if it has no letters."""
        broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", _SLICE_BYTES):
                buckets = _hash_trigrams(batch["text"])
                sums = [
                    np.add.reduceat(
                        log_probs.take(buckets.values), buckets.offsets[:-1]
                    )
                    for log_probs in broadcast_log_probs.value
                ]
                # Each byte appears in three overlapping trigrams, so divide to avoid triple-counting it.
                scores = np.array(sums, np.float64).T / 3
                score_lists = Ragged(
                    scores.ravel(), np.arange(len(batch) + 1) * len(sums)
                ).to_lists()
                yield batch.drop_columns("text").append_column(
                    "text_scores", score_lists
                )

        output_template = df.drop("text").withColumn(
            "text_scores", lit(None).cast("array<double>")
        )
        return df.mapInArrow(score_batches, output_template.schema)


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Hash the trigram centred on each byte to a bucket, using 0 for non-letter bytes. No output row is empty."""
    text_bytes = Ragged.of_texts(texts)
    symbols = _CASE_FOLD_TABLE[
        np.insert(text_bytes.values, np.append(text_bytes.offsets, [0]), 0)
    ]
    trigrams = symbols[:-2] << 16 | symbols[1:-1] << 8 | symbols[2:]
    buckets = (trigrams * 0x9E3779B1 >> (32 - _BUCKET_BITS)) * (symbols[1:-1] != 0)
    return Ragged(
        buckets.astype(np.intp), text_bytes.offsets + np.arange(len(text_bytes) + 1)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        for language, buckets in zip(
            batch["lang"].to_pylist(), _hash_trigrams(batch["text"])
        ):
            if language not in counts:
                counts[language] = np.zeros(_NUM_BUCKETS, np.int64)
            np.add.at(counts[language], buckets, 1)
    for language, totals in counts.items():
        buckets = np.flatnonzero(totals[1:]) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": totals[buckets],
            }
        )
