"""Pack document pieces into as few training sequences as possible."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, broadcast, collect_list, struct

from gridseries.functions.sql import struct_of
from gridseries.llm.numbering import with_group_index
from gridseries.llm.packing_plan import SequenceBatch, plan_sequences
from gridseries.llm.tables import checkpoint_df
from gridseries.operators.columns import require_columns
from gridseries.sources.output import create_small_dataframe

# For longer sequences, lengths are bucketed into multi-token steps to bound the number of patterns.
_NUM_LENGTH_CLASSES = 1024


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on a DataFrame with ``doc_id``, ``piece`` and ``length``.

    Only the length histogram is collected to the driver, and the plan size is bounded by ``max_tokens``. Each
    piece is assigned to a sequence by its index among pieces of the same length, which are interchangeable
    and are ordered by id. Sequences are numbered from 0 and filled without gaps.

    Duplicate rows are packed separately. Empty input returns an empty DataFrame.

    Raises:
        ValueError: If a length is null or not between 1 and ``max_tokens``.
    """
    require_columns(pieces, ("doc_id", "piece", "length"), "pieces")
    step = -(-max_tokens // _NUM_LENGTH_CLASSES)
    capacity = max_tokens // step
    size_expr = f"if(length BETWEEN 1 AND {max_tokens}, least((length + {step - 1}) div {step}, {capacity}), NULL)"
    pieces = checkpoint_df(pieces.drop("sequence_id", "offset"))
    sized_df = pieces.selectExpr(
        "doc_id",
        "piece",
        "length",
        f"{size_expr} AS size",
        f"{struct_of(pieces.columns)} AS carried",
    )

    counts = dict(sized_df.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have between 1 and {max_tokens} tokens"
        )
    plan = plan_sequences(
        np.array([counts.get(size, 0) for size in range(capacity + 1)])
    )
    schema = "size bigint, first_number bigint, end_number bigint, copies bigint, first_sequence bigint"
    assignments_df = create_small_dataframe(pieces.sparkSession, _places(plan), schema)

    sequence_window = (
        "PARTITION BY sequence_id ORDER BY size DESC, number ROWS UNBOUNDED PRECEDING"
    )
    return (
        with_group_index(sized_df, "size", ["doc_id", "piece"], "number")
        .join(broadcast(assignments_df), "size")
        .where("number >= first_number AND number < end_number")
        .selectExpr(
            "*", "first_sequence + (number - first_number) div copies AS sequence_id"
        )
        .selectExpr(
            "carried.*",
            "sequence_id",
            f"sum(length) OVER ({sequence_window}) - length AS `offset`",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``lengths`` for attention masking."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _places(plan: Sequence[SequenceBatch]) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the range of piece indices assigned to each size in each sequence batch."""
    assigned_counts, first_sequence = Counter(), 0
    for num_sequences, size_counts in plan:
        for size, copies in size_counts.items():
            yield size, assigned_counts[size], assigned_counts[
                size
            ] + num_sequences * copies, copies, first_sequence
            assigned_counts[size] += num_sequences * copies
        first_sequence += num_sequences
