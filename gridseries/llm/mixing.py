"""Mixing sources to target weights by systematic sampling (Madow 1949)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridseries.functions.sql import literal, quote
from gridseries.llm.hot_keys import salted_join
from gridseries.llm.prefix_sums import group_key, with_prefix_sums
from gridseries.llm.tables import checkpoint_df
from gridseries.operators.columns import require_columns
from gridseries.operators.ranking import RankedTable

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
SourceWeightFn = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected copy counts use fixed-point arithmetic at this scale so that their sums are exact.
_FIXED_POINT_SCALE = 10**12
_DOCUMENT_KEY_EXPR = "struct(doc_id, xxhash64(source IS NULL, source, text) AS content)"


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a mix.

    Attributes:
        share: Target word count, as a multiple of the corpus word count.
        max_repeats: Maximum copies per document, which also caps each source at this multiple of its size.
        seed: Seed for each source's sampling offset and for breaking ties between documents of equal length.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "share must not be negative, and max_repeats must be positive"
            )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeightFn:
    """Return a function that assigns weights by source name, using ``default`` for unlisted sources."""
    cases = " ".join(
        f"WHEN source <=> {literal(name)} THEN {literal(float(w))}"
        for name, w in weights.items()
    )
    weight_expr = f"CASE WHEN false THEN 0 {cases} ELSE {literal(float(default))} END"
    return lambda sources: sources.withColumn("weight", expr(weight_expr))


def cycling_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""
    weight_expr = f"{literal([float(weight) for weight in weights])}[int((position - 1) % {len(weights)})]"
    return (
        lambda sources: RankedTable(sources, ["source"])
        .rows.withColumn("weight", expr(weight_expr))
        .drop("position")
    )


def plan_mix(
    docs: DataFrame, weight_fn: SourceWeightFn, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count so that every source approximates its target word count.

    A document's expected copy count is its source's target divided by the source's size. These counts are summed
    cumulatively per source and shifted by one random offset, and a document gets one copy per integer its interval
    crosses. Sorting by size bounds each source's deviation from its target by the size of its longest document.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` words, ``copies``, ``source``
    and an ``identity`` join key for :func:`apply_mix_plan`. The result is deterministic given the rows and seed.

    Texts are not truncated. Null or empty texts have size 0 and are never sampled. A null source is treated as
    a regular source. Rows with null or duplicate ids are each counted, extra columns are ignored, and empty input
    returns an empty DataFrame. A negative or missing weight raises ``ValueError``.
    """
    require_columns(docs, ("doc_id", "text", "source"), "documents")
    size_expr = f"coalesce(regexp_count(text, {literal(_WORD_PATTERN)}), 0L) AS size"
    pool_expr = f"{group_key('source')} AS pool"
    doc_sizes = checkpoint_df(
        docs.selectExpr(
            f"{_DOCUMENT_KEY_EXPR} AS identity", "source", pool_expr, size_expr
        )
    )
    sources = checkpoint_df(
        doc_sizes.groupBy("pool", "source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_targets(checkpoint_df(weight_fn(sources)), config).select(
        "pool", "source_size", "target"
    )

    sampling_rate = f"least(bigint(round(target / source_size * {_FIXED_POINT_SCALE})), {config.max_repeats * _FIXED_POINT_SCALE})"
    expected_copies = salted_join(doc_sizes, targets, ["pool"], "identity").selectExpr(
        "*",
        f"cast(if(size > 0, {sampling_rate}, 0) AS decimal(19)) AS expected",
        f"xxhash64({config.seed}, identity) AS draw",
    )
    cumulative = with_prefix_sums(
        expected_copies, "pool", ["size", "draw", "identity"], "expected"
    )
    start = f"before + pmod(xxhash64({config.seed}, pool), {_FIXED_POINT_SCALE})"
    with_copies = cumulative.withColumn(
        "copies",
        expr(
            f"({start} + expected) div {_FIXED_POINT_SCALE} - ({start}) div {_FIXED_POINT_SCALE}"
        ),
    )
    metric_columns = [
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    ]
    return with_copies.selectExpr(
        "identity.doc_id", *metric_columns, "source", "identity"
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with one row per planned copy of each document and a zero-based ``copy`` index.

    Copy counts are summed across rows with the same id, source and text. An existing ``copy`` column is replaced.
    """
    columns = [quote(name) for name in docs.columns if name.lower() != "copy"]
    copy_counts = (
        plan.where("copies > 0")
        .groupBy("identity")
        .agg(F.sum("copies").alias("copies"))
    )
    unique_docs = docs.selectExpr(
        f"{_DOCUMENT_KEY_EXPR} AS identity", f"struct({', '.join(columns)}) AS row"
    ).dropDuplicates(["identity"])
    return unique_docs.join(copy_counts, "identity").selectExpr(
        "row.*", "explode(sequence(0, copies - 1)) AS copy"
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap.

    Only scalar aggregates are collected to the driver, so this scales to any number of sources.
    """
    total_exprs = (
        "coalesce(sum(source_size), 0)",
        "count_if(weight IS NULL OR weight < 0 OR weight >= double('Infinity'))",
    )
    total_words, invalid_count = sources.selectExpr(*total_exprs).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} sources have a negative, missing or infinite weight"
        )
    cap = f"{config.max_repeats} * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {literal(words_per_weight)} >= {cap}"
        sum_exprs = (
            f"sum(if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        )
        capped_words, uncapped_weight = sources.selectExpr(*sum_exprs).first()
        next_words_per_weight = (
            (config.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                expr(f"least(weight * {literal(words_per_weight)}, double({cap}))"),
            )
        words_per_weight = next_words_per_weight
