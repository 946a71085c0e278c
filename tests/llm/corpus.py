"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries.sources.output import create_small_dataframe

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "line place size lane group part kind key carried tile count length pattern row_id digest vote".split()


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a three-partition DataFrame of documents, with extra columns to test for name collisions."""
    df = create_small_dataframe(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id bigint, text string",
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfghiklmnoß", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in component_by_node.items()}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
