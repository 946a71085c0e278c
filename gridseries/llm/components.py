"""Connected components of a graph given as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from gridseries.llm.hot_keys import salted_join
from gridseries.llm.tables import checkpoint_df


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node ID.

    The smallest node of each component is omitted. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. Each iteration points every node at its grandparent (pointer jumping) and moves
    its other edges to the parents, so paths shrink geometrically. Only partial aggregates and salted joins
    are used, which handles skew when one component contains most of the nodes.
    """
    pairs_df = df.toDF("a", "b").where("a != b")
    edges_df = checkpoint_df(
        pairs_df.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS target", "true AS moved"
        )
    )
    while not edges_df.where("moved").isEmpty():
        edges_df = checkpoint_df(_contract_edges(edges_df))
    return edges_df.selectExpr("node", "target AS component")


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    parents_df = checkpoint_df(
        edges_df.groupBy("node").agg(F.min("target").alias("parent"))
    )
    return (
        salted_join(
            edges_df, parents_df.toDF("target", "above"), ["target"], "node", "left"
        )
        .join(parents_df, "node")
        .selectExpr(
            "if(target = parent, node, parent) AS a",
            "coalesce(above, target) AS b",
            "target != parent OR above IS NOT NULL AS moved",
        )
        .where("a != b")
        .groupBy(greatest("a", "b").alias("node"), least("a", "b").alias("target"))
        .agg(F.max("moved").alias("moved"))
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components joined by the ``left``/``right`` edges, using union-find within a single task.

    ``labels[i]`` is the smallest index known to be connected to ``i``.
    """
    labels = labels.copy()
    while len(left):
        left, right = labels[left], labels[right]
        needs_merge = left != right
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels
