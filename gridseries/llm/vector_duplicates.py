"""Near-duplicate detection for embeddings, using one small-world graph index per shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from gridseries.functions.sql import quote
from gridseries.llm.batches import Ragged, concat_ranges
from gridseries.llm.components import connected_components, merge_labels
from gridseries.llm.hot_keys import salted_join
from gridseries.llm.small_world import DEGREE, SmallWorld
from gridseries.llm.tables import repartition_by_keys, is_finite_vector, checkpoint_df
from gridseries.operators.columns import require_columns

_QUERY_BATCH_SIZE = 512
# Limits on the vector elements per shard and on the cosine similarities held in memory at once.
_SHARD_CELLS, _COSINES_AT_ONCE = 1 << 23, 1 << 21


@dataclass(frozen=True)
class VectorMatchConfig:
    """Similarity threshold and search settings for near-duplicate matching.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to match.
        shard_size: Upper bound on the mean number of vectors per shard. High-dimensional vectors get smaller shards.
        first_beam: Initial beam width for the recall checks.
        audit_size: Number of queries that a recall check evaluates by brute force.
        min_recall: Minimum recall on those queries. The beam width is doubled until it is reached.
    """

    threshold: float = 0.98
    shard_size: int = 65_536
    first_beam: int = 16
    audit_size: int = 256
    min_recall: float = 0.995

    def __post_init__(self):
        if (
            min(self.shard_size, self.first_beam, self.audit_size) < 1
            or not 0 < self.threshold < 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold must lie between 0 and 1"
            )


def find_near_duplicate_vectors(
    rows: DataFrame,
    match: VectorMatchConfig = VectorMatchConfig(),
    within: str | None = None,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (its connected component's minimum id) and ``kept``.

    Vectors are compared only if they have the same length and, when ``within`` names a column, the same value
    in it. Exact duplicates are collapsed first, then the distinct vectors are hash-partitioned into shards. Every
    vector queries every shard in its group, and each match is verified in double precision. Tasks emit only match
    counts and spanning edges.

    A vector has no matches if it is null, zero or has a non-finite element, or if its ``within`` value is null.
    Rows with a null id are dropped, duplicate rows match each other, other columns are ignored, and empty input
    produces empty output.
    """
    require_columns(rows, ("vec_id", "embedding"), "embeddings")
    label = quote(within) if within else "0"
    is_valid = f"{label} IS NOT NULL AND {is_finite_vector('embedding')} AND exists(embedding, x -> x != 0)"
    vectors_df = rows.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"named_struct('label', {label}, 'width', size(embedding)) AS `group`",
        "embedding",
        f"if({is_valid}, struct(xxhash64({label}, embedding), xxhash64(embedding, {label})), NULL) AS digest",
    )
    grouped = vectors_df.where("digest IS NOT NULL").groupBy(
        "group", "embedding", "digest"
    )
    distinct_df = checkpoint_df(
        grouped.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    matches_df = checkpoint_df(
        _search_shards(checkpoint_df(_build_graphs(distinct_df, match)), match)
    )

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = (
        distinct_df.join(link_counts_df, "node", "left")
        .join(connected_components(matches_df.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    return (
        salted_join(vectors_df, components_df, ["digest"], "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )


def _build_graphs(distinct_df: DataFrame, match: VectorMatchConfig) -> DataFrame:
    """Build a graph per shard, adding each vector's shard, sort key (``place``) and per-layer neighbours (``links``)."""

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        layers = SmallWorld.build(_Shard(shard).units).layers
        node_indices = np.concatenate([np.arange(len(links)) for links in layers])
        links = np.vstack(layers)[np.argsort(node_indices, kind="stable")].ravel()
        return shard.append_column(
            "links",
            Ragged.of_lengths(links, np.bincount(node_indices) * DEGREE).to_lists(),
        )

    num_shards_expr = f"ceil(count(*) / least({match.shard_size}, ceil({_SHARD_CELLS} / `group`.width))) AS shards"
    shard_counts_df = checkpoint_df(
        distinct_df.groupBy("group").agg(expr(num_shards_expr))
    )
    sharded_df = salted_join(
        distinct_df, shard_counts_df, ["group"], "node"
    ).selectExpr(
        "* EXCEPT (digest)",
        "pmod(xxhash64(node), shards) AS shard",
        "xxhash64(digest) AS place",
    )
    schema = sharded_df.withColumn("links", lit(None).cast("array<int>")).schema
    return (
        repartition_by_keys(sharded_df, "group", "shard")
        .groupBy("group", "shard")
        .applyInArrow(build_graph, schema)
    )


def _search_shards(graphs_df: DataFrame, match: VectorMatchConfig) -> DataFrame:
    """Search each shard pair in a group, returning matched nodes with their ``links`` count and component ``root``."""

    def search_shard_pair(shard_pair: pa.Table) -> pa.Table:
        shard_pair = shard_pair.sort_by(
            [("shard", "ascending"), ("place", "ascending")]
        )
        shards, copies, nodes = (
            shard_pair[name].to_numpy() for name in ("shard", "copies", "node")
        )
        split = int(np.searchsorted(shards, shards[-1]))
        labels = np.arange(len(shard_pair))
        link_counts = np.zeros(len(shard_pair), np.int64)
        is_complete_pair = split > 0 or shard_pair["low"][0] == shard_pair["high"][0]
        for left, right in (
            _iter_verified_links(shard_pair, split, match) if is_complete_pair else ()
        ):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            labels = merge_labels(labels, left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[labels]}
        ).filter(link_counts > 0)

    replicated_df = graphs_df.selectExpr(
        "*", "explode(sequence(0, shards - 1)) AS other"
    )
    shard_pairs_df = replicated_df.selectExpr(
        "*", "least(shard, other) AS low", "greatest(shard, other) AS high"
    )
    grouped = repartition_by_keys(shard_pairs_df, "group", "low", "high").groupBy(
        "group", "low", "high"
    )
    return grouped.applyInArrow(
        search_shard_pair, "node bigint, links bigint, root bigint"
    )


def _iter_verified_links(
    shard_pair: pa.Table, split: int, match: VectorMatchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each matching pair of row indices once, in bounded batches.

    ``split`` is the offset of the second shard, or 0 to match a single shard against itself. Two clusters form a
    candidate pair if a query from either hits the other. Only these pairs are materialized, never all row pairs.
    """
    right_index = _Index(_Shard(shard_pair[split:]), match)
    left_index = _Index(_Shard(shard_pair[:split]), match) if split else right_index
    forward = right_index.meetings(left_index)
    candidates = np.unique(
        np.vstack(
            [forward, (left_index.meetings(right_index) if split else forward)[:, ::-1]]
        ),
        axis=0,
    )
    rows = np.flatnonzero(np.isin(left_index.patches, candidates[:, 0]))
    for batch in _batched(
        rows[np.argsort(left_index.patches[rows], kind="stable")],
        right_index.rows_at_once,
    ):
        clusters = np.unique(left_index.patches[batch])
        starts, ends = np.searchsorted(candidates[:, 0], [clusters, clusters + 1])
        columns = np.flatnonzero(
            np.isin(
                right_index.patches, candidates[concat_ranges(starts, ends - starts), 1]
            )
        )
        left, right = np.nonzero(
            left_index.shard.cosines(batch, right_index.shard, columns)
            >= match.threshold
        )
        left, right = batch[left], columns[right] + split
        yield left[left < right], right[left < right]


def _batched(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


class _Shard:
    """A shard's vectors in double precision, plus single-precision unit vectors for its graph."""

    def __init__(self, rows: pa.Table):
        vectors = (
            Ragged.of_lists(rows["embedding"])
            .values.astype(np.float64)
            .reshape(len(rows), -1)
        )
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.units = (self.vectors / self.norms[:, None]).astype(np.float32)
        self.rows = rows

    def cosines(
        self, rows: np.ndarray, other: "_Shard", columns: np.ndarray | slice
    ) -> np.ndarray:
        return (
            self.vectors[rows]
            @ other.vectors[columns].T
            / np.outer(self.norms[rows], other.norms[columns])
        )


class _Index:
    """Range search index over a shard's stored graph.

    A group of near-duplicates can be far larger than the beam width. Nodes connected by high-similarity edges
    are therefore clustered, and a query that is close to any node *hits* that node's entire cluster.

    Attributes:
        shard: The indexed vectors.
        patches: Each node's cluster id, which is the index of the cluster's first node.
        rows_at_once: Maximum number of vectors to compare against all nodes in one batch.
    """

    def __init__(self, shard: _Shard, match: VectorMatchConfig):
        links = Ragged.of_lists(shard.rows["links"])
        layer_counts = links.lengths() // DEGREE
        adjacency = links.values.reshape(-1, DEGREE)
        layers = [
            adjacency[links.offsets[:-1][layer_counts > layer] // DEGREE + layer]
            for layer in range(layer_counts[0])
        ]
        self.shard = shard
        self._match = match
        self._graph = SmallWorld(shard.units, layers)
        self.rows_at_once = _COSINES_AT_ONCE // len(layer_counts) + 1
        # Two matches of the same query are at most twice the threshold angle apart.
        self._near = 2 * match.threshold**2 - 1 - 1e-5
        is_near = (
            np.hstack(
                [
                    self._graph.cosines(shard.units, targets[:, None])
                    for targets in layers[0].T
                ]
            )
            >= self._near
        )
        self.patches = merge_labels(
            np.arange(len(layer_counts)), np.nonzero(is_near)[0], layers[0][is_near]
        )

    def meetings(self, queries: "_Index") -> np.ndarray:
        """Return candidate (query cluster, indexed cluster) pairs, using a beam width that passes the recall checks."""
        beam_width, audit_shards = self._match.first_beam, {queries.shard, self.shard}
        is_self_join = queries is self
        while beam_width < len(self.patches) and not all(
            self._passes(shard, beam_width, is_self_join) for shard in audit_shards
        ):
            beam_width *= 2
        encoded_pairs = []
        for rows in _batched(np.arange(len(queries.patches)), _QUERY_BATCH_SIZE):
            query_indices, hit_clusters = self._hits(
                queries.shard, rows, beam_width, is_self_join
            )
            encoded_pairs.append(
                np.unique(
                    queries.patches[rows[query_indices]] * len(self.patches)
                    + hit_clusters
                )
            )
        pairs = np.column_stack(
            np.divmod(np.concatenate(encoded_pairs), len(self.patches))
        )
        # A singleton cluster paired with itself has nothing to compare.
        is_singleton_pair = (pairs[:, 0] == pairs[:, 1]) & (
            np.bincount(self.patches)[pairs[:, 1]] == 1
        )
        return pairs[~is_singleton_pair] if is_self_join else pairs

    def _passes(self, queries: _Shard, beam_width: int, is_self_join: bool) -> bool:
        """Check recall on the first queries, which are a random sample. Self-retrieval of nodes is a useful test."""
        recalls = []
        for rows in _batched(
            np.arange(min(len(queries.units), self._match.audit_size)),
            self.rows_at_once,
        ):
            is_match = (
                queries.cosines(rows, self.shard, slice(None)) >= self._match.threshold
            )
            is_hit = np.zeros_like(is_match)
            is_hit[self._hits(queries, rows, beam_width, is_self_join)] = True
            expected = is_match.sum(axis=1) - is_self_join
            retrieved = (is_match & is_hit[:, self.patches]).sum(axis=1) - is_self_join
            recalls += (retrieved[expected > 0] / expected[expected > 0]).tolist()
        return sum(recalls) >= self._match.min_recall * len(recalls)

    def _hits(
        self, queries: _Shard, rows: np.ndarray, beam_width: int, is_self_join: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``rows`` and the clusters they hit, by brute force if the beam covers the whole graph."""
        if beam_width >= len(self.patches):
            query_indices, nodes = np.nonzero(
                queries.units[rows] @ self.shard.units.T >= self._near
            )
            return query_indices, self.patches[nodes]
        candidates = self._graph.search(
            queries.units[rows], beam_width, rows if is_self_join else None
        )
        is_near = self._graph.cosines(queries.units[rows], candidates) >= self._near
        return np.nonzero(is_near)[0], self.patches[candidates[is_near]]
