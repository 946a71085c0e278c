"""Exact top-k maximum inner product search."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, xxhash64

from gridseries.functions.sql import literal
from gridseries.llm.batches import Ragged
from gridseries.llm.cover_tree import NO_SCORE, CoverTree, DualSearch, get_level_centres
from gridseries.llm.tables import repartition_by_keys, is_finite_vector, checkpoint_df
from gridseries.operators.columns import require_columns

# Maximum number of top-level cells, and maximum sample size for selecting their centres.
_MOST_CELLS, _CENTRE_SAMPLE = 1024, 4096


def quantize_embeddings(df: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component x quantized to the integer ``floor(scale * x)``.

    Null vectors and vectors with non-finite components are dropped. A component that overflows 64 bits fails the job.
    """
    require_columns(df, ("vec_id", "embedding"), "embeddings")
    scaled = f"{scale} * double(x)"
    overflow_error = "raise_error(format_string('component %s of vector %s does not fit into 64 bits', x, vec_id))"
    component_expr = f"if({scaled} >= -pow(2, 63) AND {scaled} < pow(2, 63), floor({scaled}), {overflow_error})"
    valid_df = df.where(is_finite_vector("embedding"))
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> {component_expr}) AS embedding"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 32_768,
    data_block: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``embedding``, as returned by :func:`quantize_embeddings`. The top
    level of a cover tree partitions the candidates into cells. Each query first searches the cell with the
    highest-scoring centre, then only cells whose upper bound (from the covering radius) reaches its kth score.
    Within a cell, each task indexes one query block and one candidate block of roughly the given sizes, and prunes
    node pairs using each query group's lowest kth score.

    Ties are broken by the smaller id. Self-matches are excluded, and a query returns fewer than ``k`` rows if there
    are too few candidates. Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped,
    duplicate ids keep their greatest vector, other columns are ignored, and empty input returns no rows.
    Scores are exact for vectors of any length, and a score that overflows 64 bits fails the job.
    """
    if min(k, query_block, data_block) < 1:
        raise ValueError("k and the block sizes must be positive")
    index = CellIndex.build(_deduplicate_by_id(candidates), data_block)
    seed_matches, pending_queries = index.seed(
        _deduplicate_by_id(queries), k, query_block
    )
    return _rank_top_k(
        seed_matches.unionByName(index.search(pending_queries, k, query_block)), k
    )


@dataclass(frozen=True, eq=False)
class CellIndex:
    """Vectors partitioned into cells by the top level of a cover tree.

    Attributes:
        rows: ``vec_id`` and ``embedding``, with the ``cell`` of the nearest centre.
        centres: Each cell's centre.
        radii: The distance from each centre to the furthest vector in its cell.
        blocks: The number of blocks that each cell is hash-partitioned into, to limit task size.
    """

    rows: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, block_size: int) -> "CellIndex":
        """Index all ``vectors``, which must have unique ids. Sampling is only used to select the centres."""
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(_CENTRE_SAMPLE)
            .toArrow()["embedding"]
        )
        centres = get_level_centres(
            _as_matrix(sample).astype(float),
            min(vectors.count() // block_size + 1, _MOST_CELLS),
        )

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            points, padded_centres = _pad_to_same_width(embeddings, centres)
            cells = (
                np.square(padded_centres).sum(axis=1) - 2 * points @ padded_centres.T
            ).argmin(axis=1)
            return pa.StructArray.from_arrays(
                [cells, np.linalg.norm(points - padded_centres[cells], axis=1)],
                ["cell", "reach"],
            )

        assigned_df = vectors.withColumn(
            "place", arrow_udf(assign_cells, "cell bigint, reach double")("embedding")
        )
        indexed_df = checkpoint_df(assigned_df.select("vec_id", "embedding", "place.*"))
        radii = np.zeros(len(centres))
        blocks = np.zeros(len(centres), int)
        for cell, size, radius in (
            indexed_df.groupBy("cell").agg(count("*"), F.max("reach")).collect()
        ):
            radii[cell], blocks[cell] = radius, -(-size // block_size)
        return cls(indexed_df.drop("reach"), centres, radii, blocks)

    def seed(
        self, queries: DataFrame, k: int, block_size: int
    ) -> tuple[DataFrame, DataFrame]:
        """Search the cell with the highest-scoring centre for each query.

        Returns the matches, and the queries with their score lower bound (``floor``) and remaining ``cells`` to search.
        """
        routed_df = checkpoint_df(
            queries.withColumns(
                {"cells": self._most_promising(), "floor": lit(NO_SCORE)}
            )
        )
        matches_df = checkpoint_df(
            _rank_top_k(self.search(routed_df, k, block_size), k)
        )
        kth_scores = matches_df.where(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score"
        )
        bounded_df = routed_df.join(kth_scores, "vec_id", "left").withColumn(
            "floor", coalesce("score", "floor")
        )
        return matches_df.drop("rank"), checkpoint_df(
            bounded_df.drop("score").withColumn("cells", self._others_in_reach())
        )

    def search(self, queries: DataFrame, k: int, block_size: int) -> DataFrame:
        """Return each query's top matches in every block of its ``cells``. Cells with no queries are not shuffled."""
        probes_df = queries.selectExpr(
            "vec_id", "embedding", "floor", "explode(cells) AS cell"
        )
        query_counts = dict(probes_df.groupBy("cell").count().collect())
        query_blocks = f"{literal([-(-query_counts.get(cell, 0) // block_size) for cell in range(len(self.blocks))])}[cell]"
        data_blocks = f"{literal(self.blocks.tolist())}[cell]"

        def assign_tiles(
            df: DataFrame,
            block_col: str,
            num_blocks: str,
            replica_col: str,
            num_replicas: str,
        ) -> DataFrame:
            hashed_df = df.where(f"{num_replicas} > 0").selectExpr(
                "*", f"pmod(xxhash64(vec_id), {num_blocks}) AS {block_col}"
            )
            return hashed_df.selectExpr(
                "*", f"explode(sequence(0, {num_replicas} - 1)) AS {replica_col}"
            )

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, k)

        tiles_df = assign_tiles(
            probes_df, "query_block", query_blocks, "data_block", data_blocks
        ).unionByName(
            assign_tiles(
                self.rows, "data_block", data_blocks, "query_block", query_blocks
            ),
            allowMissingColumns=True,
        )
        by_tile = repartition_by_keys(
            tiles_df, "cell", "query_block", "data_block"
        ).groupBy("cell", "query_block", "data_block")
        return by_tile.applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )

    def _most_promising(self) -> Column:
        centres = self.centres

        def select_best_cell(embeddings: pa.Array) -> pa.Array:
            points, padded_centres = _pad_to_same_width(embeddings, centres)
            return Ragged(
                (points @ padded_centres.T).argmax(axis=1), np.arange(len(points) + 1)
            ).to_lists()

        return arrow_udf(select_best_cell, "array<bigint>")("embedding")

    def _others_in_reach(self) -> Column:
        centres, radii = self.centres, self.radii
        # Add a floating-point tolerance so that cells that could tie are not pruned.
        search_radii = radii + 1e-9 * (radii + np.linalg.norm(centres, axis=1))

        def select_candidate_cells(
            embeddings: pa.Array, min_scores: pa.Array, searched_cells: pa.Array
        ) -> pa.Array:
            points, padded_centres = _pad_to_same_width(embeddings, centres)
            is_candidate = (
                points @ padded_centres.T
                + np.outer(np.linalg.norm(points, axis=1), search_radii)
                >= min_scores.to_numpy()[:, None]
            )
            is_candidate[np.arange(len(points)), searched_cells.to_numpy()] = False
            return Ragged.of_lengths(
                np.nonzero(is_candidate)[1].copy(), is_candidate.sum(axis=1)
            ).to_lists()

        return arrow_udf(select_candidate_cells, "array<bigint>")(
            "embedding", "floor", col("cells")[0]
        )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_df = df.where("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)")
    typed_df = valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<bigint>) AS embedding"
    )
    return checkpoint_df(
        typed_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches_df.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    lists = Ragged.of_lists(embeddings)
    vectors = np.zeros((len(lists), lists.lengths().max(initial=min_width)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lists.lengths()[:, None]] = lists.values
    return vectors


def _pad_to_same_width(
    embeddings: pa.Array, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad the embeddings and centres to the same dimension."""
    points = _as_matrix(embeddings, centres.shape[1]).astype(float)
    return points, np.pad(centres, ((0, 0), (0, points.shape[1] - centres.shape[1])))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    is_query = tile["floor"].is_valid().to_numpy()
    ids = tile["vec_id"].to_numpy()
    if is_query.all() or not is_query.any():
        return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
    vectors = _as_matrix(tile["embedding"])
    query_ids = ids[is_query]
    data_ids = ids[~is_query]
    self_match_idx = np.where(
        np.isin(query_ids, data_ids), np.searchsorted(data_ids, query_ids), -1
    )
    min_scores = tile["floor"].drop_null().to_numpy()
    result = DualSearch(
        CoverTree(vectors[is_query]),
        CoverTree(vectors[~is_query]),
        k,
        self_match_idx,
        min_scores,
    )
    rows, cols = np.nonzero(
        (result.scores != NO_SCORE) & (result.scores >= min_scores[:, None])
    )
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": data_ids[result.best[rows, cols]],
            "score": result.scores[rows, cols],
        }
    )
