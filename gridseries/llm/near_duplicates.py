"""Near-duplicate document clustering using LSH over SetSketch registers, verified on full shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from gridseries.functions.sql import array_of
from gridseries.llm.batches import Ragged, slice_batches
from gridseries.llm.components import connected_components
from gridseries.llm.hot_keys import salted_join
from gridseries.llm.set_sketch import REGISTER, JaccardLikelihood, compute_sketches
from gridseries.llm.shingles import compute_shingle_sets
from gridseries.llm.sparse_join import sparse_join
from gridseries.llm.tables import repartition_by_keys, checkpoint_df, select_texts

_SLICE_BYTES = 1 << 19
# Blocks are sized in shingles, with a fixed overhead for each document's registers.
_WEIGHT = "sum(n_shingles + 256)"
_BLOCK_WEIGHT = 1 << 18
# Initial blocks run an all-pairs comparison, so keep them small.
_FIRST_BLOCK_DOCUMENTS = 32
# Above this many blocks of unlinked members, counting a group's shingles is cheaper than comparing the blocks.
_FEW_BLOCKS = 8


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s collides in each band with probability ``s ** band_width``. With the defaults, one
    pair in 100,000 at the threshold collides in too few bands, and the rate is far lower above the threshold.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity required to link two shingle sets.
        bands: Number of LSH bands.
        band_width: Number of registers per band.
        min_bands: Minimum number of bands a document must share with others. This prunes the many documents
            that have only boilerplate in common.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 56
    band_width: int = 6
    min_bands: int = 3

    def __post_init__(self):
        if min(self.shingle_words, self.band_width) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold must lie in (0, 1]"
            )
        if not 1 <= self.min_bands <= self.bands:
            raise ValueError("min_bands must lie between 1 and bands")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator()


def find_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Identical shingle sets are deduplicated first, and sets that share a band form candidate groups. Each group is
    searched in bounded blocks that emit only spanning links, which connects any number of mutual duplicates in
    linear time. Members outside their group's main component are then compared with the whole group, tile by tile,
    so no candidate is missed. If there are many such members, shared shingle counts first prune those
    that cannot reach the threshold with any other component.

    Texts that are null or contain no words have no shingles and are never linked. Texts are not truncated.
    Rows with a null id are dropped, duplicate rows get the same result, extra columns are ignored, and empty
    input returns no rows.
    """
    schema = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
    sketches = checkpoint_df(
        select_texts(docs).mapInArrow(partial(_sketch_batches, rule), schema)
    )
    identical_sets = sketches.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    unique_sets = checkpoint_df(identical_sets.agg(F.min("doc_id").alias("doc_id")))

    grouped = checkpoint_df(
        sparse_join(
            unique_sets.drop("digest"),
            checkpoint_df(_build_band_groups(unique_sets, rule)),
            "doc_id",
        )
    )
    members = checkpoint_df(sparse_join(select_texts(docs), grouped, "doc_id"))
    block_count = expr(
        f"ceil(greatest({_WEIGHT} / {_BLOCK_WEIGHT}, count(*) / {_FIRST_BLOCK_DOCUMENTS})) AS blocks"
    )
    group_sizes = checkpoint_df(
        members.groupBy("group").agg(count("*").alias("size"), block_count)
    )
    components = connected_components(
        _find_links(_build_initial_tiles(_join_on_group(members, group_sizes)), rule)
    )

    multi_block_members = _join_on_group(
        members, group_sizes.where("blocks > 1"), "left_semi"
    )
    extra_links = checkpoint_df(
        _find_links(_build_final_tiles(multi_block_members, components, rule), rule)
    )
    if not extra_links.isEmpty():
        components = connected_components(components.union(extra_links))

    labeled_sets = unique_sets.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    component_by_digest = labeled_sets.selectExpr(
        "digest", "coalesce(component, doc_id) AS component"
    )
    return (
        salted_join(sketches, component_by_digest, ["digest"], "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def _sketch_batches(
    rule: NearDuplicateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_registers = rule.bands * rule.band_width
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = compute_shingle_sets(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.lengths(),
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": Ragged(
                    compute_sketches(shingle_sets, num_registers).ravel(),
                    np.arange(len(shingle_sets) + 1) * num_registers,
                ).to_binary(),
            }
        )


def _build_band_groups(sketches: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return ``group`` and ``doc_id`` rows such that any two candidates with a matching band share a group."""
    band_bytes = rule.band_width * REGISTER.itemsize
    band_keys = array_of(
        f"xxhash64({band}, substr(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(rule.bands)
    )
    banded = sketches.selectExpr("doc_id", f"explode({band_keys}) AS bucket")
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), count("*").alias("size")
    )
    shared_buckets = checkpoint_df(buckets.where("size > 1").drop("size"))
    collisions = salted_join(
        banded, shared_buckets, ["bucket"], "doc_id", hint="shuffle_hash"
    )
    anchor_counts = checkpoint_df(collisions.groupBy("anchor", "doc_id").count())
    doc_groups = checkpoint_df(
        anchor_counts.groupBy("doc_id").agg(
            F.min("anchor").alias("group"), F.sum("count").alias("bands")
        )
    )
    # Duplicates collide in many buckets. Resolving each anchor to its own anchor shuffles their texts to one group.
    assignments = salted_join(
        anchor_counts,
        doc_groups.selectExpr("doc_id AS anchor", "`group`"),
        ["anchor"],
        "doc_id",
    )
    candidates = doc_groups.where(f"bands >= {rule.min_bands}").select("doc_id")
    return (
        assignments.join(candidates, "doc_id", "left_semi")
        .select("group", "doc_id")
        .distinct()
    )


def _join_on_group(
    members: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    return salted_join(members, groups, ["group"], "doc_id", how)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its group, replicating a few pivots to every block to connect them."""
    is_pivot = "doc_id = `group` OR pmod(xxhash64(doc_id, `group`), size) < 4"
    block_ids = f"if({is_pivot}, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    assignments = members.selectExpr("*", f"explode({block_ids}) AS block")
    return assignments.selectExpr(
        "*",
        "xxhash64(`group`, block) AS tile",
        "doc_id AS component",
        "true AS is_probe",
        "true AS is_target",
    )


def _build_final_tiles(
    members: DataFrame, components: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Pair each block of members outside their group's main component with every block of that group."""
    labeled_members = members.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    labeled_members = checkpoint_df(
        labeled_members.withColumn("component", coalesce("component", "doc_id"))
    )
    layouts = _compute_group_layouts(labeled_members)
    large_groups = layouts.where(f"probe_blocks > {_FEW_BLOCKS}")
    if not large_groups.isEmpty():
        linkable_members = _filter_linkable_members(
            _join_on_group(labeled_members, large_groups, "left_semi"), rule
        )
        labeled_members = checkpoint_df(
            _join_on_group(labeled_members, large_groups, "left_anti").unionByName(
                linkable_members
            )
        )
        layouts = _compute_group_layouts(labeled_members)
    with_layout = _join_on_group(labeled_members, layouts)
    target_tiles = """transform(sequence(0, probe_blocks - 1), block -> named_struct(
        'tile', xxhash64(`group`, block, pmod(xxhash64(doc_id), blocks)), 'is_probe', false))"""
    probe_tiles = """transform(sequence(0, blocks - 1), block -> named_struct(
        'tile', xxhash64(`group`, pmod(xxhash64(doc_id), probe_blocks), block), 'is_probe', true))"""
    assignments = with_layout.selectExpr(
        "*",
        f"inline(concat({target_tiles}, if(component = main, array(), {probe_tiles})))",
    )
    return assignments.selectExpr("*", "NOT is_probe AS is_target")


def _compute_group_layouts(labeled_members: DataFrame) -> DataFrame:
    """Return each multi-component group's ``main`` component, and block counts for the rest and the whole group."""
    weights = labeled_members.groupBy("group", "component").agg(
        expr(f"{_WEIGHT} AS weight")
    )
    layouts = weights.groupBy("group").agg(
        expr("max_by(component, struct(weight, component)) AS main"),
        expr(f"ceil((sum(weight) - max(weight)) / {_BLOCK_WEIGHT}) AS probe_blocks"),
        expr(f"ceil(sum(weight) / {_BLOCK_WEIGHT}) AS blocks"),
    )
    return checkpoint_df(layouts.where("probe_blocks > 0"))


def _filter_linkable_members(
    labeled_members: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components in their group to form a link.

    Two linked sets must each share at least a ``threshold`` fraction of their shingles. Documents that only have
    a template in common fall below this bound and are pruned without a pairwise comparison.
    """

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], rule.shingle_words)
            shingles = Ragged(
                shingle_sets.values.view(np.int64), shingle_sets.offsets
            ).to_lists()
            yield batch.drop_columns("text").append_column("shingles", shingles)

    doc_shingles = (
        labeled_members.select("group", "doc_id", "component", "text")
        .mapInArrow(
            with_shingles,
            "`group` bigint, doc_id bigint, component bigint, shingles array<bigint>",
        )
        .selectExpr("* EXCEPT (shingles)", "explode(shingles) AS shingle")
    )
    shingle_flags = doc_shingles.groupBy("group", "shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    shared_shingles = salted_join(
        doc_shingles,
        checkpoint_df(shingle_flags.where("is_shared")),
        ["group", "shingle"],
        "doc_id",
        "left_semi",
    )
    with_counts = labeled_members.join(
        shared_shingles.groupBy("group", "doc_id").count(), ["group", "doc_id"]
    )
    threshold = rule.exact_threshold
    return with_counts.where(
        f"count * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    ).drop("count")


def _find_links(tiles: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, rule)

    partitioned = repartition_by_keys(
        tiles.select("tile", "component", "is_probe", "is_target", "registers", "text"),
        "tile",
    )
    return partitioned.groupBy("tile").applyInArrow(
        find_tile_links, "node bigint, component bigint"
    )


def _find_spanning_links(tile: pa.Table, rule: NearDuplicateConfig) -> pa.Table:
    """Compare probes with targets they are not yet connected to, and return one link per merged component."""
    shingle_sets = compute_shingle_sets(
        tile["text"].combine_chunks(), rule.shingle_words
    )
    shingles, shingle_ids = np.unique(shingle_sets.values, return_inverse=True)
    shingle_sets, sizes, in_probe = (
        Ragged(shingle_ids, shingle_sets.offsets),
        shingle_sets.lengths(),
        np.zeros(len(shingles), bool),
    )
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), REGISTER
    ).reshape(len(tile), -1)
    threshold = rule.exact_threshold

    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    is_pending = tile["is_target"].to_numpy() & (sizes > 0)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy() & (sizes > 0)):
        is_pending[probe] = False
        targets = np.flatnonzero(is_pending & (labels != labels[probe]))
        if not len(targets):
            continue
        likelihood = JaccardLikelihood(
            registers[probe], sizes[probe], registers[targets], sizes[targets]
        )
        targets = targets[likelihood.may_reach(rule.threshold)]
        candidates = shingle_sets.take(targets)
        in_probe[shingle_sets[probe]] = True
        intersection_sizes = np.add.reduceat(
            in_probe[candidates.values], candidates.offsets[:-1], dtype=np.int64
        )
        in_probe[shingle_sets[probe]] = False
        matches = targets[
            intersection_sizes * threshold.denominator
            >= (sizes[probe] + sizes[targets] - intersection_sizes)
            * threshold.numerator
        ]
        merged_labels = labels[np.append(matches, probe)]
        labels[np.isin(labels, merged_labels)] = merged_labels.min()

    _, first_indices = np.unique(initial_labels, return_index=True)
    changed = first_indices[initial_labels[first_indices] != labels[first_indices]]
    return pa.table({"node": initial_labels[changed], "component": labels[changed]})
