"""A dataset manifest stored as a persistent Merkle tree with structural sharing (Driscoll et al. 1989).

Each group of rows has its own subtree, and a top tree over their subroots produces the root. Trees are built in
tiers of aligned blocks. A block holds consecutive nodes and its size is a power of the fanout, so it contains all
their ancestors up to one block root. Block roots form the next tier. No step collects more than one block.

A node is keyed by its ``tree``, its ``level`` above that tree's leaves and its ``position`` in the level.
A *path* lists a node's ancestors bottom-up, each with the sibling digests ``left`` and ``right`` of the child.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridseries.functions.sql import literal, quote
from gridseries.llm.prefix_sums import group_key, with_prefix_sums
from gridseries.llm.tables import let, checkpoint_df
from gridseries.operators.columns import require_columns, union_by_name

TOP_TREE = "crown"
NODE_KEY_COLUMNS = ["tree", "level", "position"]

_EMPTY_PATH = "cast(array() AS array<struct<tree: string, level: int, position: bigint, left: string, right: string>>)"


def leaf_digest(fields: Sequence[str]) -> str:
    """Build SQL for the SHA-256 of the given expressions, each encoded as ``byte count:value``, or ``-`` if null."""
    encoded_fields = (
        let("f", f"string({field})", "coalesce(concat(octet_length(f), ':', f), '-')")
        for field in fields
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def folded(leaf: str, path: str) -> str:
    """Build SQL that computes the root from a leaf and its path. A valid proof yields the published root."""
    return f"aggregate({path}, {leaf}, (child, step) -> sha2(concat(step.left, child, step.right), 256))"


def concat_sibling_digests(path: str) -> str:
    """Build SQL that concatenates a path's sibling digests, level by level and from left to right."""
    return f"concat_ws('', transform({path}, step -> step.left || step.right))"


@dataclass(frozen=True)
class TreeLayout:
    """Layout settings for a Merkle tree.

    Attributes:
        fanout: Number of consecutive nodes hashed into one parent. The last parent in a level may have fewer.
        block_levels: Number of levels per block. Controls the work per task without affecting any digest.
    """

    fanout: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError("fanout must be at least 2 and block_levels at least 1")

    @property
    def block_size(self) -> int:
        """The number of nodes at the bottom level of a full block."""
        return self.fanout**self.block_levels


@dataclass(frozen=True)
class Manifest:
    """The original version of the Merkle tree.

    Attributes:
        shape: The tree layout.
        leaves: Each row's ``key`` and ``leaf``, with its ``tree`` and ``position``.
        nodes: The key columns and ``digest`` of every node. Each subroot also appears as a leaf of the top tree.
        blocks: The lowest tier. A block has its ``levels``, its ``subroot``, the ``root`` and the path ``above`` it.
    """

    shape: TreeLayout
    leaves: DataFrame
    nodes: DataFrame
    blocks: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, key: str, group: str, layout: TreeLayout = TreeLayout()
    ) -> "Manifest":
        """Build the tree from a ``leaf`` column (see :func:`leaf_digest`). ``df`` should be cheap to read twice.

        Leaves are sorted by key within a group, and groups by their UTF-8 bytes, both ascending with nulls first.
        Rows with duplicate keys each become a leaf, ordered by digest. A single node is its own root. Rows with
        a null leaf and extra columns are ignored. Empty input produces a tree with no nodes.
        """
        require_columns(df, (key, group, "leaf"), "the leaves")
        leaf_rows = df.selectExpr(
            f"{group_key(quote(group))} AS tree",
            f"{quote(key)} AS key",
            "leaf AS digest",
        )
        leaves = _with_node_positions(leaf_rows.where("digest IS NOT NULL"))
        tiers = _build_tiers(leaves, layout)
        subroots = _get_block_roots(tiers[-1], layout).selectExpr(
            f"{literal(TOP_TREE)} AS tree", "tree AS key", "digest"
        )
        top_tree_tiers = _build_tiers(_with_node_positions(subroots), layout)

        root_block = top_tree_tiers[-1].selectExpr(
            "*", f"{_EMPTY_PATH} AS above", "element_at(levels, -1)[0] AS root"
        )
        top_tree_leaves = _explode_block_leaves(
            _propagate_paths(root_block, top_tree_tiers[:-1], layout, ["root"]),
            layout,
            ["root"],
        )
        subroot_paths = top_tree_leaves.selectExpr(
            "key AS tree", "path AS above", "digest AS subroot", "root"
        )
        blocks = _propagate_paths(
            tiers[-1].join(subroot_paths, "tree"),
            tiers[:-1],
            layout,
            ["subroot", "root"],
        )
        nodes = union_by_name(
            _get_tier_nodes(tier, layout) for tier in (*tiers, *top_tree_tiers)
        )
        return cls(
            layout,
            leaves.selectExpr("tree", "position", "key", "digest AS leaf"),
            nodes,
            checkpoint_df(blocks),
        )

    def proofs(self) -> DataFrame:
        """Return every leaf with its inclusion proof: ``path``, ``subroot`` and ``root``."""
        return _explode_block_leaves(
            self.blocks, self.shape, ["subroot", "root"]
        ).withColumnRenamed("digest", "leaf")

    def versions(self, edits: DataFrame) -> DataFrame:
        """Create one tree version for each leaf matched by a (``leaf``, ``new_leaf``) row in ``edits``.

        A version has the leaf's ``tree``, ``position`` and ``key``, its own ``root``, and ``copies``: the new
        leaf and its ancestors. All other nodes are shared with the original. Path copying starts inside the
        leaf's block and continues along the path above it. Each version stays in its own row, so versions are
        never grouped on a common ancestor. Edits are deduplicated, and those with an unknown ``leaf``
        or a null ``new_leaf`` are ignored.
        """
        distinct_edits = edits.select("leaf", "new_leaf").dropna().distinct()
        edited_leaves = self.leaves.join(distinct_edits, "leaf").withColumn(
            "block", expr(f"position div {self.shape.block_size}")
        )
        block_path = _path_in_block(
            f"int(position % {self.shape.block_size})", self.shape
        )
        new_leaf = "array(named_struct('tree', tree, 'level', 0, 'position', position, 'digest', new_leaf))"
        with_blocks = edited_leaves.join(
            self.blocks.select("tree", "block", "base", "levels", "above"),
            ["tree", "block"],
        )
        with_copies = with_blocks.withColumn(
            "copies",
            expr(
                _append_ancestor_copies(
                    _append_ancestor_copies(new_leaf, block_path), "above"
                )
            ),
        )
        return with_copies.selectExpr(
            "tree", "position", "key", "copies", "element_at(copies, -1).digest AS root"
        )

    def nodes_of(self, version: DataFrame) -> DataFrame:
        """Return all nodes for one row of :meth:`versions`, with ``is_shared`` marking those from the original.

        Leaves of the top tree are excluded because they duplicate the subroots.
        """
        copied_nodes = version.selectExpr("inline(copies)").withColumnRenamed(
            "digest", "copy"
        )
        joined = self.nodes.where(f"tree != {literal(TOP_TREE)} OR level > 0").join(
            copied_nodes, NODE_KEY_COLUMNS, "left"
        )
        return joined.selectExpr(
            *NODE_KEY_COLUMNS,
            "coalesce(copy, digest) AS digest",
            "copy IS NULL AS is_shared",
        )


def _with_node_positions(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` in its tree, and the ``width`` of its level."""
    indexed = with_prefix_sums(nodes, "tree", ["key", "digest"], "1L")
    return checkpoint_df(
        indexed.withColumnsRenamed({"before": "position", "total": "width"})
    )


def _build_tiers(leaves: DataFrame, layout: TreeLayout) -> list[DataFrame]:
    """Build tiers of blocks bottom-up until every tree is reduced to a single block."""
    max_width = leaves.agg(F.max("width")).first()[0] or 0
    tiers = [_build_blocks(leaves, layout, base=0)]
    while layout.block_size ** len(tiers) < max_width:
        tiers.append(
            _build_blocks(
                _get_block_roots(tiers[-1], layout),
                layout,
                base=len(tiers) * layout.block_levels,
            )
        )
    return tiers


def _build_blocks(nodes: DataFrame, layout: TreeLayout, base: int) -> DataFrame:
    """Group the nodes at level ``base`` into blocks, and hash ``levels`` up to the root of the block or its tree."""
    block = expr(f"position div {layout.block_size} AS block")
    members = expr("sort_array(collect_list(struct(position, key, digest))) AS members")
    slice_starts = f"sequence(1, size(below), {layout.fanout})"
    parent_digests = f"transform({slice_starts}, start -> sha2(concat_ws('', slice(below, start, {layout.fanout})), 256))"
    spans = literal([layout.fanout**level for level in range(layout.block_levels)])
    levels = f"""aggregate(filter({spans}, span -> span < width), array(members.digest),
        (levels, span) -> array_append(levels, {let("below", "element_at(levels, -1)", parent_digests)}))"""
    grouped = nodes.groupBy("tree", "width", block).agg(members)
    columns = [f"{base} AS base", "members.key AS keys", f"{levels} AS levels"]
    return checkpoint_df(grouped.selectExpr("tree", "width", "block", *columns))


def _get_block_roots(blocks: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return the root of each block as a node of the next tier."""
    width = f"(width - 1) div {layout.block_size} + 1 AS width"
    digest = "element_at(levels, -1)[0] AS digest"
    return blocks.selectExpr("tree", "block AS position", "block AS key", width, digest)


def _propagate_paths(
    top_tier: DataFrame,
    lower_tiers: Sequence[DataFrame],
    layout: TreeLayout,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Propagate the ``above`` path down through the tiers, one row per block, and return the lowest tier."""
    blocks = top_tier
    for tier in reversed(lower_tiers):
        block_paths = _explode_block_leaves(
            blocks, layout, passthrough_columns
        ).selectExpr("tree", "position AS block", "path AS above", *passthrough_columns)
        blocks = tier.join(block_paths, ["tree", "block"])
    return blocks


def _explode_block_leaves(
    blocks: DataFrame, layout: TreeLayout, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode blocks into their bottom-level nodes, each with its full ``path``."""
    return blocks.selectExpr("*", "posexplode(keys) AS (slot, key)").selectExpr(
        "tree",
        f"block * {layout.block_size} + slot AS position",
        "key",
        "levels[0][slot] AS digest",
        f"concat({_path_in_block('slot', layout)}, above) AS path",
        *passthrough_columns,
    )


def _path_in_block(slot: str, layout: TreeLayout) -> str:
    spans = literal([layout.fanout**level for level in range(layout.block_levels + 1)])
    left_count = f"(child % {layout.fanout})"
    step = f"""named_struct(
        'tree', tree,
        'level', base + level + 1,
        'position', (block * {layout.block_size} + {slot}) div {spans}[level + 1],
        'left', concat_ws('', slice(levels[level], child - {left_count} + 1, {left_count})),
        'right', concat_ws('', slice(levels[level], child + 2, {layout.fanout - 1} - {left_count})))"""
    non_root_spans = f"slice({spans}, 1, size(levels) - 1)"
    return f"transform({non_root_spans}, (span, level) -> {let('child', f'int({slot} div span)', step)})"


def _append_ancestor_copies(copies: str, path: str) -> str:
    """Build SQL that extends ``copies`` with a rehashed copy of each ancestor on its last node's ``path``."""
    digest = "sha2(concat(step.left, element_at(made, -1).digest, step.right), 256)"
    node = f"named_struct('tree', step.tree, 'level', step.level, 'position', step.position, 'digest', {digest})"
    return f"aggregate({path}, {copies}, (made, step) -> array_append(made, {node}))"


def _get_tier_nodes(blocks: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return a tier's nodes, excluding those already listed as block roots of the tier below."""
    level_widths = literal(
        [layout.fanout**level for level in range(layout.block_levels, -1, -1)]
    )
    levels = blocks.selectExpr(
        "tree", "block", "base", "posexplode(levels) AS (height, digests)"
    )
    nodes = levels.where("height > 0 OR base = 0").selectExpr(
        "*", "posexplode(digests) AS (slot, digest)"
    )
    position = f"block * {level_widths}[height] + slot AS position"
    return nodes.selectExpr("tree", "base + height AS level", position, "digest")
