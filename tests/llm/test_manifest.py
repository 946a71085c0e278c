"""Tests for the Merkle manifest against a pure-Python reference tree."""

import random
import zlib
from hashlib import sha256
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridseries.llm.jobs import document_manifest
from gridseries.llm.manifest import (
    NODE_KEY_COLUMNS,
    TOP_TREE,
    Manifest,
    TreeLayout,
    folded,
    leaf_digest,
    concat_sibling_digests,
)
from gridseries.sources.output import create_small_dataframe
from tests.helpers import read_table, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

LEAF_SCHEMA = "id bigint, `the.group` string, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*values: object) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root digest and each leaf's proof path of (left, right) sibling digests per level."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        children = list(batched(nodes, fanout))
        for path, (parent, slot) in zip(
            paths, (divmod(pos, fanout) for pos in positions)
        ):
            path.append(
                (
                    "".join(children[parent][:slot]),
                    "".join(children[parent][slot + 1 :]),
                )
            )
        nodes, positions = [digest(*siblings) for siblings in children], [
            pos // fanout for pos in positions
        ]
    return nodes[0], paths


def brute_force(leaves: list[tuple], fanout: int = 8) -> list[tuple]:
    """Return the expected (key, leaf, subroot, root, path) for each (key, group, leaf) row."""
    groups = sorted(
        {group for _, group, _ in leaves},
        key=lambda group: (group is not None, (group or "").encode()),
    )
    sorted_leaves = sorted(leaves, key=lambda row: (row[0] is not None, row[0], row[2]))
    grouped_leaves = [
        [(key, leaf) for key, leaf_group, leaf in sorted_leaves if leaf_group == group]
        for group in groups
    ]
    subtrees = [
        build_merkle_tree([leaf for _, leaf in members], fanout)
        for members in grouped_leaves
    ]
    root, top_paths = build_merkle_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (key, leaf, subroot, root, path + top_path)
        for members, (subroot, paths), top_path in zip(
            grouped_leaves, subtrees, top_paths
        )
        for (key, leaf), path in zip(members, paths)
    ]


def fold(node: str, path: list[tuple[str, str]]) -> str:
    for left, right in path:
        node = digest(left, node, right)
    return node


def make_leaves(group_sizes: dict[str | None, int]) -> list[tuple]:
    groups = [group for group, size in group_sizes.items() for _ in range(size)]
    keys = random.Random(1).sample(range(-1000, 1000), len(groups))
    return [(key, group, hash_leaf(key, group)) for key, group in zip(keys, groups)]


def build(spark, leaves: list[tuple], shape: TreeLayout) -> Manifest:
    return Manifest.build(
        with_conflicting_columns(create_small_dataframe(spark, leaves, LEAF_SCHEMA)),
        "id",
        "the.group",
        shape,
    )


@pytest.mark.parametrize("shape", [TreeLayout(), TreeLayout(8, 1), TreeLayout(3, 2)])
def test_proofs_are_independent_of_block_layout(spark, shape):
    group_sizes = {None: 9, "": 1, "a": 64, "B": 65, "é": 600, "￿": 8, "😀": 2} | {
        f"g{n}": 1 for n in range(6)
    }
    leaves = make_leaves(group_sizes)
    columns = (
        "key",
        "leaf",
        "subroot",
        "root",
        concat_sibling_digests("path"),
        folded("leaf", "path"),
    )
    expected = [
        (*row, "".join(map("".join, path)), row[-1])
        for *row, path in brute_force(leaves, shape.fanout)
    ]
    assert collect_sorted_rows(
        build(spark, leaves, shape).proofs().selectExpr(*columns)
    ) == sorted(expected)


def test_version_matches_rebuilt_tree_and_copies_only_one_path(spark):
    leaves = make_leaves({"a": 30, "b": 1, None: 4, "c": 2})
    shape = TreeLayout(3, 2)
    manifest = build(spark, leaves, shape)
    edits = [(leaves[index][2], digest("changed", str(index))) for index in (7, 30, 7)]
    edits += [(digest("unknown"), digest("changed")), (leaves[0][2], None)]
    versions_df = manifest.versions(
        create_small_dataframe(spark, edits, "leaf string, new_leaf string")
    )
    assert versions_df.count() == 2
    for index, (_, new_leaf), num_ancestors in zip((7, 30), edits, (4 + 2, 2)):
        key, group, _ = leaves[index]
        rebuilt = build(
            spark,
            [*leaves[:index], (key, group, new_leaf), *leaves[index + 1 :]],
            shape,
        )
        version_df = versions_df.where(f"key = {key}")
        nodes_df = manifest.nodes_of(version_df)
        expected_df = rebuilt.nodes.where(f"tree != '{TOP_TREE}' OR level > 0")
        assert collect_sorted_rows(
            nodes_df.select(*NODE_KEY_COLUMNS, "digest")
        ) == collect_sorted_rows(expected_df)
        assert nodes_df.where("NOT is_shared").count() == 1 + num_ancestors
        assert (
            version_df.first().root
            == rebuilt.proofs().first().root
            != manifest.proofs().first().root
        )


@pytest.mark.parametrize("corpus", ["sample and odd rows", "one row", "no rows"])
def test_tamper_check_flags_exactly_the_modified_texts(
    spark, small_dir, tmp_path, corpus
):
    sample = read_table(small_dir, "documents")
    edge_cases = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate([None, "", "ÄB ß", "Xy " * 300_000] * 6, 1)
    ]
    edge_cases += [
        {"doc_id": 9, "text": text, "lang": "en"} for text in ("A", "A", "B")
    ] + [{"text": "No id"}]
    rows = {
        "sample and odd rows": sample.to_pylist() + edge_cases,
        "one row": edge_cases[:1],
        "no rows": [],
    }[corpus]
    table = pa.Table.from_pylist(rows, sample.schema)
    pq.write_table(
        table.append_column("leaf", pa.nulls(len(rows), pa.string())),
        tmp_path / "documents.parquet",
    )

    leaves = []
    leaves_to_verify = {}
    lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    for row in table.to_pylist():
        fields, text = [
            row[name] for name in ("doc_id", "source", "lang", "n_chars")
        ], row["text"]
        is_tampered = (
            text
            and row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0
        )
        leaves.append((row["doc_id"], row["lang"], hash_leaf(*fields, text)))
        leaves_to_verify[leaves[-1][2]] = hash_leaf(
            *fields, text.translate(lowercase_map) if is_tampered else text
        )
    expected = [
        (
            key,
            leaf,
            subroot,
            root,
            digest(*map("".join, path)),
            fold(leaves_to_verify[leaf], path),
            leaves_to_verify[leaf] == leaf,
        )
        for key, leaf, subroot, root, path in (brute_force(leaves) if leaves else [])
    ]
    assert sorted(
        map(tuple, document_manifest(spark, tmp_path).collect()), key=str
    ) == sorted(expected, key=str)


def test_leaf_digest_encodes_field_boundaries_unambiguously(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "-"),
        ("-", None),
        ("", None),
        (None, ""),
        ("é", "1:a"),
    ]
    digests_df = create_small_dataframe(spark, pairs, "a string, b string").selectExpr(
        leaf_digest(["a", "b"])
    )
    assert len(set(collect_sorted_rows(digests_df))) == len(
        pairs
    ) and collect_sorted_rows(digests_df) == sorted((hash_leaf(*p),) for p in pairs)
