"""Tests for near-duplicate clustering against an all-pairs comparison of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridseries.llm import near_duplicates as module
from gridseries.llm.batches import Ragged, mix64
from gridseries.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from gridseries.llm.set_sketch import JaccardLikelihood, merge, compute_sketches
from gridseries.llm.shingles import compute_shingle_sets
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import collect_by_id, components, documents, words


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force(texts: list[str], shingle_size: int) -> dict[int, tuple]:
    sets = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return {
        doc_id: (len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in components(range(len(sets)), edges).items()
    }


def sketches_of(*sets: np.ndarray) -> np.ndarray:
    return compute_sketches(
        Ragged.of_lengths(
            mix64(np.concatenate(sets).astype(np.uint64)), list(map(len, sets))
        ),
        240,
    )


@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0"), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashes_match_iff_words_match(texts, shingle_size):
    hashed = [
        set(row.tolist())
        for row in compute_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    ]
    unhashed = [shingles(text, shingle_size) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


def test_merged_sketches_equal_sketch_of_union():
    a, b, union, empty = sketches_of(
        np.arange(3), np.arange(2, 5000), np.arange(5000), np.arange(0)
    )
    assert np.array_equal(merge(a, b), union) and np.array_equal(merge(a, empty), a)


@pytest.mark.parametrize(
    ("own", "shared", "other"),
    [(50, 400, 50), (0, 4, 1), (100, 400, 0), (300, 300, 400)],
)
def test_jaccard_estimate_is_unbiased_with_no_false_negatives(own, shared, other):
    similarity = shared / (own + shared + other)
    estimates = []
    candidate_flags = []
    for start in range(0, 200_000, 1000):
        a, b = sketches_of(
            start + np.arange(own + shared), start + own + np.arange(shared + other)
        )
        likelihood = JaccardLikelihood(
            a, own + shared, b[None], np.array([shared + other])
        )
        estimates += likelihood.estimate().tolist()
        candidate_flags += likelihood.may_reach(0.8).tolist()
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert set(candidate_flags) == {similarity >= 0.8}


@pytest.mark.parametrize(
    ("size", "most_edits", "few_blocks"), [(2, 9, 0), (5, 4, 1000)]
)
def test_clusters_are_exact_when_group_spans_many_blocks(
    spark, monkeypatch, size, most_edits, few_blocks
):
    monkeypatch.setattr(module, "_FEW_BLOCKS", few_blocks)
    monkeypatch.setattr(module, "_FIRST_BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(module, "_BLOCK_WEIGHT", 12000)
    rng = random.Random(size)
    variants = [words(rng, 100)]
    for _ in range(200):
        variant = list(rng.choice([variants[0], rng.choice(variants)]))
        for pos in rng.sample(range(100), rng.randint(0, most_edits)):
            [variant[pos]] = words(rng, 1)
        variants.append(variant)
    texts = [
        " ".join(tokens) for tokens in variants + [words(rng, 30) for _ in range(30)]
    ]
    rng.shuffle(texts)
    expected = brute_force(texts, size)
    assert 40 < len({root for _, root, _ in expected.values()}) < 200
    result_df = find_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(shingle_words=size)
    )
    assert collect_by_id(result_df, "n_shingles", "component_id", "kept") == expected


def test_count_filter_prunes_documents_sharing_only_a_template(spark):
    template = [f"t{pos}" for pos in range(80)]
    texts = [
        " ".join(template + [f"{doc_id}_{pos}" for pos in range(20 + (doc_id > 1))])
        for doc_id in range(40)
    ]
    texts += [f"{texts[2]} more", f"{texts[3]} more"]
    members_df = documents(spark, texts).selectExpr(
        "0L AS `group`",
        "doc_id",
        "if(doc_id = 41, 3, doc_id) AS component",
        "size(split(text, ' ')) AS n_shingles",
        "text",
    )
    # Documents 0 and 1 share exactly the threshold fraction of their shingles; 41 is already in the same component as 3.
    assert {
        row.doc_id
        for row in module._filter_linkable_members(
            members_df, NearDuplicateConfig(shingle_words=1)
        ).collect()
    } == {0, 1, 2, 40}


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(random.Random(0), 100_000))
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one ",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b c d",
        long_text,
        long_text + " x",
    ]
    docs = documents(spark, [*texts, "one", "one"], [*range(len(texts)), 5, None])
    expected = [(doc_id, *result) for doc_id, result in brute_force(texts, 2).items()]
    assert collect_sorted_rows(
        find_near_duplicates(docs, NearDuplicateConfig(shingle_words=2))
    ) == sorted([*expected, expected[5]])
    assert expected[9] == (9, 5, 8, False)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
