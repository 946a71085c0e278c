"""Tests for line deduplication against a brute-force, all-pairs edit distance reference."""

import random

import pytest

from gridseries.llm import lines
from gridseries.llm.edit_distance import bigram_parity, is_within_edits
from gridseries.llm.lines import LineMatchConfig, drop_repeated_lines
from gridseries.llm.rare_segments import rebucket_by_rare_segments
from gridseries.sources.output import create_small_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, words

RESULT_COLUMNS = ("text", "n_lines", "n_repeated", "n_similar")


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force(texts: list[str], config: LineMatchConfig) -> dict[int, tuple]:
    def is_similar(a: str, b: str) -> bool:
        allowed_edits = min(
            config.max_edits, max(len(a), len(b)) // config.chars_per_edit
        )
        return (
            abs(len(a) - len(b)) <= allowed_edits
            and edit_distance(a, b) <= allowed_edits
        )

    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        statuses = []
        for line in text.split("\n"):
            statuses.append(
                "repeated"
                if line in seen
                else "similar" if any(is_similar(line, s) for s in seen) else "kept"
            )
            seen.add(line)
        deduped_text = "\n".join(
            line for line, status in zip(text.split("\n"), statuses) if status == "kept"
        )
        results[doc_id] = (
            deduped_text,
            len(statuses),
            statuses.count("repeated"),
            statuses.count("similar"),
        )
    return results


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    base_texts = [
        "".join(
            rng.choices("ab😀"[: rng.randint(1, 3)], k=rng.choice([0, 1, 3, 9, 90]))
        )
        for _ in range(1500)
    ]
    pairs_df = create_small_dataframe(
        spark,
        [
            (a, apply_random_edits(rng, a, rng.randint(0, limit + 3)))
            for a in base_texts
        ],
        "a string, b string",
    )
    assert pairs_df.where(
        f"NOT {is_within_edits('a', 'b', limit)} <=> (levenshtein(a, b) <= {limit})"
    ).isEmpty()
    assert pairs_df.where(
        f"bit_count({bigram_parity('a')} ^ {bigram_parity('b')}) > 4 * levenshtein(a, b)"
    ).isEmpty()


@pytest.mark.parametrize(
    "few_parts", [1, 1000], ids=["by rare segments", "part by part"]
)
@pytest.mark.parametrize(
    "match", [LineMatchConfig(), LineMatchConfig(max_edits=3, chars_per_edit=9)]
)
def test_finds_all_similar_lines_in_split_buckets(spark, monkeypatch, match, few_parts):
    monkeypatch.setattr(lines, "_PART", 4)
    monkeypatch.setattr(lines, "_FEW_PARTS", few_parts)
    rng = random.Random(3)
    base_lines = [
        "_".join(words(rng, 9))[:length]
        for length in (8, 11, 12, 15, 16, 22, 23, 24, 31, 32, 39)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
            for _ in range(6)
        )
        for _ in range(60)
    ]
    expected = brute_force(texts, match)
    assert sum(result[3] for result in expected.values()) > 50
    assert (
        collect_by_id(
            drop_repeated_lines(documents(spark, texts), match), *RESULT_COLUMNS
        )
        == expected
    )


def test_rebucketing_pairs_templated_near_duplicates_with_few_false_positives(spark):
    rng = random.Random(4)
    originals = [
        f"Posted by {' '.join(words(rng, 4))} in the general forum" for _ in range(1500)
    ]
    texts = originals + [apply_random_edits(rng, line, 2) for line in originals]
    entries_df = documents(spark, texts).selectExpr(
        "0L AS bucket",
        "doc_id",
        "0 AS line_no",
        "text AS line",
        "length(text) AS length",
    )
    probe_df, other_df = rebucket_by_rare_segments(
        entries_df.where("doc_id >= 1500"), entries_df, max_edits=2, part_size=16
    )
    candidates_df = (
        probe_df.alias("probe")
        .join(other_df.alias("other"), ["bucket", "part"])
        .select("probe.doc_id", "other.doc_id")
    )
    pairs = [tuple(pair) for pair in candidates_df.collect()]
    assert set(pairs) >= {(1500 + doc_id, doc_id) for doc_id in range(1500)}
    assert len(pairs) < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    line = "a line that is long enough to be compared"
    long_line = "xy" * 100_000
    texts = [
        None,
        "",
        f"{line}\r\n\n  \nend",
        f"  {line}\n\nown\nown",
        long_line,
        long_line + "z",
        "twice",
        "twice",
        "no id",
    ]
    docs = documents(spark, texts, [1, 2, -5, 2**62, 7, 8, 9, 9, None])
    deduped_df = drop_repeated_lines(docs.selectExpr("*", "0 AS n_lines"))
    assert deduped_df.columns == [*docs.columns, *RESULT_COLUMNS[1:]]
    assert collect_sorted_rows(deduped_df.select("doc_id", *RESULT_COLUMNS)) == [
        (-5, texts[2], 2, 0, 0),
        (1, None, 0, 0, 0),
        (2, "", 0, 0, 0),
        (7, long_line, 1, 0, 0),
        (8, "", 1, 0, 1),
        *[(9, "twice", 1, 0, 0)] * 2,
        (2**62, "\nown", 3, 2, 0),
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_edit_threshold_scales_with_line_length(spark):
    originals = [
        "All rights reserved.",
        "abcdefghijklmnopqrstuvwx",
        "Chapter 1",
        "Terms of service",
    ]
    variants = [
        "All rights reserved",
        "abcdefghijklmnopqrstuv",
        "Chapter 2",
        "Terms of servicing",
    ]
    actual = collect_by_id(
        drop_repeated_lines(
            documents(spark, ["\n".join(originals), "\n".join(variants)])
        ),
        "text",
    )
    assert actual == {0: "\n".join(originals), 1: "\n".join(variants[2:])}


def test_rejects_config_that_allows_empty_segments():
    with pytest.raises(ValueError, match="chars_per_edit"):
        LineMatchConfig(max_edits=2, chars_per_edit=7)
