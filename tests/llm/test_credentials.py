"""Tests for secret scanning. All keys, passwords and addresses in this file are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from gridseries.llm.credentials import Detector, find_credentials
from gridseries.llm.jobs import document_secrets
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents

ACCESS = "AKIA" + "EXAMPLE0" * 2
BARE_KEY = "madeUp0123456789/abcdefghijklMNOPQRSTUVW"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_high_confidence_spans(text: str) -> list[str]:
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def collect_findings(spark, texts: list[str]) -> dict[str, list[tuple]]:
    findings = {text: [] for text in texts}
    for row in (
        find_credentials(documents(spark, texts), reach=40).orderBy("start").collect()
    ):
        findings[texts[row.doc_id]].append(
            (row.kind, texts[row.doc_id][row.start : row.end], row.is_linked)
        )
    return findings


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"😀 {ACCESS} and {BARE_KEY}": [
            ("access", ACCESS, True),
            ("bare_key", BARE_KEY, True),
        ],
        f"{ACCESS}{' ' * 40}{BARE_KEY}": [
            ("access", ACCESS, True),
            ("bare_key", BARE_KEY, True),
        ],
        f"{ACCESS}{' ' * 41}{BARE_KEY}": [("access", ACCESS, False)],
        f"{ACCESS}\r\n \r\n{BARE_KEY}": [("access", ACCESS, False)],
        f"{BARE_KEY} {BARE_KEY} password=abc": [],
        "user=ann host=db.example": [],
        "user=ann\npassword=abc": [
            ("account", "user=ann", True),
            ("short_assign", "password=abc", True),
        ],
        "redis://db.example/0, Token: abcdef": [
            ("service_url", "redis://db.example/0", True),
            ("assign", "Token: abcdef", True),
        ],
        f"client_id: {BARE_KEY[:16] + BARE_KEY[17:]}": [],
        f"{'ab' * 200} login=me": [
            ("hex", "ab" * 200, True),
            ("account", "login=me", True),
        ],
    }
    assert collect_findings(spark, list(cases)) == cases


def test_links_url_credentials_and_bearer_tokens_to_endpoints(spark):
    cases = {
        "https://ann:madeUp%21@git.example:8443/repo": [
            ("url_user", "ann", True),
            ("url_password", "madeUp%21", True),
            ("url_host", "git.example:8443", True),
        ],
        "redis://:madeUp@db.example.": [
            ("url_password", "madeUp", True),
            ("url_host", "db.example", True),
        ],
        "https://ann:****@git.example https://ann:${PASS}@git.example https://git.example:80/a@b": [],
        "Bearer madeUp0123456789 https://api.example/v1": [
            ("bearer", "Bearer madeUp0123456789", True),
            ("service_url", "https://api.example/v1", True),
        ],
        "Bearer madeUp0123456789": [],
        "bearer responsibilities https://api.example/v1": [],
    }
    assert collect_findings(spark, list(cases)) == cases


def test_document_secrets_matches_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "PassWord",
        "token",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "abc",
        "0123456789ab",
        "AKIA",
    ]
    texts = [
        "".join(rng.choices([*fragments, "EXAMPLE0", "user"], k=rng.randint(0, 120)))
        for _ in range(400)
    ]
    texts += [
        None,
        "é" * 500_000 + "token=abcdef",
        "f" * 500_000,
        "user=me token=abcdef " * 5000,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    actual = collect_by_id(
        document_secrets(spark, tmp_path),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    for doc_id, text in enumerate(texts):
        expected_spans, (*counts, digest, actual_spans) = (
            find_high_confidence_spans(text or ""),
            actual[doc_id],
        )
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in actual_spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == expected_spans


def test_linking_matches_brute_force_pairwise_comparison(spark):
    detectors = [
        Detector("key", "secret", "S+"),
        Detector("weak_key", "secret", "[wi]*w", is_weak=True),
        Detector("user", "identifier", "i+", is_weak=True),
        Detector("host", "endpoint", "e+", is_weak=True),
    ]
    rng, max_gap, expected = random.Random(1), 5, []
    fragments = [
        *"Swie",
        "S" * 17,
        "e" * 12,
        "\n",
        "\n \n",
        "😀",
        "..",
        "....",
        "......",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    for doc_id, text in enumerate(texts):
        matches = [
            (detector, *match.span())
            for detector in detectors
            for match in re.finditer(detector.pattern, text)
        ]
        for detector, start, end in matches:
            candidate_spans = [
                (a, b)
                for other, a, b in matches
                if (other.role == "secret") != (detector.role == "secret")
            ]
            gaps = [
                text[end:a] if a >= end else text[b:start]
                for a, b in candidate_spans
                if a >= end or b <= start
            ]
            is_linked = any(
                len(gap) <= max_gap and not re.search(r"\n *\n", gap) for gap in gaps
            )
            expected += [
                (doc_id, detector.kind, detector.role, start, end, is_linked)
            ] * (is_linked or not detector.is_weak)
    assert sorted(
        collect_sorted_rows(
            find_credentials(documents(spark, texts), max_gap, detectors)
        )
    ) == sorted(expected)


def test_ignores_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [f"a {ACCESS}"] * 3, [1, 1, None])
    assert collect_sorted_rows(find_credentials(docs)) == [
        (1, "access", "identifier", 2, 22, False)
    ]


def test_empty_input_returns_no_findings(spark):
    assert find_credentials(documents(spark, [])).isEmpty()
