"""Tests for language identification: held-out accuracy and ambiguous texts that only metadata can resolve."""

import random

import numpy as np
import pytest

from gridseries.llm.jobs import corpus_languages
from gridseries.llm.language import FusionConfig, identify_languages
from gridseries.llm.language_model import LanguageModel
from gridseries.llm.tables import read_table
from gridseries.llm.web_pages import (
    extract_declared_language,
    extract_host,
    extract_prose,
)
from gridseries.sources.output import create_small_dataframe
from tests.helpers import to_pandas, collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns

# Two symmetric synthetic languages with one word in common.
GERMAN = "abc bca cab"
FRENCH = "xyz yzx zxy"
EITHER = "mmm"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (1, "de", f"{GERMAN} {EITHER}"),
        (2, "fr", f"{FRENCH} {EITHER}"),
        (3, None, "qqq"),
        (4, "de", None),
    ]
    return LanguageModel.fit(
        create_small_dataframe(spark, rows, "doc_id long, lang string, text string")
    )


def test_model_trained_on_small_sample_classifies_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    fitted_model = LanguageModel.fit(docs.where("doc_id % 2 = 0"), 20)
    held_out_df = docs.where("doc_id % 2 = 1")
    actual = to_pandas(
        identify_languages(held_out_df, fitted_model, ("doc_id", "lang"))
    )
    assert (actual["language"] == actual["lang"]).mean() > 0.99 and actual[
        "kept"
    ].mean() > 0.99


def test_posterior_matches_row_by_row_bayes_reference(spark, model):
    rng = random.Random(2)
    config = FusionConfig()
    languages = model.languages
    hosts = ["a.one.com", "b.one.com", "two.com", "a.two.fr", None]
    texts = [GERMAN, FRENCH, EITHER, EITHER, "mm"]
    rows = [
        (n, rng.choice(texts), rng.choice(["de", "fr", None]), rng.choice(hosts))
        for n in range(80)
    ]
    df = create_small_dataframe(
        spark, rows, "doc_id long, text string, declared string, host string"
    )
    scores = collect_by_id(model.score(df), "text_scores")
    likelihoods = np.exp([scores[n] for n, *_ in rows])
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    agreement = [
        text_probs[n, languages.index(declared)]
        for n, _, declared, _ in rows
        if declared
    ]
    reliability = (1 - config.doubt) * (sum(agreement) + 4) / (
        len(agreement) + 5
    ) + config.doubt / 3

    def smooth_prior(parent_prior: np.ndarray, peer_ids: list[int]) -> np.ndarray:
        return (text_probs[peer_ids].sum(axis=0) + config.smoothing * parent_prior) / (
            len(peer_ids) + config.smoothing
        )

    actual = collect_by_id(identify_languages(df, model), "language", "confidence")
    for n, _, declared, host in rows:
        peers = [
            (peer_id, (peer_host or "").split("."))
            for peer_id, _, _, peer_host in rows
            if peer_id != n
        ]
        prior = smooth_prior(np.full(3, 1 / 3), [peer_id for peer_id, _ in peers])
        prior = (prior + [0, 1, 0]) / 2 if host and host.endswith(".fr") else prior
        for depth in (1, 2, 9) if host else ():
            prior = smooth_prior(
                prior,
                [
                    peer_id
                    for peer_id, labels in peers
                    if labels[-depth:] == host.split(".")[-depth:]
                ],
            )
        markup_likelihood = [
            (
                1
                if not declared
                else reliability if code == declared else (1 - reliability) / 2
            )
            for code in languages
        ]
        joint = (
            likelihoods[n]
            * markup_likelihood
            * ((1 - config.doubt) * prior + config.doubt / 3)
        )
        assert actual[n] == (
            languages[joint.argmax()],
            pytest.approx(joint.max() / joint.sum()),
        )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    background = [(GERMAN, "de", "news.one.com"), (FRENCH, "fr", "two.com")] * 60 + [
        (FRENCH, None, "fr.one.com")
    ] * 20
    background += [(GERMAN, None, "three.com")] * 20
    cases = {
        (EITHER, "fr", None): ("fr", True),
        (EITHER, "DE", None): ("de", True),
        (EITHER, None, "unseen.fr"): ("fr", True),
        (EITHER, None, "unseen.at"): ("de", True),
        (EITHER, None, "two.com"): ("fr", True),
        (EITHER, None, "unseen.one.com"): ("de", True),
        (EITHER, None, "fr.one.com"): ("fr", True),
        (EITHER, "xx", None): ("de", False),
        (f"{FRENCH} " * 5, "de", "news.one.com"): ("fr", True),
    }
    rows = [(doc_id, *row) for doc_id, row in enumerate([*cases, *background])]
    df = with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "doc_id long, text string, declared string, host string"
        )
    )
    actual = collect_by_id(identify_languages(df, model), "language", "kept")
    unresolved_id = list(cases).index((EITHER, "xx", None))
    assert not actual.pop(unresolved_id)[1]
    assert all(
        actual[doc_id] == expected
        for doc_id, expected in enumerate(cases.values())
        if doc_id != unresolved_id
    )


def test_domains_under_second_level_suffix_have_separate_priors(spark, model):
    pages = [(EITHER, "new.one.co.uk"), (EITHER, "new.two.co.uk")]
    pages += [(GERMAN, "www.one.co.uk"), (FRENCH, "www.two.co.uk")] * 60
    rows = [(doc_id, *row) for doc_id, row in enumerate(pages)]
    result_df = identify_languages(
        create_small_dataframe(spark, rows, "doc_id long, text string, host string"),
        model,
    )
    assert collect_by_id(result_df.where("doc_id < 2"), "language", "kept") == {
        0: ("de", True),
        1: ("fr", True),
    }


def test_handles_edge_case_rows(spark, model):
    cyrillic_text = "".join(random.Random(0).choices("абвгдежз ", k=300))
    texts = [
        None,
        "",
        "12 + 3!",
        cyrillic_text,
        "1 " * 300_000 + FRENCH,
        GERMAN,
        GERMAN,
        FRENCH.upper(),
        EITHER,
    ]
    result_df = identify_languages(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, 5, None, 8]), model
    )
    rejected = [(doc_id, "und", False) for doc_id in range(4)]
    expected = [
        (None, "fr", True),
        *rejected,
        (4, "fr", True),
        (5, "de", True),
        (5, "de", True),
        (8, "de", False),
    ]
    assert (
        collect_sorted_rows(result_df.select("doc_id", "text_language", "kept"))
        == expected
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = LanguageModel.fit(
        documents(spark, []).selectExpr("*", "'en' AS lang")
    )
    assert collect_by_id(
        identify_languages(documents(spark, ["text"]), empty_model), "language", "kept"
    ) == {0: ("und", False)}


def test_extracts_host_declared_language_and_prose(spark):
    pages = [
        (
            1,
            "HTTP://me@A.Example.de.:80/x",
            '<HTML xml:lang=de-AT><nav>menu</nav><script>"</p>"</script>a&amp;b<!-- c',
        ),
        (
            2,
            "no address",
            """<meta content='fr, en' http-equiv="Content-Language"><p>1 < 2</p>""",
        ),
        (3, None, None),
        (
            4,
            None,
            "<nav-bar>x</nav-bar><aside>Gr&uuml;&szlig;e<footer>y</footer><p>&#233;t&#xE9;</p>",
        ),
    ]
    columns = (
        extract_host("url"),
        extract_declared_language("html"),
        extract_prose("html"),
    )
    actual = collect_sorted_rows(
        create_small_dataframe(spark, pages, "id int, url string, html string").select(
            "id", *columns
        )
    )
    assert [
        (host, code, prose and prose.split()) for _, host, code, prose in actual
    ] == [
        ("a.example.de", "de", ["a&b"]),
        (None, "fr", ["1", "<", "2"]),
        (None, None, None),
        (None, None, ["x", "Grüße", "été"]),
    ]


def test_job_labels_every_document_and_page(spark, medium_dir):
    result_df = corpus_languages(spark, medium_dir)
    pages_df = read_table(spark, medium_dir, "pages").select(
        "page_id", extract_declared_language("html").alias("lang")
    )
    for df in (read_table(spark, medium_dir, "documents"), pages_df):
        labelled = to_pandas(df.join(result_df, df.columns[0], "left"))
        assert (
            len(labelled) == df.count()
            and (labelled["language"] == labelled["lang"]).mean() > 0.99
        )
