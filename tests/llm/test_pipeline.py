"""Tests for the pipeline stages in sequence, and for jobs that have an equivalent SQL query."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridseries.llm import jobs
from gridseries.llm.tables import checkpoint_df
from gridseries.sources.output import create_small_dataframe
from gridseries.statements import load_statement
from tests.helpers import assert_tables_equal, read_table
from tests.llm.corpus import collect_by_id, with_conflicting_columns


def make_english_texts(sample: pa.Table, *word_counts: int) -> list[str]:
    """Generate independent random texts with the given word counts from the sample's English documents."""
    english_words = " ".join(
        row["text"] for row in sample.to_pylist() if row["lang"] == "en"
    ).split()
    rng = random.Random(0)
    return [
        " ".join(
            rng.choices([word for word in english_words if word.isalpha()], k=count)
        )
        for count in word_counts
    ]


@pytest.mark.parametrize(
    "job", [jobs.document_classes, jobs.embedding_classes, jobs.embedding_neighbours]
)
def test_job_matches_reference_sql(spark, small_dir, tmp_path, job):
    documents = read_table(small_dir, "documents")
    embeddings = read_table(small_dir, "embeddings")
    rows = embeddings.to_pylist()
    near_duplicates = [
        row | {"vec_id": -row["vec_id"] - 1, "embedding": [0, *row["embedding"][1:]]}
        for row in rows
    ]
    embeddings = pa.concat_tables(
        [embeddings, pa.Table.from_pylist(near_duplicates, embeddings.schema)]
    )
    with duckdb.connect() as connection:
        for name, table in (("documents", documents), ("embeddings", embeddings)):
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.register(name, table)
        assert_tables_equal(
            job(spark, tmp_path),
            connection.sql(load_statement(job.__name__)).to_arrow_table(),
        )


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    sample = read_table(small_dir, "documents")
    first, second, third = make_english_texts(sample, 150, 150, 150)
    # The email address is made up for the test.
    injected_texts = [
        None,
        "1 2 3",
        first,
        first,
        f"{first}!\n{second}",
        f"{first} and then some",
        f"{third} jo@example.com",
    ]
    rows = [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(injected_texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(sample.to_pylist() + rows, sample.schema),
        tmp_path / "documents.parquet",
    )

    docs, stage_texts = (
        spark.read.parquet(str(tmp_path / "documents.parquet")).selectExpr(
            "*", "0 AS kept", "0 AS host"
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_df(stage(spark, docs, str(tmp_path)))
        assert docs.columns == sample.column_names
        stage_texts[name] = {
            doc_id - 10_000: text
            for doc_id, text in collect_by_id(
                docs.where("doc_id >= 10000"), "text"
            ).items()
        }
    assert stage_texts["language_id"] == dict(list(enumerate(injected_texts))[2:])
    assert stage_texts["line_dedup"] == {
        2: first,
        4: second,
        5: injected_texts[5],
        6: injected_texts[6],
    }
    assert stage_texts["near_dedup"] == {2: first, 4: second, 6: injected_texts[6]}
    assert (
        stage_texts["pii"][2] == first
        and stage_texts["pii"][6].startswith(third)
        and "jo@example" not in stage_texts["pii"][6]
    )
    assert docs.where("n_chars != length(text) OR lang IS NULL").isEmpty()

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_tables_equal(packed_df, corpus_pipeline.pack(spark, docs, str(tmp_path)))
    assert (
        collect_by_id(packed_df, "piece").keys() == collect_by_id(docs, "lang").keys()
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("language_id", [3, 4, 4, 5]),
        ("line_dedup", [3, 4, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("pii", [None, 1, 2, 3, 4, 4, 5]),
        ("packing", [1, 2, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, small_dir, name, staying):
    null_id_text, long_text, duplicate_text = make_english_texts(
        read_table(small_dir, "documents"), 80, 100_000, 80
    )
    rows = [
        (None, null_id_text),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    docs = docs.selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    per_doc_df = result_df.where("piece = 0") if name == "packing" else result_df
    assert Counter(row.doc_id for row in per_doc_df.collect()) == Counter(staying)


def test_unlabelled_corpus_requires_external_training_data(spark, small_dir, tmp_path):
    labelled_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    unlabelled_df = labelled_df.selectExpr("* EXCEPT (lang)", "string(NULL) AS lang")
    unlabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match=corpus_pipeline.LABELLED_FOLDER_CONFIG_KEY):
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, str(tmp_path))
    spark.conf.set(corpus_pipeline.LABELLED_FOLDER_CONFIG_KEY, small_dir)
    try:
        assert (
            corpus_pipeline.keep_known_languages(
                spark, unlabelled_df, str(tmp_path)
            ).count()
            > 0.95 * labelled_df.count()
        )
    finally:
        spark.conf.unset(corpus_pipeline.LABELLED_FOLDER_CONFIG_KEY)


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    pq.write_table(
        read_table(small_dir, "documents").slice(0, 0), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
