"""Tests comparing salted and pre-filtered joins with standard Spark joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from gridseries.llm import hot_keys
from gridseries.llm.hot_keys import salted_join
from gridseries.llm.sparse_join import sparse_join
from tests.helpers import collect_sorted_rows


@pytest.fixture
def tables(spark):
    """Return a skewed DataFrame and a lookup table, with unmatched keys on both sides.

    A third of the skewed rows share one join key, and another third have a null key.
    """
    skewed_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    return skewed_df, spark.range(3000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize(
    ("how", "most_hot_keys"),
    [("inner", 10), ("left", 10), ("left", 1), ("left_semi", 10), ("left_anti", 10)],
)
def test_salted_join_matches_standard_join(tables, monkeypatch, how, most_hot_keys):
    monkeypatch.setattr(hot_keys, "_MOST_HOT_KEYS", most_hot_keys)
    skewed_df, lookup_df = tables
    actual = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    expected = skewed_df.join(lookup_df, "key", how)
    assert actual.columns == expected.columns and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)


def test_salted_join_balances_partitions_without_aqe(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(*tables, ["key"], "id", "left", hint="merge")
        partition_sizes = dict(joined.groupBy(spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (
        sum(partition_sizes.values()) == 6000 and max(partition_sizes.values()) < 1200
    )


def test_salted_join_rejects_full_outer_join(tables):
    with pytest.raises(ValueError, match="inner or a left"):
        salted_join(*tables, ["key"], "id", "full")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("words", [1, 1000], ids=["a full filter", "a roomy filter"])
def test_sparse_join_matches_standard_join(tables, monkeypatch, how, words):
    monkeypatch.setattr("gridseries.llm.sparse_join._FILTER_WORDS", words)
    skewed_df = tables[0]
    lookup_df = tables[1].selectExpr("int(nullif(key, 4)) AS key", "value")
    assert collect_sorted_rows(
        sparse_join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
