"""Tests for the column, filter, group, alignment and ranking operators."""

import pytest

from gridseries.operators import columns, filters, groups
from gridseries.operators.align import SideTable, align_on_time, pivot_sum
from gridseries.operators.columns import SchemaError
from gridseries.operators.ranking import RankedTable
from gridseries.sources.output import create_small_dataframe
from tests.helpers import at, collect_sorted_rows


def make_df_with_columns(spark, *names):
    return spark.range(1).selectExpr(*["int(NULL)"] * len(names)).toDF(*names)


def test_drop_matching_columns_matches_substrings(spark):
    df = make_df_with_columns(spark, "site_id", "humidity", "ID", "a.b price", "rain")
    assert columns.drop_matching_columns(
        df, ["id", "price"], spare=["site_id"]
    ).columns == ["site_id", "ID", "rain"]


def test_sanitize_names_strips_special_characters_without_collisions(spark):
    assert columns.sanitize_names(
        make_df_with_columns(spark, "T_A-1", "é b.2\n")
    ).columns == ["T_A1", "b2"]
    assert columns.sanitize_names(
        make_df_with_columns(spark, "a-1", "A.1", "%")
    ).columns == ["a1", "A1_2", "unnamed"]


def test_operators_handle_special_characters_in_column_names(spark):
    df = make_df_with_columns(spark, "max. @ 0.2Hz", "Unit \n(ID)")
    filled_df = columns.fill_nulls(df, ["max. @ 0.2Hz"])
    assert collect_sorted_rows(
        columns.select_renamed(filled_df, {"max. @ 0.2Hz": "mw"})
    ) == [(0,)]
    assert filters.drop_null_rows(filled_df).isEmpty()
    assert filters.drop_null_rows(filled_df, ["max. @ 0.2Hz"]).count() == 1


def test_union_by_name_allows_missing_columns(spark):
    left_df = create_small_dataframe(spark, [(1, 2)], "a int, b int")
    right_df = create_small_dataframe(spark, [(3,)], "b int")
    union_df = columns.union_by_name(
        [left_df, left_df, columns.with_constants(right_df, {"c": "x"})]
    )
    assert collect_sorted_rows(union_df) == [(None, 3, "x"), (1, 2, None), (1, 2, None)]


def test_range_filters_use_inclusive_bounds_and_drop_nulls(spark):
    df = create_small_dataframe(
        spark, [(0.021,), (0.022,), (0.03,), (0.031,), (None,)], "x double"
    )
    assert collect_sorted_rows(filters.exclude_between(df, "x", 0.022, 0.03)) == [
        (0.021,),
        (0.031,),
    ]
    assert collect_sorted_rows(filters.filter_between(df, "x", 0.022, 0.03)) == [
        (0.022,),
        (0.03,),
    ]


def test_split_by_time_uses_inclusive_end_bounds(spark):
    days = [at(f"2022-01-0{day}") for day in range(1, 5)]
    split_df = filters.split_by_time(
        create_small_dataframe(spark, zip(days), "ts timestamp_ntz"),
        "ts",
        days[0],
        days[2],
    )
    assert collect_sorted_rows(split_df) == [
        (days[0], "train"),
        (days[1], "test"),
        (days[2], "test"),
    ]


def test_sigma_filter_keeps_constant_groups_and_drops_single_row_groups(spark):
    rows = [("equal", 0.1)] * 3 + [
        ("lone", 1.0),
        ("edge", -1.0),
        ("edge", 0.0),
        ("edge", 1.0),
        ("edge", None),
    ]
    rows += [("spike", 0.0)] * 5 + [("spike", 100.0)]
    filtered_df = filters.filter_within_sigma(
        create_small_dataframe(spark, rows, "site string, x double"),
        ["site"],
        "x",
        1,
        "x",
    )
    assert collect_sorted_rows(filtered_df.groupBy("site").count()) == [
        ("edge", 3),
        ("equal", 3),
        ("spike", 5),
    ]


def test_latest_per_key_returns_full_row_including_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, 5.0), (1, 2, None), (None, 1, 6.0)],
        "key int, version int, x double",
    )
    assert collect_sorted_rows(groups.latest_per_key(df, ["key"], ["version"])) == [
        (None, 1, 6.0),
        (1, 2, None),
    ]


def test_last_n_per_key(spark):
    df = spark.range(10).selectExpr("id < 9 AS many", "id")
    assert collect_sorted_rows(groups.last_n_per_key(df, ["many"], "id", 2)) == [
        (False, 9),
        (True, 7),
        (True, 8),
    ]


@pytest.mark.parametrize(
    ("broadcast_rows", "strategy"), [(10, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_join_summary_broadcasts_only_small_summaries(spark, broadcast_rows, strategy):
    skewed_df = spark.range(100).selectExpr("if(id < 90, 0, id % 3) AS key", "id")
    summary_df = create_small_dataframe(
        spark, [(0, "hot"), (1, "cold")], "key long, label string"
    )
    joined_df = groups.join_summary(
        skewed_df, summary_df, ["key"], "id", "left", broadcast_rows
    )
    assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(joined_df.groupBy("label").count()) == [
        (None, 3),
        ("cold", 3),
        ("hot", 94),
    ]


def test_align_on_time_joins_on_side_table_time_column(spark):
    base_df = create_small_dataframe(
        spark, [("x", 1, 1), ("y", 1, 2)], "name string, area int, ts int"
    )
    side_table = SideTable(
        "prices",
        create_small_dataframe(
            spark, [(1, 1, 5, 6)], "area int, dtm int, a int, b int"
        ),
        "dtm",
        ["b"],
    )
    assert collect_sorted_rows(align_on_time(base_df, [side_table], ["area"])) == [
        ("x", 1, 1, 5, 6),
        ("y", 1, 2, None, 0),
    ]
    with pytest.raises(SchemaError, match="prices lacks the columns .'ts'."):
        align_on_time(base_df, [SideTable("prices", side_table.rows)], ["area"])


def test_pivot_sum_with_anchor_drops_keys_missing_anchor_value(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a", None), (1, "b", 2), (1, "b", 3), (2, "b", 4)],
        "ts int, unit string, x int",
    )
    pivot_columns = {"a": ("a", "x"), "b": ("b", "x")}
    assert collect_sorted_rows(pivot_sum(df, ["ts"], "unit", pivot_columns)) == [
        (1, 0, 5),
        (2, 0, 4),
    ]
    assert collect_sorted_rows(
        pivot_sum(df, ["ts"], "unit", pivot_columns, anchor="a")
    ) == [(1, 0, 5)]


def test_ranking_splits_ties_across_partitions_with_consecutive_positions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1500 WHEN 1 THEN id END AS x"
    )
    ranking = RankedTable(df, ["x"])
    non_null_values = sorted([1500] * 1000 + list(range(1, 3000, 3)))
    assert collect_sorted_rows(ranking.rows.select("position", "x")) == list(
        enumerate(non_null_values + [None] * 1000, 1)
    )
    assert (
        ranking.rows.where("x = 1500")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_leading_predicates_select_exact_row_counts(spark):
    df = spark.range(50).selectExpr(
        "timestamp_ntz '2022-03-27 00:00:00' + id % 7 * INTERVAL 30 MINUTES AS ts", "id"
    )
    counts = [0, 1, 17, 50]
    predicates = RankedTable(df, ["ts", "id"]).leading(counts)
    assert (
        list(
            df.selectExpr(
                *(f"count_if({predicate})" for predicate in predicates)
            ).first()
        )
        == counts
    )
