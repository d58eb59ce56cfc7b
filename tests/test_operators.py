"""Check that the generic operators match their native Spark equivalents, even when groups span many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from sporeprint.operators.joins import (
    two_sided_salted_join,
    lookup_join,
    build_name_pairs,
    salted_join,
    adaptive_skew_join,
)
from sporeprint.operators.lineage import resolve_root_paths
from sporeprint.operators.ranking import (
    OrderedSeries,
    top_n_per_group,
    keep_first_per_group,
    with_row_numbers,
)
from sporeprint.workspace import create_local_df
from tests.comparison import assert_same_rows, get_physical_plan, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS key", "hash(id) % 7 AS value"
    )


def test_with_row_numbers_matches_window_functions(skewed):
    order_by = [desc("value"), "id"]
    key_window = Window.partitionBy("key")
    numbered_df = with_row_numbers(
        skewed, ["key"], order_by, "place", start=1, totals={"total": col("value")}
    )
    expected_df = skewed.withColumns(
        {
            "place": row_number().over(key_window.orderBy(*order_by)),
            "total": F.sum("value").over(key_window),
        }
    )
    assert_same_rows(
        numbered_df.select(expected_df.columns).collect(), expected_df.collect()
    )
    assert with_row_numbers(skewed.limit(0), ["key"], order_by, "place").collect() == []


@pytest.mark.parametrize("limit", [0, 5, 1010])
def test_top_n_per_group_matches_row_number_filter(skewed, limit):
    ranked_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    top_n_df = top_n_per_group(skewed, ["key"], ["value", "id"], limit, "place")
    assert_same_rows(
        top_n_df.select(ranked_df.columns).collect(),
        [row for row in ranked_df.collect() if row.place <= limit],
    )


def test_keep_first_per_group_preserves_nulls_in_first_row(spark):
    df = create_local_df(
        spark,
        [("k", 2, "b", "y"), ("k", 1, None, "z")],
        "key string, line int, a string, b string",
    )
    assert keep_first_per_group(df, ["key"], "line", n=count("*")).collect() == [
        ("k", 1, None, "z", 2)
    ]


@pytest.mark.parametrize("fold", [F.sum, F.min, F.max])
@pytest.mark.parametrize("stride", [1, 1000])
def test_running_aggregates_match_window_functions(skewed, fold, stride):
    df = skewed.selectExpr(
        "id",
        "key",
        f"int((id - 1000) * {stride}) AS step",
        "nullif(value, 0) * id AS value",
    )
    series = OrderedSeries.measured(df, ["key"], "step")
    assert series.is_long == (stride > 1)
    expected_df = df.withColumn(
        "so_far", fold("value").over(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(
        series.running(df, fold, so_far="value").collect(), expected_df.collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_operators_match_native_join(spark, skewed, how):
    lookup_df = spark.range(30).selectExpr("id AS key", "id * 2 AS doubled")
    expected = skewed.join(lookup_df, "key", how).collect()
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how, spread_by="id").collect(), expected
    )
    assert_same_rows(
        adaptive_skew_join(skewed, lookup_df, ["key"], how).collect(), expected
    )
    for max_bytes, is_broadcast in ((10_000, True), (100, False)):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how, max_bytes=max_bytes)
        assert_same_rows(joined_df.collect(), expected)
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_two_sided_salted_join_emits_each_pair_once_for_many_to_many_keys(
    spark, skewed
):
    right_df = spark.range(40).selectExpr("id AS other_id", "id % 8 AS key")
    joined_df = two_sided_salted_join(
        skewed,
        right_df,
        ["key"],
        ("id", "other_id"),
        lanes=(lit(3), 1 + F.abs(F.hash("key") % 3)),
    )
    assert_same_rows(joined_df.collect(), skewed.join(right_df, "key").collect())


@pytest.mark.parametrize(
    ("names", "pairs"), [("", []), ("a", []), ("cabb", ["ab", "ac", "bc"])]
)
def test_build_name_pairs_returns_distinct_pairs(spark, names, pairs):
    names_df = create_local_df(spark, [(name,) for name in names], "name string")
    assert (
        sorted(
            "".join(row)
            for row in build_name_pairs(names_df, "name", "first", "second").collect()
        )
        == pairs
    )


def test_resolves_long_chains_and_drops_cycles_and_orphans(spark):
    chain = {i: i - 1 if i else None for i in range(150)}
    cycles_and_orphans = {
        200: 200,
        201: 202,
        202: 203,
        203: 201,
        204: 203,
        300: 999,
        301: 300,
    }
    nodes_df = create_local_df(
        spark,
        [(i, parent, str(i)) for i, parent in (chain | cycles_and_orphans).items()],
        "id long, parent long, name string",
    )
    rows = resolve_root_paths(nodes_df).collect()
    assert sorted(rows) == [(i, 0, "/".join(map(str, range(i + 1)))) for i in chain]
