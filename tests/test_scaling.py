"""Test skew handling and the physical plan properties needed to scale to large inputs."""

import pytest
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from reelkin.operators.ranking import add_row_numbers, top_k
from reelkin.operators.skew import fits_broadcast, join_spread, join_tiled
from reelkin.plans import baskets, catalog, neighbors, pair_store, search
from reelkin.sources.scratch import materialize
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    return spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE int(id % 50) END AS k", "id"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, strained, how):
    lookup = spark.range(60).selectExpr("nullif(id % 30, 0) AS k", "id AS v")
    assert_rows(
        join_spread(skewed, lookup, ["k"], how),
        collect_sorted_rows(skewed.join(lookup, "k", how)),
    )


def test_tiled_join_matches_plain_join(skewed, strained):
    other = skewed.where("id < 100").toDF("k", "other")
    assert_rows(
        join_tiled(skewed, other, ["k"]), collect_sorted_rows(skewed.join(other, "k"))
    )


@pytest.mark.parametrize("join", [join_spread, join_tiled])
def test_join_distributes_hot_key_across_partitions(spark, strained, configure, join):
    configure(
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"}
    )
    left, right = (
        spark.range(n).selectExpr("int(id < 0) AS k", f"id AS id{n}") for n in (2000, 3)
    )
    assert get_max_partition_fraction(join(left, right, ["k"])) < 0.2


def test_exploding_join_of_small_files_is_split_with_default_settings(spark):
    left, right = (
        materialize(spark.range(20_000).selectExpr("'Untitled' AS title", f"id AS {n}"))
        for n in "ab"
    )
    assert (
        get_max_partition_fraction(
            join_tiled(left, right, ["title"]).where("(a + b) % 1024 = 0")
        )
        < 0.45
    )


def test_all_hot_keys_are_salted_when_they_outnumber_key_slots(
    spark, strained, configure, monkeypatch
):
    configure(
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr("reelkin.operators.skew.KEY_SLOTS", 4)
    left = spark.range(12_000).selectExpr("id % 40 AS k", "id")
    right = spark.range(40).toDF("k")
    joined = join_spread(left, right, ["k"]).withColumn("task", spark_partition_id())
    tasks_per_key = dict(
        collect_sorted_rows(joined.groupBy("k").agg(count_distinct("task")))
    )
    assert len(tasks_per_key) == 40 and min(tasks_per_key.values()) > 4


def test_broadcast_check_uses_row_size_not_file_size(spark):
    assert fits_broadcast(
        materialize(spark.range(2000).selectExpr("array(struct('short')) AS nested"))
    )
    for wide_expr in (
        "repeat('x', 10000)",
        "array(struct(repeat('x', 10000)))",
        "map(0, array_repeat(0, 2000))",
    ):
        assert not fits_broadcast(
            materialize(spark.range(2000).selectExpr(f"{wide_expr} AS wide"))
        )


@pytest.mark.parametrize("by", [[], ["k"]])
def test_large_group_row_numbers_match_window_function(skewed, configure, by):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = skewed.dropna()
    assert_rows(
        add_row_numbers(df, by, "id DESC", "n", True),
        collect_sorted_rows(add_row_numbers(df, by, "id DESC", "n", False)),
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed, plan_of):
    assert "Partial" in plan_of(top_k(skewed, ["k"], "id", 5)).split("Exchange")[1]


def test_salted_top_k_handles_large_k(spark):
    result = top_k(spark.range(9000).withColumn("k", lit(0)), ["k"], "id DESC", 1200)
    assert_rows(result, [(9000 - rank, 0, rank) for rank in range(1, 1201)])


@pytest.mark.parametrize(
    "query",
    [
        baskets.basket_cards_by_best_score,
        baskets.seed_top_pairs,
        baskets.unknown_title_suggestions,
        baskets.visit_funnel,
        neighbors.doc_neighbors,
        neighbors.film_score_totals,
        pair_store.stored_pairs_rescore,
        search.any_field_search,
    ],
    ids=lambda query: query.__name__,
)
def test_no_nested_loops_row_udfs_or_single_partitions(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not [
        node
        for node in (
            "CartesianProduct",
            "NestedLoop",
            "BatchEvalPython",
            "SinglePartition",
        )
        if node in plan
    ]


def test_lookup_filters_are_pushed_down_to_file_scan(spark, small_dir, plan_of):
    plan = plan_of(catalog.cards_for_titles(spark, small_dir))
    assert "PushedFilters: [In(title" in plan and "overview" not in plan
    assert "PushedFilters: [Or(In(title_i" in plan_of(
        pair_store.pairs_of_seeds(spark, small_dir)
    )
