"""Test query plans for large inputs: groups that span partitions and non-broadcast joins."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from tests import shops
from tests.comparing import assert_same_rows, run_sql
from tillscope import cli
from tillscope.ml.tasks import Passes
from tillscope.operators import ordered
from tillscope.operators.joins import lookup_join
from tillscope.operators.orders import is_purchase
from tillscope.plans import (
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    inputs,
    live_figures,
    live_figures_sql,
    live_orders,
    live_orders_sql,
)
from tillscope.sinks.catalog import replace_table
from tillscope.support.frames import collect_bounded, create_small_dataframe

QUERIES = [
    (customers.revenue_concentration, customers_sql.REVENUE_CONCENTRATION),
    (customers.rfm_quintile_scores, customers_sql.RFM_QUINTILE_SCORES),
    (dashboard.customer_lookup_job, dashboard_sql.CUSTOMER_LOOKUPS),
    (dashboard.lookup_with_rescore, dashboard_sql.LOOKUP_WITH_RESCORE),
    (dashboard.lookup_with_live_spend, dashboard_sql.LOOKUP_WITH_LIVE_SPEND),
    (live_orders.stream_dead_letters, live_orders_sql.DEAD_LETTERS),
    (live_orders.stream_segment_table_swap, live_orders_sql.ORDERS_TAGGED_BY_RELEASE),
    (live_figures.stream_segment_moves, live_figures_sql.SEGMENT_MOVES),
    (live_figures.stream_lookup_conversion, live_figures_sql.LOOKUP_CONVERSIONS),
]


@pytest.mark.parametrize(
    "query, sql", QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_large_input_plans_match_reference_sql(
    spark, as_if_large, odd_shop, query, sql
):
    assert_same_rows(query(spark, odd_shop), run_sql(sql, odd_shop))


def test_running_aggregates_span_block_boundaries(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 5, 5, 5, n]), n, rng.choice([None, *range(-9, 9)]))
        for n in range(400)
    ]
    df = create_small_dataframe(spark, rows, "key bigint, n bigint, x bigint")
    actual_df = ordered.SortedBlocks(df, ["key"], [desc("n")]).scan(
        place=ordered.running_count(),
        total=ordered.running_sum("x"),
        low=ordered.running_min("x"),
        high=ordered.running_max("x"),
    )
    expected = []
    for key, n, x in rows:
        window_values = [row[2] for row in rows if row[0] == key and row[1] >= n]
        non_null = [value for value in window_values if value is not None]
        aggregates = (
            agg_func(non_null) if non_null else None for agg_func in (sum, min, max)
        )
        expected.append((key, n, x, len(window_values), *aggregates))
    assert actual_df.orderBy("n").collect() == expected


@pytest.mark.parametrize("count", [1, 2, 7, 1000])
def test_quantiles_are_exact(spark, as_if_large, count):
    rng = random.Random(count)
    rows = [
        (rng.random(), rng.choice([1, 1, 1, 2, rng.randrange(50)]))
        for _ in range(count)
    ]
    probabilities = [Fraction(decile, 10) for decile in range(1, 11)]
    actual = ordered.exact_quantiles(
        create_small_dataframe(spark, rows, "x double, y int"), "xy", probabilities
    )
    for name, values in zip("xy", zip(*rows)):
        assert actual[name] == [
            sorted(values)[math.ceil(p * count) - 1] for p in probabilities
        ]


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    join_key = when(col("id") % 2 == 0, lit(hot_key).cast("bigint")).otherwise(
        col("id")
    )
    skewed_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, "key", "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("value"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 20_000 / 5


def test_skewed_join_does_not_shuffle_bucketed_table(
    spark, as_if_large, workspace, plan_of
):
    skewed_df = spark.range(20_000).selectExpr("id * (id % 2) AS customer_id")
    segments_df = spark.range(20_000).selectExpr(
        "id AS customer_id", "id % 4 AS segment_id"
    )
    bucketed_df = replace_table(segments_df, workspace.table("segments"), buckets=8)
    plan = plan_of(lookup_join(skewed_df, bucketed_df, "customer_id", "left"))
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_stream_distributes_micro_batch_hot_key_across_partitions(
    spark, as_if_large, workspace, tmp_path
):
    messages = [
        shops.make_message(n, shops.LIVE_WEEK_START, customer=n * (n % 2))
        for n in range(4_000)
    ]
    segments = [(customer_id, 1) for customer_id in range(4_000)]
    shop = shops.write_shop(
        tmp_path, order_messages=messages, customer_segments=segments
    )
    inputs.read_messages(spark, shop).repartition(8).write.parquet(f"{tmp_path}/log")
    table = inputs.register_segments_table(spark, shop, workspace)
    options = (
        f"--log-folder {tmp_path}/log --segments-table {table} --output {tmp_path}/job"
    )
    cli.main(f"tag {options} --start earliest --once".split())
    tagged_df = spark.read.parquet(f"{tmp_path}/job/output")
    rows_per_file = [
        row["count"] for row in tagged_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 4_000 and max(rows_per_file) < 4_000 / 5


def test_tree_aggregation_combines_results_from_many_partitions(spark):
    aggregator = Passes(spark.range(1000, numPartitions=70))
    assert aggregator.fold(
        lambda batch: np.array([batch.sum(), batch.size])
    ).tolist() == [499500, 1000]


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_rfm_pushes_down_filters_prunes_columns_and_parses_dates_once(
    spark, small_shop, plan_of
):
    plan = plan_of(inputs.values(spark, small_shop))
    assert "GreaterThan(quantity,0)" in plan and "IsNotNull(customer_id)" in plan
    assert "description" not in plan and "country" not in plan
    assert plan.count("regexp_replace") == 1


def test_order_filters_do_not_repeat_json_parsing(spark, small_shop, plan_of):
    orders_df = inputs.orders(spark, small_shop)
    filtered_plan = plan_of(orders_df.filter(is_purchase()))
    assert (
        filtered_plan.count("from_json") == plan_of(orders_df).count("from_json") <= 2
    )
    assert "message_key" not in filtered_plan and "Python" not in filtered_plan


def test_top_spenders_query_avoids_global_sort(spark, small_shop, plan_of):
    plan = plan_of(customers.top_customers_by_spend(spark, small_shop))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_single_customer_lookup_pushes_down_filter(spark, small_shop, plan_of):
    result_df = dashboard.single_customer_lookup(spark, small_shop)
    assert "EqualTo(customer_id,12345)" in plan_of(result_df)
