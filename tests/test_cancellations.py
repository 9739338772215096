"""Test cancellation matching for partition-independent results, shuffle size and skew handling."""

import random

import pytest
from pyspark.sql import functions as F

from tests import shops
from tests.comparing import assert_same_rows, run_sql
from tillscope.operators import cancellations
from tillscope.operators.cancellations import net_of_cancellations
from tillscope.plans import inputs, invoices_sql


@pytest.mark.parametrize("partitions", [1, 8], ids=["nobody_busy", "reseller_busy"])
def test_lines_are_shuffled_only_once(
    spark, configure, medium_shop, shuffled_by, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    columns = "customer_id", "stock_code", "unit_price", "invoiced_at", "quantity"
    lines = inputs.read_lines(spark, medium_shop)
    clean_lines = inputs.history(spark, medium_shop)
    _, baseline_size = shuffled_by(
        clean_lines.select(*columns).repartition("customer_id").toArrow
    )
    _, shuffle_size = shuffled_by(lambda: net_of_cancellations(lines).toArrow())
    assert shuffle_size < 1.5 * baseline_size


@pytest.mark.parametrize("sampled_share, partitions", [(0.0, 8), (1.0, 1), (1.0, 8)])
def test_hot_key_detection_does_not_change_results(
    spark, configure, as_if_large, tmp_path, monkeypatch, sampled_share, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    monkeypatch.setattr(cancellations, "_SAMPLED_SHARE", sampled_share)
    rng = random.Random(5)
    # Synthetic lines with nulls, unparseable dates, tied timestamps and duplicates.
    lines = [
        shops.make_invoice_line(
            customer=rng.choice([1, 1, 1, None, rng.randrange(2, 60)]),
            quantity=rng.choice([None, 1 - 2**31, 2**31 - 1, *range(-5, 6)]),
            price=rng.choice(
                [2.5, 2.5, 2.5, 0.25, 0.0, None, float("nan"), float("inf")]
            ),
            at=rng.choice(
                [None, "31/2/2011 9:00", *(f"{d}/1/2011 9:00" for d in range(1, 12))]
            ),
            stock=rng.choice(["S", "S", "S", "s", "", None, None]),
        )
        for _ in range(1000)
    ]
    data_dir = shops.write_shop(tmp_path, retail_lines=lines + lines[::4])
    actual = net_of_cancellations(inputs.read_lines(spark, data_dir))
    assert_same_rows(
        actual, run_sql(invoices_sql.MONETARY_NET_OF_CANCELLATIONS, data_dir)
    )


@pytest.mark.parametrize("products", [1, 1000])
def test_skewed_customer_is_split_into_small_sort_groups(
    spark, tmp_path, monkeypatch, products
):
    original_article_totals = cancellations._article_totals
    group_sizes = []

    def article_totals_spy(movements, partition_keys):
        groups = movements.groupBy(*partition_keys).count()
        group_sizes.append(groups.agg(F.max("count")).first()[0])
        return original_article_totals(movements, partition_keys)

    monkeypatch.setattr(cancellations, "_article_totals", article_totals_spy)
    lines = [
        shops.make_invoice_line(stock=f"S{n % products}", quantity=q)
        for n in range(2000)
        for q in (-1, 3)
    ]
    data_dir = shops.write_shop(tmp_path, retail_lines=lines)
    actual = net_of_cancellations(inputs.read_lines(spark, data_dir))
    assert actual.collect() == [(1, 6000.0, 2000, 0, 4000.0)]
    assert max(group_sizes) <= 4
