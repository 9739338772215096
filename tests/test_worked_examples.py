"""Tests on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date

import pytest
from pytest import approx

from tests import shops
from tests.shops import LIVE_WEEK_START, make_invoice_line
from tillscope.plans import customers, invoices, predictions, releases, segmentation

JANUARY = date(2011, 1, 1)
MARCH = date(2011, 3, 1)


@pytest.fixture
def rows_of(spark, tmp_path):
    def run_query(query, **tables):
        result_df = query(spark, shops.write_shop(tmp_path, **tables))
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_query


def test_cancellations_offset_only_prior_purchases(rows_of):
    lines = [
        make_invoice_line(quantity=-1, price=2.0, at="1/1/2011 9:00"),
        make_invoice_line(quantity=-2, price=2.0, at="2/1/2011 9:00"),
        make_invoice_line(quantity=5, price=2.0, at="2/1/2011 9:00"),
        make_invoice_line(quantity=-4, price=2.0, at="3/1/2011 9:00"),
        make_invoice_line(quantity=3, price=2.0, at="4/1/2011 9:00"),
        make_invoice_line(quantity=-1, price=2.5, at="5/1/2011 9:00"),
        make_invoice_line(customer=2, quantity=-1),
    ]
    # Cancellations offset 2 + 3 of the eight purchased units. Three cancelled units are unmatched:
    # one predates any purchase, one exceeds the quantity purchased and one has a different price.
    actual = rows_of(invoices.monetary_net_of_cancellations, retail_lines=lines)
    assert actual == [(1, 16.0, 5, 3, 6.0)]


def test_feature_drift_compares_proportions_in_baseline_bins(rows_of):
    lines = [
        make_invoice_line(1, price=1.0, at="1/6/2011 9:00"),
        make_invoice_line(2, price=2.0, at="1/6/2011 9:00"),
        make_invoice_line(3, price=1.0, at="1/12/2011 9:00"),
        make_invoice_line(4, price=1.0, at="1/12/2011 9:00"),
    ]
    # Monetary bins shift from 50/50 to 75/25. Half the recency values move to a previously empty bin.
    monetary_psi = 0.25 * math.log(1.5) - 0.25 * math.log(0.5)
    recency_psi = -0.5 * math.log(0.5) + 0.4999 * math.log(5000)
    assert rows_of(customers.feature_drift, retail_lines=lines) == [
        ("frequency", 2, 4, 0.0),
        ("monetary", 2, 4, approx(monetary_psi)),
        ("recency", 2, 4, approx(recency_psi)),
    ]


def test_outliers_are_strictly_above_upper_iqr_fence(rows_of):
    # Q1 and Q3 are the second and sixth values, so the upper fence is 6 + 3 * (6 - 2).
    lines = [
        make_invoice_line(n, price=spend)
        for n, spend in enumerate([1.0, 2, 3, 4, 5, 6, 18, 18.5])
    ]
    assert rows_of(customers.rfm_outliers, retail_lines=lines) == [
        (7, "monetary", 18.5, 18.0)
    ]


def test_silhouette_compares_assigned_segment_with_nearest_other_segment(rows_of):
    # Only spend differs. Customer 2 is at distance 3 from customer 1 (same segment) and 1 from segment 1.
    lines = [
        make_invoice_line(n, price=spend) for n, spend in enumerate([1.0, 4, 5, 20], 1)
    ]
    segments = [(1, 0), (2, 0), (3, 1), (4, 2)]
    actual = rows_of(
        segmentation.segment_silhouette, retail_lines=lines, customer_segments=segments
    )
    assert [row[:3] for row in actual] == [(1, 0, 1), (2, 0, 1), (3, 1, 0), (4, 2, 1)]
    assert [row[3] for row in actual] == approx([7 / 16, -8 / 9, 0, 0])


def test_assigns_segment_names_by_spend_then_inactivity_then_frequency_then_recency(
    rows_of,
):
    lines = [
        make_invoice_line(0, at="1/12/2011 9:00"),
        make_invoice_line(1, at="9/12/2011 9:00"),
        *(make_invoice_line(2, invoice, at="10/12/2011 9:00") for invoice in "AB"),
        make_invoice_line(3, at="10/11/2011 9:00"),
        make_invoice_line(4, price=99.0, at="10/12/2010 9:00"),
    ]
    release = [(customer, LIVE_WEEK_START, customer) for customer in range(5)]
    actual = rows_of(
        releases.name_segments, retail_lines=lines, segment_releases=release
    )
    assert [row[1:] for row in actual] == [
        (0, 1, 9, 1, 1, None, "Unknown"),
        (1, 1, 1, 1, 1, 2, "New / Promising"),
        (2, 1, 0, 2, 2, 1, "Loyal / Frequent"),
        (3, 1, 30, 1, 1, 0, "Churn Risk"),
        (4, 1, 365, 1, 99, 3, "High Value VIP"),
    ]


def test_recommendations_use_similar_customers_without_data_leakage(rows_of):
    baskets = ["ab"] * 20 + ["cd"] * 40 + ["a", "abcd"]
    lines = [
        make_invoice_line(n, stock=code, at="1/1/2011 9:00")
        for n, basket in enumerate(baskets)
        for code in basket
    ]
    lines += [make_invoice_line(60, stock=code, at="11/9/2011 0:00") for code in "bz"]
    lines.append(make_invoice_line(60, stock="c", at="10/12/2011 0:00"))
    actual = rows_of(predictions.product_recommendations, retail_lines=lines)
    top_recommendation, *others = (row[1:] for row in actual if row[0] >= 60)
    assert len(actual) == 60 * 2 + 3 and top_recommendation == (1, "b", True)
    assert sorted(recommendation[1:] for recommendation in others) == [
        ("c", False),
        ("d", False),
    ]
