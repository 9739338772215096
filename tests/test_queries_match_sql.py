"""Tests that compare each SQL-expressible query with its reference SQL on typical and edge-case data."""

import re

import pytest

from tests.comparing import assert_same_rows, run_sql
from tillscope.plans import (
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    invoices,
    invoices_sql,
    live_figures,
    live_figures_sql,
    live_orders,
    live_orders_sql,
    releases,
    releases_sql,
    segmentation,
    segmentation_sql,
)

QUERIES = [
    (invoices.read_retail_csv, invoices_sql.READ_RETAIL_CSV),
    (invoices.load_csv_with_quarantine, invoices_sql.LOAD_CSV_WITH_QUARANTINE),
    (invoices.date_order_audit, invoices_sql.DATE_ORDER_AUDIT),
    (invoices.rfm_with_repaired_dates, invoices_sql.VALUES_WITH_REPAIRED_DATES),
    (invoices.resent_file_audit, invoices_sql.RESENT_FILES),
    (invoices.clean_retail_lines, invoices_sql.CLEAN_RETAIL_LINES),
    (invoices.cleaning_funnel, invoices_sql.CLEANING_FUNNEL),
    (invoices.repeated_line_impact, invoices_sql.REPEATED_LINE_IMPACT),
    (
        invoices.monetary_net_of_cancellations,
        invoices_sql.MONETARY_NET_OF_CANCELLATIONS,
    ),
    (invoices.invoice_totals, invoices_sql.INVOICE_TOTALS),
    (customers.customer_rfm, customers_sql.CUSTOMER_RFM),
    (customers.rfm_from_orders, customers_sql.RFM_FROM_ORDERS),
    (customers.top_customers_by_spend, customers_sql.TOP_CUSTOMERS_BY_SPEND),
    (customers.feature_statistics, customers_sql.FEATURE_STATISTICS),
    (customers.scaled_features, customers_sql.SCALED_FEATURES),
    (customers.rfm_incremental_merge, customers_sql.RFM_INCREMENTAL_MERGE),
    (customers.rfm_monthly_backfill, customers_sql.RFM_MONTHLY_BACKFILL),
    (customers.rfm_quintile_scores, customers_sql.RFM_QUINTILE_SCORES),
    (customers.rfm_outliers, customers_sql.RFM_OUTLIERS),
    (customers.feature_drift, customers_sql.FEATURE_DRIFT),
    (customers.revenue_concentration, customers_sql.REVENUE_CONCENTRATION),
    (segmentation.assign_nearest_centre, segmentation_sql.ASSIGN_NEAREST_CENTRE),
    (segmentation.segment_silhouette, segmentation_sql.SEGMENT_SILHOUETTE),
    (releases.name_segments, releases_sql.NAME_SEGMENTS),
    (releases.segment_migration, releases_sql.SEGMENT_MIGRATION),
    (releases.segment_stability, releases_sql.SEGMENT_STABILITY),
    (releases.segment_history_merge, releases_sql.SEGMENT_HISTORY_MERGE),
    (dashboard.segment_summary_job, dashboard_sql.SEGMENT_SUMMARY),
    (dashboard.dashboard_kpis_job, dashboard_sql.DASHBOARD_KPIS),
    (dashboard.segment_chart_series, dashboard_sql.SEGMENT_CHART_SERIES),
    (dashboard.dashboard_serving_job, dashboard_sql.WHOLE_DASHBOARD),
    (
        dashboard.serving_table_reconciliation,
        dashboard_sql.SERVING_TABLE_RECONCILIATION,
    ),
    (dashboard.customer_lookup_job, dashboard_sql.CUSTOMER_LOOKUPS),
    (dashboard.stream_lookup_answers, dashboard_sql.CUSTOMER_LOOKUPS),
    (dashboard.single_customer_lookup, dashboard_sql.SINGLE_CUSTOMER_LOOKUP),
    (dashboard.lookup_with_rescore, dashboard_sql.LOOKUP_WITH_RESCORE),
    (dashboard.lookup_with_live_spend, dashboard_sql.LOOKUP_WITH_LIVE_SPEND),
    (live_orders.decode_order_messages, live_orders_sql.DECODED_ORDERS),
    (live_orders.stream_enrichment_job, live_orders_sql.TAGGED_ORDERS),
    (live_orders.stream_enrich_keep_unclassified, live_orders_sql.TAGGED_PURCHASES),
    (live_orders.stream_dead_letters, live_orders_sql.DEAD_LETTERS),
    (live_orders.dead_letter_replay, live_orders_sql.RECOVERED_ORDERS),
    (live_orders.stream_drop_resent_orders, live_orders_sql.ORDERS_WITHOUT_RESENDS),
    (live_orders.stream_start_at_latest, live_orders_sql.ORDERS_SINCE_FIRST_START),
    (live_orders.stream_segment_table_swap, live_orders_sql.ORDERS_TAGGED_BY_RELEASE),
    (live_figures.latest_orders_feed, live_figures_sql.LATEST_ORDERS_FEED),
    (live_figures.stream_hourly_orders, live_figures_sql.HOURLY_ORDERS),
    (live_figures.stream_last_hour_events, live_figures_sql.LAST_HOUR_EVENTS),
    (live_figures.stream_segment_revenue, live_figures_sql.SEGMENT_REVENUE),
    (live_figures.stream_order_sessions, live_figures_sql.ORDER_SESSIONS),
    (live_figures.stream_live_rfm, live_figures_sql.LIVE_CUSTOMER_VALUES),
    (live_figures.stream_segment_moves, live_figures_sql.SEGMENT_MOVES),
    (live_figures.stream_churn_return_alerts, live_figures_sql.CHURN_RETURN_ALERTS),
    (live_figures.stream_lookup_conversion, live_figures_sql.LOOKUP_CONVERSIONS),
]


@pytest.mark.parametrize(
    "shop", ["small_shop", "odd_shop", "extreme_shop", "empty_shop"], indirect=True
)
@pytest.mark.parametrize(
    "query, sql", QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, query, sql, shop, plan_of):
    result = query(spark, shop)
    assert_same_rows(result, run_sql(sql, shop))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(result)
    )
