"""DuckDB reference SQL for the dashboard queries."""

from tillscope.plans.inputs_sql import (
    CUSTOMER_VALUES,
    LOOKUPS,
    ORDERS,
    mean_in_cents,
    segment_name_sql,
    nearest_centre,
)

_SUMMARY = f"""{CUSTOMER_VALUES},
summary AS (
    SELECT segment_id, count(*) AS total_customers,
           {mean_in_cents("sum(recency)", "count(*)")} AS avg_recency,
           {mean_in_cents("sum(frequency)", "count(*)")} AS avg_frequency,
           {mean_in_cents("sum(amount)", "count(*)")} AS avg_monetary,
           {segment_name_sql("segment_id")} AS description
    FROM rfm JOIN customer_segments USING (customer_id) GROUP BY segment_id
)"""

SEGMENT_SUMMARY = f"WITH {_SUMMARY} SELECT * FROM summary ORDER BY segment_id"

DASHBOARD_KPIS = f"""
WITH {_SUMMARY}, {ORDERS},
totals AS (
    SELECT coalesce(sum(total_customers), 0)::BIGINT AS total_customers,
           sum(avg_monetary::DECIMAL(20, 2) * total_customers) AS worth
    FROM summary
)
SELECT total_customers, {mean_in_cents("worth", "total_customers")} AS avg_customer_value,
       format('{{:,}}', total_customers) AS total_customers_text,
       printf('$%.2f', avg_customer_value) AS avg_customer_value_text,
       (SELECT count(*) FROM live
        WHERE arrived_at > (SELECT max(arrived_at) FROM order_messages) - INTERVAL 1 HOUR)
           AS events_last_hour
FROM totals
"""

SEGMENT_CHART_SERIES = f"""
WITH {_SUMMARY}
SELECT segment_id, 'Cluster ' || segment_id AS chart_label, total_customers AS customers,
       total_customers / sum(total_customers) OVER () AS customer_share, avg_monetary
FROM summary
"""

WHOLE_DASHBOARD = f"""
SELECT segment_id, description, avg_recency, avg_frequency, summary.avg_monetary,
       chart_label, customers, customer_share, headline.*
FROM ({SEGMENT_SUMMARY}) summary JOIN ({SEGMENT_CHART_SERIES}) USING (segment_id),
     ({DASHBOARD_KPIS}) headline
"""

SERVING_TABLE_RECONCILIATION = f"""
WITH {CUSTOMER_VALUES}
SELECT customer_id,
       CASE WHEN segment_id IS NULL THEN 'no_segment' WHEN monetary IS NULL THEN 'no_purchases'
            WHEN segment_id NOT BETWEEN 0 AND 3 THEN 'unnamed_segment' END AS problem,
       segment_id, monetary
FROM rfm FULL JOIN customer_segments USING (customer_id) WHERE problem IS NOT NULL
"""

CUSTOMER_LOOKUPS = f"""
WITH {LOOKUPS}
SELECT request_id, customer_id, new_order_value, coalesce(segment_id, -1) AS segment_id,
       {segment_name_sql("coalesce(segment_id, -1)")} AS segment_description
FROM lookups LEFT JOIN customer_segments USING (customer_id)
"""

SINGLE_CUSTOMER_LOOKUP = f"""
SELECT customer_id, 150::DOUBLE AS new_order_value, coalesce(segment_id, -1) AS segment_id,
       {segment_name_sql("coalesce(segment_id, -1)")} AS segment_description
FROM (SELECT 12345::BIGINT AS customer_id) LEFT JOIN customer_segments USING (customer_id)
"""

_SEGMENT_BEFORE = nearest_centre("rfm.recency", "rfm.frequency", "rfm.monetary")
_SEGMENT_AFTER = nearest_centre(
    "0", "coalesce(rfm.frequency, 0) + 1", "coalesce(rfm.monetary, 0) + new_order_value"
)
LOOKUP_WITH_RESCORE = f"""
WITH {LOOKUPS}, {CUSTOMER_VALUES}
SELECT request_id, customer_id, new_order_value,
       CASE WHEN rfm.monetary IS NULL THEN -1 ELSE {_SEGMENT_BEFORE}.segment_id END
           AS segment_before,
       {_SEGMENT_AFTER}.segment_id AS segment_after
FROM lookups LEFT JOIN rfm USING (customer_id)
WHERE customer_id IS NOT NULL AND new_order_value > 0
"""

LOOKUP_WITH_LIVE_SPEND = f"""
WITH {LOOKUPS}, {ORDERS}
SELECT request_id, lookups.customer_id, coalesce(segment_id, -1) AS segment_id,
       count(message_id) AS live_orders, round(coalesce(sum(amount), 0), 4)::DOUBLE AS live_revenue,
       max(arrived_at) AS last_arrived_at
FROM lookups LEFT JOIN customer_segments USING (customer_id)
LEFT JOIN live ON live.customer_id = lookups.customer_id AND arrived_at <= requested_at
GROUP BY ALL
"""
