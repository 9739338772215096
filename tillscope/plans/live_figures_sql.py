"""DuckDB reference SQL for the final output of the streaming queries that have exact results."""

from tillscope.plans.inputs_sql import (
    CLEAN_LINES,
    CUSTOMER_VALUES,
    LOOKUPS,
    ORDERS,
    nearest_centre,
)

LATEST_ORDERS_FEED = f"""
WITH {ORDERS}
SELECT (row_number() OVER (ORDER BY arrived_at DESC, message_id DESC))::INT AS feed_position,
       message_id, arrived_at, customer_id, total_price, segment_id
FROM live JOIN customer_segments USING (customer_id) QUALIFY feed_position <= 5
"""

HOURLY_ORDERS = f"""
WITH {ORDERS}
SELECT date_trunc('hour', ordered_at) AS hour_start, count(*) AS order_count
FROM live WHERE ordered_at IS NOT NULL GROUP BY ALL
"""

LAST_HOUR_EVENTS = f"""
WITH {ORDERS}
SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) + to_minutes(5 * ahead) AS window_end,
       count(*) AS event_count
FROM live, range(1, 13) windows(ahead) GROUP BY ALL
"""

SEGMENT_REVENUE = f"""
WITH {ORDERS}
SELECT date_trunc('hour', ordered_at) AS hour_start, segment_id,
       count(*) FILTER (NOT is_late) AS order_count,
       round(coalesce(sum(amount) FILTER (NOT is_late), 0), 4)::DOUBLE AS revenue,
       count(*) FILTER (is_late) AS late_orders
FROM (SELECT *, arrived_at > ordered_at + INTERVAL 1 HOUR AS is_late FROM live)
JOIN customer_segments USING (customer_id) WHERE ordered_at IS NOT NULL GROUP BY ALL
"""

ORDER_SESSIONS = f"""
WITH {ORDERS},
paused AS (
    SELECT *, ordered_at > lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at)
                           + INTERVAL 30 MINUTE AS follows_pause
    FROM live WHERE ordered_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY ordered_at)
                  AS session
    FROM paused
)
SELECT customer_id, min(ordered_at) AS session_start, max(ordered_at) AS session_end,
       count(*) AS order_count, round(coalesce(sum(amount), 0), 4)::DOUBLE AS revenue,
       coalesce(max(segment_id), -1) AS segment_id
FROM numbered LEFT JOIN customer_segments USING (customer_id) GROUP BY customer_id, session
"""

LIVE_CUSTOMER_VALUES = f"""
WITH {CLEAN_LINES}, {ORDERS}
SELECT customer_id, (DATE '2011-12-17' - max(invoiced_at)::DATE)::INT AS recency,
       count(DISTINCT invoice_no) AS frequency, sum(amount)::DOUBLE AS monetary,
       count(*) FILTER (is_live) AS live_orders
FROM (SELECT customer_id, invoice_no, invoiced_at, amount, false AS is_live FROM clean
      UNION ALL
      SELECT customer_id, invoice_no, ordered_at, amount, true
      FROM purchases WHERE ordered_at IS NOT NULL)
GROUP BY customer_id
"""

_FIRST_SEGMENT = nearest_centre("rfm.recency", "rfm.frequency", "rfm.monetary")
SEGMENT_MOVES = f"""
WITH {CUSTOMER_VALUES}, {ORDERS},
opening AS (SELECT *, {_FIRST_SEGMENT}.segment_id AS first_segment FROM rfm),
grown AS (
    SELECT message_id, customer_id, arrived_at, coalesce(first_segment, -1) AS first_segment,
           coalesce(frequency, 0) + count(DISTINCT invoice_no) OVER so_far AS frequency,
           (coalesce(opening.amount, 0) + sum(purchases.amount) OVER so_far)::DOUBLE AS monetary
    FROM purchases LEFT JOIN opening USING (customer_id)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY arrived_at, message_id)
),
scored AS (
    SELECT *, {nearest_centre("0", "grown.frequency", "grown.monetary")}.segment_id AS to_segment
    FROM grown
)
SELECT message_id, customer_id,
       coalesce(lag(to_segment) OVER (PARTITION BY customer_id ORDER BY arrived_at, message_id),
                first_segment) AS from_segment,
       to_segment, frequency, monetary
FROM scored QUALIFY from_segment <> to_segment
"""

CHURN_RETURN_ALERTS = f"""
WITH {CLEAN_LINES}, {ORDERS},
last_seen AS (SELECT customer_id, max(invoiced_at)::DATE AS last_day FROM clean GROUP BY ALL)
SELECT customer_id, message_id, arrived_at, total_price,
       (arrived_at::DATE - last_day)::INT AS days_away
FROM purchases JOIN customer_segments USING (customer_id) LEFT JOIN last_seen USING (customer_id)
WHERE segment_id = 0
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at, message_id) = 1
"""

LOOKUP_CONVERSIONS = f"""
WITH {LOOKUPS}, {ORDERS}
SELECT request_id, lookups.customer_id, message_id IS NOT NULL AS converted,
       message_id, arrived_at, total_price
FROM lookups LEFT JOIN purchases ON purchases.customer_id = lookups.customer_id
 AND arrived_at BETWEEN requested_at AND requested_at + INTERVAL 30 MINUTE
WHERE lookups.customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at, message_id) = 1
"""
