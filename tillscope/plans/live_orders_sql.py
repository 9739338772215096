"""DuckDB reference SQL for the order log queries."""

from tillscope.plans.inputs_sql import ORDERS, segment_name_sql

_ORDER = (
    "customer_id, invoice_no, quantity, unit_price, country, invoice_date, total_price"
)

DECODED_ORDERS = (
    f"WITH {ORDERS} SELECT message_id, arrived_at, {_ORDER}, ordered_at FROM live"
)

TAGGED_ORDERS = f"""
WITH {ORDERS}
SELECT message_id, {_ORDER}, segment_id FROM live JOIN customer_segments USING (customer_id)
"""

TAGGED_PURCHASES = f"""
WITH {ORDERS}
SELECT message_id, customer_id, invoice_no, ordered_at, total_price,
       coalesce(segment_id, -1) AS segment_id,
       {segment_name_sql("coalesce(segment_id, -1)")} AS description
FROM purchases LEFT JOIN customer_segments USING (customer_id) WHERE ordered_at IS NOT NULL
"""

DEAD_LETTERS = f"""
WITH {ORDERS}
SELECT message_id, arrived_at,
       CASE WHEN coalesce(octet_length(message_value), 0) = 0 THEN 'empty'
            WHEN is_object IS NOT true THEN 'malformed'
            WHEN customer_id IS NULL THEN 'no_customer' ELSE 'unsegmented' END AS reason,
       customer_id, coalesce(octet_length(message_value), 0) AS value_bytes
FROM decoded ANTI JOIN customer_segments USING (customer_id)
"""

RECOVERED_ORDERS = f"""
WITH {ORDERS}
SELECT message_id, arrived_at, {_ORDER}, segment_id
FROM live ANTI JOIN customer_segments USING (customer_id) JOIN segment_releases USING (customer_id)
WHERE released_at = (SELECT max(released_at) FROM segment_releases)
"""

ORDERS_WITHOUT_RESENDS = (
    f"WITH {ORDERS} SELECT DISTINCT ON (message_value) {_ORDER} FROM live"
)

ORDERS_SINCE_FIRST_START = f"""
WITH {ORDERS}
SELECT message_id, arrived_at, customer_id, total_price, segment_id
FROM live JOIN customer_segments USING (customer_id) WHERE arrived_at >= TIMESTAMP '2011-12-12'
"""

ORDERS_TAGGED_BY_RELEASE = f"""
WITH {ORDERS},
timed AS (
    SELECT message_id, customer_id, total_price, released_at
    FROM live ASOF JOIN (SELECT DISTINCT released_at FROM segment_releases)
      ON arrived_at >= released_at
)
SELECT timed.*, segment_id FROM timed JOIN segment_releases USING (customer_id, released_at)
"""
