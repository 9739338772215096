"""DuckDB reference SQL for the marketing queries that have exact results."""

from tillscope.plans.inputs_sql import (
    CLEAN_LINES,
    CUSTOMER_VALUES,
    ORDERS,
    segment_name_sql,
)

SEGMENT_AUDIENCE_EXPORT = f"""
WITH {CUSTOMER_VALUES}
SELECT customer_id, recency, frequency, monetary, coalesce(segment_id, -1) AS segment_id,
       {segment_name_sql("coalesce(segment_id, -1)")} AS description
FROM rfm LEFT JOIN customer_segments USING (customer_id)
"""

UNSEGMENTED_LIVE_CUSTOMERS = f"""
WITH {ORDERS}, {CLEAN_LINES}
SELECT customer_id, count(*) AS live_orders,
       round(coalesce(sum(amount), 0), 4)::DOUBLE AS live_revenue,
       min(arrived_at) AS first_arrived_at,
       customer_id IN (SELECT customer_id FROM clean) AS has_history
FROM live ANTI JOIN customer_segments USING (customer_id) GROUP BY customer_id
"""

WIN_BACK_LIST = f"""
WITH {CUSTOMER_VALUES}, {ORDERS}
SELECT customer_id, recency, frequency, round(amount, 4)::DOUBLE AS monetary, segment_id,
       row_number() OVER (PARTITION BY segment_id ORDER BY round(amount, 4) DESC, customer_id)
           AS priority
FROM rfm JOIN customer_segments USING (customer_id) ANTI JOIN purchases USING (customer_id)
WHERE segment_id IN (1, 3) AND recency > 90
"""

SEGMENT_REVENUE_ROLLUP = f"""
WITH {CLEAN_LINES},
placed AS (
    SELECT customer_id, invoice_no, amount, coalesce(segment_id, -1) AS segment_id,
           coalesce(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country,
           date_trunc('month', invoiced_at)::DATE AS month_start
    FROM clean LEFT JOIN customer_segments USING (customer_id)
)
SELECT (3 - bit_count(grouping(segment_id, country, month_start)))::INT AS rollup_level,
       segment_id, country, month_start, sum(amount)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT (customer_id, invoice_no)) FILTER (invoice_no IS NOT NULL) AS invoices
FROM placed GROUP BY ROLLUP (segment_id, country, month_start) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_SEGMENT = f"""
WITH {CLEAN_LINES},
sales AS (
    SELECT segment_id, stock_code, sum(amount)::DOUBLE AS sold,
           round(sum(amount), 4)::DOUBLE AS revenue, count(DISTINCT customer_id) AS buyers
    FROM clean JOIN customer_segments USING (customer_id)
    WHERE stock_code IS NOT NULL GROUP BY ALL
)
SELECT segment_id,
       (row_number() OVER (PARTITION BY segment_id ORDER BY revenue DESC, stock_code))::INT
           AS product_rank,
       stock_code, revenue, buyers,
       (sold / sum(sold) OVER (PARTITION BY segment_id))
           / (sum(sold) OVER (PARTITION BY stock_code) / sum(sold) OVER ()) AS lift
FROM sales QUALIFY product_rank <= 10
"""

COHORT_RETENTION = f"""
WITH {CLEAN_LINES},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(invoiced_at))::DATE AS cohort_month
          FROM clean GROUP BY customer_id)
)
SELECT cohort_month, date_diff('month', cohort_month, invoiced_at::DATE)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(amount)::DOUBLE AS revenue
FROM clean JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size
"""

PURCHASE_INTERVALS = f"""
WITH {CLEAN_LINES},
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, invoiced_at::DATE AS day FROM clean)
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap,
       median(gap)::DOUBLE AS median_gap, max(gap)::INT AS longest_gap,
       (DATE '2011-12-10' - max(day))::INT AS recency, recency > longest_gap AS overdue
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
"""

CAMPAIGN_HOLDOUT_EFFECTS = f"""
WITH {ORDERS},
members AS (
    SELECT * FROM campaign_contacts WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, customer_id ORDER BY sent_at, contact_id) = 1
),
spending AS (
    SELECT campaign_id, members.customer_id, in_holdout, count(message_id) > 0 AS bought,
           coalesce(sum(amount), 0)::DOUBLE AS spend
    FROM members LEFT JOIN purchases ON purchases.customer_id = members.customer_id
         AND arrived_at >= sent_at AND arrived_at < sent_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
SELECT campaign_id, coalesce(segment_id, -1) AS segment_id,
       count(*) FILTER (NOT in_holdout) AS treated_customers,
       count(*) FILTER (NOT in_holdout AND bought) AS treated_buyers,
       coalesce(sum(spend) FILTER (NOT in_holdout), 0) AS treated_revenue,
       count(*) FILTER (in_holdout) AS control_customers,
       count(*) FILTER (in_holdout AND bought) AS control_buyers,
       coalesce(sum(spend) FILTER (in_holdout), 0) AS control_revenue,
       avg(bought::INT) FILTER (NOT in_holdout) - avg(bought::INT) FILTER (in_holdout)
           AS conversion_lift,
       avg(spend) FILTER (NOT in_holdout) - avg(spend) FILTER (in_holdout) AS spend_lift,
       sqrt(var_samp(spend) FILTER (NOT in_holdout) / treated_customers
            + var_samp(spend) FILTER (in_holdout) / control_customers) AS spend_lift_error
FROM spending LEFT JOIN customer_segments USING (customer_id) GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH RECURSIVE {CLEAN_LINES},
contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, invoice_no) AS basket, stock_code
    FROM clean WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
),
total AS (SELECT count(DISTINCT basket) AS n FROM contents),
held AS (
    SELECT DISTINCT basket, []::VARCHAR[] AS items FROM contents
    UNION ALL
    SELECT basket, list_append(items, stock_code) FROM held JOIN contents USING (basket)
    WHERE items = [] OR stock_code > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, stock_code)
            >= (SELECT greatest(n / 500, 10) FROM total)
),
sets AS (SELECT items, count(*) AS baskets FROM held GROUP BY items),
members AS (SELECT items, baskets, unnest(items) AS then_product FROM sets WHERE len(items) > 1)
SELECT given.items AS if_products, then_product, members.baskets,
       members.baskets / given.baskets AS confidence,
       confidence / (alone.baskets / (SELECT n FROM total)) AS lift
FROM members
JOIN sets given ON given.items = [item FOR item IN members.items IF item <> then_product]
JOIN sets alone ON alone.items = [then_product]
WHERE 5 * members.baskets >= given.baskets
"""
