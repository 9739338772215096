"""DuckDB reference SQL for the customer RFM queries."""

from tillscope.plans.inputs_sql import (
    CLEAN_LINES,
    CSV_LINES,
    CUSTOMER_VALUES,
    SCALED_VALUES,
)

_FEATURES = "(VALUES ('recency'), ('frequency'), ('monetary')) features(feature)"
_FEATURE_VALUE = """CASE feature WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency
                    ELSE monetary END"""

CUSTOMER_RFM = f"WITH {CUSTOMER_VALUES} SELECT * EXCLUDE (amount) FROM rfm"

RFM_FROM_ORDERS = """
SELECT o_custkey AS customer_id, (DATE '2001-08-02' - max(o_orderdate)::DATE)::INT AS recency,
       count(DISTINCT o_orderkey) AS frequency, sum(o_totalprice) AS monetary
FROM orders
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
  AND o_totalprice > 0 AND isfinite(o_totalprice)
GROUP BY o_custkey
"""

TOP_CUSTOMERS_BY_SPEND = f"""
WITH {CUSTOMER_VALUES}
SELECT (row_number() OVER (ORDER BY round(amount, 4) DESC, customer_id))::INT AS spend_rank,
       customer_id, recency, frequency, round(amount, 4)::DOUBLE AS monetary
FROM rfm QUALIFY spend_rank <= 5
"""

FEATURE_STATISTICS = f"""
WITH {CUSTOMER_VALUES}
SELECT feature, count(x) AS customers, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT feature, {_FEATURE_VALUE} AS x FROM {_FEATURES} LEFT JOIN rfm ON true)
GROUP BY feature
"""

SCALED_FEATURES = f"WITH {SCALED_VALUES} SELECT * FROM scaled"

RFM_INCREMENTAL_MERGE = f"""
WITH {CSV_LINES},
both_sources AS (
    SELECT * FROM retail_lines UNION ALL SELECT * EXCLUDE (file_name, cells) FROM csv_lines
),
{CUSTOMER_VALUES.replace("FROM retail_lines", "FROM both_sources")}
SELECT * EXCLUDE (amount) FROM rfm
"""

RFM_MONTHLY_BACKFILL = f"""
WITH {CLEAN_LINES},
snapshots AS (SELECT make_date(2011, month, 1) AS snapshot_date FROM range(1, 13) months(month))
SELECT snapshot_date, customer_id, (snapshot_date - max(invoiced_at)::DATE)::INT AS recency,
       count(DISTINCT invoice_no) AS frequency, sum(amount)::DOUBLE AS monetary
FROM snapshots JOIN clean ON invoiced_at < snapshot_date GROUP BY snapshot_date, customer_id
"""

RFM_QUINTILE_SCORES = f"""
WITH {CUSTOMER_VALUES},
worse AS (
    SELECT customer_id, count(*) OVER () AS n, rank() OVER (ORDER BY recency DESC) - 1 AS r,
           rank() OVER (ORDER BY frequency) - 1 AS f,
           rank() OVER (ORDER BY round(amount, 4)) - 1 AS m
    FROM rfm
)
SELECT customer_id, (1 + 5 * r // n)::INT AS r_score, (1 + 5 * f // n)::INT AS f_score,
       (1 + 5 * m // n)::INT AS m_score, concat(r_score, f_score, m_score) AS rfm_code
FROM worse
"""

RFM_OUTLIERS = f"""
WITH {CUSTOMER_VALUES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM (SELECT customer_id, 'frequency' AS feature, frequency AS x FROM rfm
          UNION ALL SELECT customer_id, 'monetary', round(amount, 4) FROM rfm)
),
fences AS (
    SELECT feature, 4 * max(x) FILTER (place = ceil(3 * n / 4))
                  - 3 * max(x) FILTER (place = ceil(n / 4)) AS fence
    FROM placed GROUP BY feature
)
SELECT customer_id, feature, x::DOUBLE AS feature_value, fence::DOUBLE AS upper_fence
FROM placed JOIN fences USING (feature) WHERE x > fence
"""

FEATURE_DRIFT = f"""
WITH {CLEAN_LINES},
snapshots AS (
    SELECT is_baseline, day - max(invoiced_at)::DATE AS recency,
           count(DISTINCT invoice_no) AS frequency, round(sum(amount), 4) AS monetary
    FROM (VALUES (true, DATE '2011-06-10'), (false, DATE '2011-12-10')) days(is_baseline, day)
    JOIN clean ON invoiced_at < day GROUP BY is_baseline, day, customer_id
),
sizes AS (
    SELECT count(*) FILTER (is_baseline) AS baseline_customers,
           count(*) FILTER (NOT is_baseline) AS current_customers
    FROM snapshots
),
placed AS (
    SELECT is_baseline, feature, {_FEATURE_VALUE} AS x,
           row_number() OVER (PARTITION BY is_baseline, feature ORDER BY x) AS place
    FROM snapshots, {_FEATURES}
),
edges AS (
    SELECT DISTINCT feature, x AS edge FROM placed, sizes, range(1, 10) tenths(tenth)
    WHERE is_baseline AND place = ceil(tenth * baseline_customers / 10)
),
binned AS (
    SELECT is_baseline, feature,
           (SELECT count(*) FROM edges WHERE edges.feature = placed.feature AND edge < x) AS bin
    FROM placed
),
shares AS (
    SELECT feature, greatest(count(*) FILTER (is_baseline) / baseline_customers, 0.0001) AS p,
           greatest(count(*) FILTER (NOT is_baseline) / current_customers, 0.0001) AS q
    FROM binned, sizes WHERE baseline_customers > 0 AND current_customers > 0
    GROUP BY feature, bin, baseline_customers, current_customers
)
SELECT feature, baseline_customers, current_customers,
       (SELECT sum((q - p) * ln(q / p)) FROM shares WHERE shares.feature = features.feature)
           AS stability_index
FROM {_FEATURES}, sizes
"""

REVENUE_CONCENTRATION = f"""
WITH {CUSTOMER_VALUES}
SELECT customer_id, spend::DOUBLE AS monetary, row_number() OVER ranked AS spend_rank,
       spend_rank / count(*) OVER () AS customer_share,
       (sum(spend) OVER ranked)::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE AS revenue_share
FROM (SELECT customer_id, round(amount, 4) AS spend FROM rfm)
WINDOW ranked AS (ORDER BY spend DESC, customer_id)
"""
