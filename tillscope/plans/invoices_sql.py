"""DuckDB reference SQL for the invoice queries."""

from tillscope.plans.inputs_sql import CLEAN_LINES, CSV_LINES

# `readings`: each CSV line with its date parsed as both day-first and month-first.
_PARSED_DATES = rf"""{CSV_LINES},
readings AS (
    SELECT *, regexp_extract(invoice_date, '^\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d$') AS shaped,
           try_strptime(shaped, '%d/%m/%Y %H:%M') AS day_first,
           try_strptime(shaped, '%m/%d/%Y %H:%M') AS month_first
    FROM csv_lines
)"""

READ_RETAIL_CSV = f"WITH {CSV_LINES} SELECT * EXCLUDE (cells) FROM csv_lines"

LOAD_CSV_WITH_QUARANTINE = f"""
WITH {_PARSED_DATES},
outcomes AS (
    SELECT file_name,
           CASE WHEN len(cells) <> 8 THEN 'wrong_width'
                WHEN (cells[4] IS NOT NULL AND quantity IS NULL)
                  OR (cells[6] IS NOT NULL AND unit_price IS NULL)
                  OR (cells[7] IS NOT NULL AND customer_id IS NULL) THEN 'bad_number'
                WHEN quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
                 AND customer_id IS NOT NULL AND day_first IS NOT NULL THEN 'accepted'
                ELSE 'not_clean' END AS outcome
    FROM readings
)
SELECT file_name, count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'wrong_width') AS wrong_width,
       count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'not_clean') AS not_clean,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM (SELECT DISTINCT file_name FROM retail_csv_lines) LEFT JOIN outcomes USING (file_name)
GROUP BY file_name
"""

DATE_ORDER_AUDIT = f"""
WITH {_PARSED_DATES}
SELECT file_name,
       count(day_first) FILTER (month_first IS NULL) AS day_first_only,
       count(month_first) FILTER (day_first IS NULL) AS month_first_only,
       count(*) FILTER (day_first <> month_first) AS ambiguous,
       count(*) FILTER (day_first = month_first) AS same_either_way,
       count(*) FILTER (coalesce(day_first, month_first) IS NULL) AS unreadable,
       CASE sign(month_first_only - day_first_only)
            WHEN 1 THEN 'month_first' WHEN -1 THEN 'day_first' ELSE 'undecided' END AS verdict
FROM readings GROUP BY file_name
"""

VALUES_WITH_REPAIRED_DATES = f"""
WITH {_PARSED_DATES},
repaired AS (
    SELECT *, CASE verdict WHEN 'month_first' THEN month_first ELSE day_first END AS invoiced_at
    FROM readings JOIN ({DATE_ORDER_AUDIT}) USING (file_name)
)
SELECT customer_id, (DATE '2011-12-10' - max(invoiced_at)::DATE)::INT AS recency,
       count(DISTINCT invoice_no) AS frequency, sum(quantity * unit_price) AS monetary
FROM repaired
WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
  AND customer_id IS NOT NULL AND invoiced_at IS NOT NULL
GROUP BY customer_id
"""

RESENT_FILES = f"""
WITH {_PARSED_DATES},
files AS (
    SELECT file_name, count(*) AS data_lines,
           list_sort(list((invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                           customer_id, country))) AS content,
           sum(quantity * TRY_CAST(unit_price AS DECIMAL(28, 10)))
               FILTER (quantity > 0 AND unit_price > 0
                       AND customer_id IS NOT NULL AND day_first IS NOT NULL) AS amount
    FROM readings GROUP BY file_name
)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS copy_of, data_lines,
       round(coalesce(amount, 0), 4)::DOUBLE AS surplus_revenue
FROM files QUALIFY file_name <> copy_of
"""

CLEAN_RETAIL_LINES = f"""
WITH {CLEAN_LINES}
SELECT * EXCLUDE (amount, invoiced_at), quantity * unit_price AS total_price, invoiced_at FROM clean
"""

CLEANING_FUNNEL = f"""
WITH {CLEAN_LINES},
steps(step_no, step_name) AS (
    VALUES (0, 'all'), (1, 'quantity'), (2, 'unit_price'), (3, 'customer_id'), (4, 'invoice_date')
),
counted AS (
    SELECT step_no, step_name, count(present) AS lines_left,
           count(DISTINCT customer_id) AS customers_left
    FROM steps LEFT JOIN (SELECT *, 1 AS present FROM dated)
      ON (step_no < 1 OR quantity > 0)
     AND (step_no < 2 OR (unit_price > 0 AND isfinite(unit_price)))
     AND (step_no < 3 OR customer_id IS NOT NULL) AND (step_no < 4 OR invoiced_at IS NOT NULL)
    GROUP BY ALL
)
SELECT step_no, step_name, lines_left,
       coalesce(lag(lines_left) OVER (ORDER BY step_no) - lines_left, 0) AS lines_dropped,
       customers_left
FROM counted
"""

REPEATED_LINE_IMPACT = f"""
WITH {CLEAN_LINES},
every AS (SELECT customer_id, count(*) AS lines, sum(amount) AS amount FROM clean GROUP BY ALL),
once AS (
    SELECT customer_id, count(*) AS lines, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM clean) GROUP BY ALL
)
SELECT customer_id, every.lines AS clean_lines, every.lines - once.lines AS surplus_lines,
       every.amount::DOUBLE AS monetary, once.amount::DOUBLE AS monetary_once
FROM every JOIN once USING (customer_id) WHERE every.lines > once.lines
"""

MONETARY_NET_OF_CANCELLATIONS = f"""
WITH {CLEAN_LINES},
articles AS (
    SELECT customer_id, unit_price, sum(greatest(quantity, 0)) AS bought,
           -sum(least(quantity, 0)) AS cancelled,
           CASE WHEN stock_code IS NULL THEN bought
                ELSE list_reduce(list(quantity::BIGINT ORDER BY invoiced_at, quantity DESC),
                                 lambda held, moved: greatest(held + moved, 0), 0::BIGINT)
           END AS kept
    FROM dated
    WHERE quantity <> 0 AND unit_price > 0 AND isfinite(unit_price)
      AND customer_id IS NOT NULL AND invoiced_at IS NOT NULL
    GROUP BY customer_id, stock_code, unit_price
)
SELECT customer_id, sum(bought * unit_price) AS monetary,
       sum(bought - kept)::BIGINT AS returned_units,
       sum(cancelled - bought + kept)::BIGINT AS unmatched_units,
       sum(kept * unit_price) AS net_monetary
FROM articles GROUP BY customer_id HAVING sum(bought) > 0
"""

INVOICE_TOTALS = f"""
WITH {CLEAN_LINES}
SELECT customer_id, invoice_no, min(invoiced_at) AS invoiced_at, count(*) AS line_count,
       count(DISTINCT stock_code) AS products, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS invoice_total
FROM clean WHERE invoice_no IS NOT NULL GROUP BY customer_id, invoice_no
"""
