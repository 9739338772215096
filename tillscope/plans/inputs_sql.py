"""Shared common table expressions (CTEs) for the DuckDB reference SQL."""

# `dated`: all lines with a parsed timestamp. `clean`: valid purchases, with a decimal `amount`.
CLEAN_LINES = """
dated AS (
    SELECT *, CASE WHEN regexp_full_match(invoice_date, '\\d\\d?/\\d\\d?/\\d{4} \\d\\d?:\\d\\d')
                   THEN try_strptime(invoice_date, '%d/%m/%Y %H:%M') END AS invoiced_at
    FROM retail_lines
),
clean AS (
    SELECT *, quantity * TRY_CAST(unit_price AS DECIMAL(28, 10)) AS amount
    FROM dated
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
      AND customer_id IS NOT NULL AND invoiced_at IS NOT NULL
)"""

# `rfm`: RFM values per customer, with `amount` as the exact decimal form of `monetary`.
CUSTOMER_VALUES = f"""{CLEAN_LINES},
rfm AS (
    SELECT customer_id, (DATE '2011-12-10' - max(invoiced_at)::DATE)::INT AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(amount)::DOUBLE AS monetary,
           sum(amount) AS amount
    FROM clean GROUP BY customer_id
)"""

# `scaled`: each RFM feature divided by its sample standard deviation.
SCALED_VALUES = f"""{CUSTOMER_VALUES},
scaled AS (
    SELECT customer_id,
           coalesce(recency / nullif(stddev_samp(recency) OVER (), 0), 0) AS scaled_recency,
           coalesce(frequency / nullif(stddev_samp(frequency) OVER (), 0), 0) AS scaled_frequency,
           coalesce(monetary / nullif(stddev_samp(monetary) OVER (), 0), 0) AS scaled_monetary
    FROM rfm
)"""

# `csv_lines`: the typed data lines of the archived files, with their raw fields in `cells`.
CSV_LINES = r"""
csv_text AS (
    SELECT file_name, line_no,
           array_to_string([chr(('0x' || pair)::INT)
                            FOR pair IN regexp_extract_all(hex(raw_line), '..')], '') AS line
    FROM retail_csv_lines
),
csv_cells AS (
    SELECT file_name,
           [nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM csv_text WHERE regexp_matches(line, '[^\x00-\x20]')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
),
csv_lines AS (
    SELECT file_name, cells[1] AS invoice_no, cells[2] AS stock_code, cells[3] AS description,
           CASE WHEN regexp_full_match(cells[4], '[+-]?\d+')
                THEN TRY_CAST(cells[4] AS INT) END AS quantity,
           cells[5] AS invoice_date,
           CASE WHEN regexp_full_match(cells[6],
                         ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity) *|-?Inf')
                THEN TRY_CAST(cells[6] AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_full_match(cells[7], '[+-]?\d+')
                THEN TRY_CAST(cells[7] AS BIGINT) END AS customer_id,
           cells[8] AS country, cells
    FROM csv_cells
)"""

# `decoded`: all parsed messages. `live`: orders. `purchases`: orders with quantity and price > 0.
ORDERS = r"""
documents AS (
    SELECT *, CASE WHEN json_valid(try(decode(message_value)))
                   THEN try(decode(message_value)) END AS body
    FROM order_messages
),
decoded AS (
    SELECT message_id, arrived_at, message_value, json_type(body) = 'OBJECT' AS is_object,
           CASE WHEN json_type(body, '$.CustomerID') LIKE '%BIGINT'
                THEN TRY_CAST(body ->> '$.CustomerID' AS BIGINT) END AS customer_id,
           body ->> '$.InvoiceNo' AS invoice_no,
           CASE WHEN json_type(body, '$.Quantity') LIKE '%BIGINT'
                THEN TRY_CAST(body ->> '$.Quantity' AS INT) END AS quantity,
           CASE WHEN json_type(body, '$.UnitPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(body ->> '$.UnitPrice' AS DOUBLE) END AS unit_price,
           body ->> '$.Country' AS country, body ->> '$.InvoiceDate' AS invoice_date
    FROM documents
),
live AS (
    SELECT *, quantity * unit_price AS total_price,
           quantity * TRY_CAST(unit_price AS DECIMAL(28, 10)) AS amount,
           CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
                THEN TRY_CAST(invoice_date || ':00' AS TIMESTAMP)
                WHEN regexp_full_match(invoice_date,
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN TRY_CAST(invoice_date[:26] AS TIMESTAMP) END AS ordered_at
    FROM decoded WHERE customer_id IS NOT NULL
),
purchases AS (SELECT * FROM live WHERE quantity > 0 AND unit_price > 0)"""

# `lookups`: the requests with their parameters parsed.
LOOKUPS = r"""
typed_in AS (
    SELECT *, regexp_extract(order_value_text,
                             '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS number
    FROM lookup_requests
),
lookups AS (
    SELECT request_id, requested_at,
           CASE WHEN coalesce(customer_text, '') = '' THEN 12345
                WHEN regexp_full_match(customer_text, ' *[+-]?\d+ *')
                THEN TRY_CAST(customer_text AS BIGINT) END AS customer_id,
           CASE WHEN isfinite(TRY_CAST(number AS DOUBLE)) AND TRY_CAST(number AS DOUBLE) <> 0
                THEN coalesce(round(TRY_CAST(number AS DECIMAL(38, 18)), 2)::DOUBLE,
                              TRY_CAST(number AS DOUBLE))
                ELSE 150 END AS new_order_value
    FROM typed_in
)"""


def segment_name_sql(segment_id: str) -> str:
    """Build a CASE expression that maps a segment ID to its name."""
    return f"""CASE {segment_id} WHEN 0 THEN 'Churn Risk' WHEN 1 THEN 'Loyal / Frequent'
        WHEN 2 THEN 'New / Promising' WHEN 3 THEN 'High Value VIP'
        WHEN -1 THEN 'Unclassified' ELSE 'Unknown' END"""


def nearest_centre(recency: str, frequency: str, monetary: str) -> str:
    """Build SQL for a struct of the nearest centroid's squared `distance` and `segment_id`."""
    features = {"recency": recency, "frequency": frequency, "monetary": monetary}
    squared_distance = " + ".join(
        f"coalesce(pow({expr} - centre.{name}, 2) / nullif(pow(centre.{name}_unit, 2), 0), 0)"
        for name, expr in features.items()
    )
    return f"""(SELECT min({{'distance': {squared_distance}, 'segment_id': centre.segment_id}})
        FROM segment_centres centre)"""


def mean_in_cents(total: str, count: str) -> str:
    """Build SQL for decimal `total / count`, rounded half away from zero to two decimal places."""
    scaled_total = f"(abs({total})::DECIMAL(28, 8) * 100000000)::HUGEINT"
    return f"sign({total}) * (({scaled_total} + {count} * 500000) // ({count} * 1000000)) / 100"
