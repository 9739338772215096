"""Schema definitions for the retail datasets."""

# Invoice line columns and their data types, in source file order.
INVOICE_COLUMNS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}
INVOICE_LINE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in INVOICE_COLUMNS.items()
)

# Order message fields as (JSON field, column name, data type), in serialisation order.
ORDER_FIELDS = (
    ("CustomerID", "customer_id", "bigint"),
    ("InvoiceNo", "invoice_no", "string"),
    ("Quantity", "quantity", "int"),
    ("UnitPrice", "unit_price", "double"),
    ("Country", "country", "string"),
    ("InvoiceDate", "invoice_date", "string"),
)
ORDER_COLUMNS = tuple(column for _, column, _ in ORDER_FIELDS)
ORDER_SCHEMA = ", ".join(f"{column} {dtype}" for _, column, dtype in ORDER_FIELDS)

MESSAGE_SCHEMA = "message_id bigint, arrived_at timestamp_ntz, message_key binary, message_value binary"
REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz, customer_text string, order_value_text string"
CENTRES_SCHEMA = (
    "segment_id bigint, recency double, frequency double, monetary double, "
    "recency_unit double, frequency_unit double, monetary_unit double"
)

# Schemas of the tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "retail_lines": INVOICE_LINE_SCHEMA,
    "retail_csv_lines": (
        "file_name string, line_no bigint, delivered_at timestamp_ntz, raw_line binary"
    ),
    "order_messages": MESSAGE_SCHEMA,
    "lookup_requests": REQUEST_SCHEMA,
    "customer_segments": "customer_id bigint, segment_id bigint",
    "segment_releases": "customer_id bigint, released_at timestamp_ntz, segment_id bigint",
    "segment_centres": CENTRES_SCHEMA,
    "campaign_contacts": (
        "contact_id bigint, campaign_id bigint, customer_id bigint, sent_at timestamp_ntz, "
        "in_holdout boolean"
    ),
}
