"""Decode and encode JSON order messages in streaming or batch DataFrames.

A message has the columns `message_id`, `arrived_at`, `message_key` and `message_value`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    greatest,
    is_valid_utf8,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from tillscope.functions.dates import format_iso_minute, parse_iso_local_time
from tillscope.functions.money import line_total
from tillscope.schemas import ORDER_FIELDS
from tillscope.support.frames import with_column_evaluated_once

_TYPED_FIELDS = ", ".join(
    f"{field} {data_type}" for field, _, data_type in ORDER_FIELDS
)
# The fallback path first rewrites each string "x" as ":x" and each number 1 as "1:". The parser
# then validates only the structure and preserves every number verbatim, regardless of length.
_MARKED_FIELDS = ", ".join(f"`:{field}` string" for field, _, _ in ORDER_FIELDS)
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_MARK_REPLACEMENT = rf'(?s)"({_STRING_BODY})(?:"|.*)|({_NUMBER})(?!\s*+:)', '"$2:$1"'
_UNMARK_REPLACEMENT = rf'("):({_STRING_BODY})"|"({_NUMBER}):"', "$1$2$1$3"
# Matches the start of a number or array that the fast path may have reformatted in a string field.
_REFORMATTED_VALUE_PATTERN = r'^(-?\d++\.\d|0$|[\["])'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add `is_object` and the six order fields (null if unparseable) without dropping any messages.

    Most messages take the fast path and are parsed directly into their types. However, `from_json`
    reports a type mismatch as a corrupt record, ignores content after an object, and reformats
    numbers in string fields. The few ambiguous messages are reparsed by a slower fallback path.
    Spark's parser supports 998 levels of nesting; deeper messages are treated as malformed.
    """
    payload = col("message_value").cast("string")
    fast_result = col("quick")
    fallback_result = col("careful")
    fallback_json = col("doubtful")
    # An object has no trailing content if its first `}` is the last byte.
    has_no_trailing_content = (
        octet_length(substring_index(payload, "}", 1)) == octet_length(payload) - 1
    )
    string_fields = (
        fast_result[field]
        for field, _, data_type in ORDER_FIELDS
        if data_type == "string"
    )
    maybe_reformatted = greatest(
        *(value.rlike(_REFORMATTED_VALUE_PATTERN) for value in string_fields),
        lit(False),
    )
    is_unambiguous = (
        fast_result.isNotNull()
        & fast_result["fault"].isNull()
        & has_no_trailing_content
        & ~maybe_reformatted
    )
    # Text that parses both as a field value and as an array's only element is exactly one JSON value.
    as_field = _wrap_text('{"body":', fallback_json, "}")
    as_element = _wrap_text("[", fallback_json, "]")
    is_single_value = fallback_result["fault"].isNull() & (
        json_array_length(as_element) == 1
    )
    order = when(fallback_json.isNull(), fast_result.dropFields("fault")).when(
        fallback_result["body"].isNotNull() & is_single_value,
        _cast_order_fields(fallback_result["body"]),
    )
    parsed_df = (
        messages_df.withColumn("quick", _parse_json(payload, _TYPED_FIELDS))
        .withColumn(
            "doubtful",
            when(~is_unambiguous, regexp_replace(payload, *_MARK_REPLACEMENT)),
        )
        .withColumn("careful", _parse_json(as_field, f"body struct<{_MARKED_FIELDS}>"))
    )
    decoded_df = with_column_evaluated_once(
        parsed_df, "order", when(is_valid_utf8(payload), order)
    )
    fields = {column: col(f"order.{field}") for field, column, _ in ORDER_FIELDS}
    price = fields["unit_price"]
    fields["unit_price"] = when(F.abs(price) < float("inf"), price)
    fields["is_object"] = col("order").isNotNull()
    return decoded_df.select(
        *messages_df.columns, *(value.alias(name) for name, value in fields.items())
    )


def decode_trusted_messages(messages_df: DataFrame) -> DataFrame:
    """Add the six order fields to messages from `encode_orders`, which need no validation."""
    order = from_json(col("message_value").cast("string"), _TYPED_FIELDS)
    fields = (col("order")[field].alias(column) for field, column, _ in ORDER_FIELDS)
    return with_column_evaluated_once(messages_df, "order", order).select(
        *messages_df.columns, *fields
    )


def _parse_json(text: Column, schema_ddl: str) -> Column:
    return from_json(text, f"{schema_ddl}, fault string", _STRICT_JSON_OPTIONS)


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))


def _cast_order_fields(marked_order: Column) -> Column:
    """Convert marked values to a typed order struct.

    A numeric field is null unless it holds a JSON number that fits its data type.
    """
    fields = []
    for field, _, data_type in ORDER_FIELDS:
        value = marked_order[f":{field}"]
        number_text = substring_index(value, ":", 1)
        if data_type == "string":
            value = (
                when(value.startswith(":"), substr(value, lit(2)))
                .when(value.endswith(":"), number_text)
                .otherwise(regexp_replace(value, *_UNMARK_REPLACEMENT))
            )
        else:
            number_pattern = _NUMBER if data_type == "double" else r"-?\d++"
            value = when(
                value.rlike(f"^{number_pattern}:"), number_text.try_cast(data_type)
            )
        fields.append(value.alias(field))
    return struct(*fields)


def decode_orders(messages_df: DataFrame) -> DataFrame:
    """Decode messages that have a customer ID into orders with `total_price` and `ordered_at`.

    Orders with zero or negative amounts or unparseable dates are not filtered out here.
    """
    return (
        decode_messages(messages_df)
        .filter(col("customer_id").isNotNull())
        .drop("message_key", "message_value", "is_object")
        .withColumns(
            {
                "total_price": line_total(),
                "ordered_at": parse_iso_local_time(col("invoice_date")),
            }
        )
    )


def is_purchase() -> Column:
    """True for an order with a positive quantity and price."""
    return (col("quantity") > 0) & (col("unit_price") > 0)


def has_valid_date() -> Column:
    """True for an order whose invoice date was parsed successfully."""
    return col("ordered_at").isNotNull()


def orders_as_lines(orders_df: DataFrame) -> DataFrame:
    """Convert orders that would pass batch cleaning to clean invoice lines."""
    return orders_df.filter(is_purchase() & has_valid_date()).withColumnRenamed(
        "ordered_at", "invoiced_at"
    )


def encode_orders(lines_df: DataFrame) -> DataFrame:
    """Serialize clean lines to `message_key` (customer ID) and `message_value` (JSON).

    Prices are rounded to two decimal places.
    """
    formatted_cols = {
        "unit_price": F.round("unit_price", 2),
        "invoice_date": format_iso_minute(col("invoiced_at")),
    }
    order = struct(
        *(
            formatted_cols.get(column, col(column)).alias(field)
            for field, column, _ in ORDER_FIELDS
        )
    )
    return lines_df.select(
        col("customer_id").cast("string").cast("binary").alias("message_key"),
        to_json(order, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("message_value"),
    )
