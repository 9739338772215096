"""Tests for decoding and publishing order messages. Malformed messages and credentials are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import shops
from tests.comparing import assert_same_rows
from tillscope.operators.orders import decode_messages, decode_orders, encode_orders
from tillscope.plans import inputs, live_orders
from tillscope.schemas import MESSAGE_SCHEMA, ORDER_COLUMNS
from tillscope.sources.messages import FolderLog, KafkaLog, from_kafka_records
from tillscope.support.frames import create_small_dataframe

INVALID_PAYLOADS = [
    None,
    b"",
    b"7",
    b'""',
    b"null",
    b'[{"CustomerID":1}]',
    b'{"CustomerID":1} x',
    b'{"CustomerID":1}}',
    b'{"CustomerID":1}]}',
    b'{"CustomerID":1}],"x":[1',
    b'{"CustomerID":1},"x":1',
    b'{"CustomerID":1}{"CustomerID":2}',
    b'{"CustomerID":1},{"CustomerID":2}',
    b'{"CustomerID":1,}',
    b'{"CustomerID":01}',
    b"{'CustomerID':1}",
    b'{"CustomerID":1,"UnitPrice":NaN}',
    b'{"CustomerID":1,"Country":"\xff"}',
    b'{"CustomerID":1,"Country":"a\nb"}',
    b'{"CustomerID":1,"Country":"a\\qb"}',
    b'{"CustomerID":1,"Quantity":"2","Note":{}',
    b'{"CustomerID":1,2:3}',
    b'{"CustomerID":1,"Quantity":1.}',
    b'{"CustomerID":1,"Quantity":1 2}',
    b'{"CustomerID":1,"Country":"x\\1}',
]
LONG_NUMBER = b"9" * 1500
VALID_PAYLOADS = {
    b"{}": {},
    b' {"CustomerID":1}\n': {"customer_id": 1},
    b'{"customerid":1,"Other":{"CustomerID":2}}': {},
    b'{"CustomerID":1e2}': {},
    b'{"CustomerID":9223372036854775808}': {},
    b'{"CustomerID":9223372036854775807,"Quantity":2147483648}': {
        "customer_id": 2**63 - 1
    },
    b'{"CustomerID":1,"CustomerID":2}': {"customer_id": 2},
    b'{"CustomerID":"1","CustomerID":2}': {"customer_id": 2},
    b'{"CustomerID":1,"CustomerID":"2"}': {},
    b'{"Quantity":7.0,"UnitPrice":7}': {"unit_price": 7.0},
    b'{"Quantity":"7","UnitPrice":0.1}': {"unit_price": 0.1},
    b'{"Quantity":7,"UnitPrice":"NaN"}': {"quantity": 7},
    b'{"Quantity":7,"UnitPrice":1e999}': {"quantity": 7},
    b'{"Quantity":[7],"UnitPrice":true,"Country":"\\u00e9}"}': {"country": "é}"},
    b'{"InvoiceNo":12,"Country":{"a":[1]}}': {
        "invoice_no": "12",
        "country": '{"a":[1]}',
    },
    b'{"CustomerID":1,"fault":"x","closed":false}': {"customer_id": 1},
    b'{"CustomerID":1,"Quantity":{"a":1,"a":2}}': {"customer_id": 1},
    b'{"CustomerID":1,"Quantity":%s,"Other":%s}'
    % (LONG_NUMBER, LONG_NUMBER): {"customer_id": 1},
    b'{"UnitPrice":0.%s,"Country":%s}'
    % (LONG_NUMBER, LONG_NUMBER): {"unit_price": 1, "country": LONG_NUMBER.decode()},
    b'{"CustomerID":1,"Other":%s%s}' % (b"[" * 997, b"]" * 997): {"customer_id": 1},
    b'{"InvoiceNo":12345678.0}': {"invoice_no": "12345678.0"},
    b'{"InvoiceNo":1e999}': {"invoice_no": "1e999"},
    b'{"InvoiceNo":-0,"Country":true}': {"invoice_no": "-0", "country": "true"},
    b'{"InvoiceNo":"1.50:","Country":":"}': {"invoice_no": "1.50:", "country": ":"},
    b'{"Country":[1.50,"2:",":\\"",null]}': {"country": '[1.50,"2:",":\\"",null]'},
    b'{"Quantity":"7:","UnitPrice":1E2}': {"unit_price": 100.0},
}


def decode(spark, payloads):
    messages = create_small_dataframe(
        spark, [(payload,) for payload in payloads], "message_value binary"
    )
    return decode_messages(messages).collect()


def round_to_cents(price):
    return float(Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def get_non_null_fields(row):
    return {name: row[name] for name in ORDER_COLUMNS if row[name] is not None}


def test_invalid_payloads_decode_to_null_fields(spark):
    assert [
        row
        for row in decode(spark, INVALID_PAYLOADS)
        if row.is_object or get_non_null_fields(row)
    ] == []


def test_invalid_field_is_nulled_without_affecting_other_fields(spark):
    rows = decode(spark, VALID_PAYLOADS)
    assert {
        bytes(row.message_value): get_non_null_fields(row)
        for row in rows
        if row.is_object
    } == VALID_PAYLOADS


def test_dead_letter_reason_depends_only_on_payload_format_and_customer(
    spark, tmp_path
):
    payloads = [*INVALID_PAYLOADS, *VALID_PAYLOADS]
    messages = [
        (message_id, shops.LIVE_WEEK_START, None, payload)
        for message_id, payload in enumerate(payloads)
    ]
    shop = shops.write_shop(tmp_path, order_messages=messages)
    dead_letters = (
        live_orders.stream_dead_letters(spark, shop).orderBy("message_id").collect()
    )
    assert [row.reason for row in dead_letters] == [
        *("malformed" if payload else "empty" for payload in INVALID_PAYLOADS),
        *(
            "unsegmented" if "customer_id" in fields else "no_customer"
            for fields in VALID_PAYLOADS.values()
        ),
    ]


def test_concurrent_publishers_assign_unique_message_ids(spark, tmp_path):
    shops.write_table(
        tmp_path / "earlier",
        MESSAGE_SCHEMA,
        [shops.make_message(2**33, shops.LIVE_WEEK_START)],
    )
    log = FolderLog(str(tmp_path))
    messages = spark.range(10).selectExpr(
        "X'31' AS message_key", "X'7B7D' AS message_value"
    )
    with ThreadPoolExecutor() as pool:
        list(pool.map(log.publish, [messages] * 4))
    assert log.read(spark).select("message_id").distinct().count() == 41


@pytest.mark.parametrize(
    "shop", ["small_shop", "odd_shop", "empty_shop"], indirect=True
)
def test_published_messages_match_cleaned_invoice_lines(spark, shop):
    expected = [
        {
            "CustomerID": line.customer_id,
            "InvoiceNo": line.invoice_no,
            "Quantity": line.quantity,
            "UnitPrice": round_to_cents(line.unit_price),
            "Country": line.country,
            "InvoiceDate": line.invoiced_at.isoformat(timespec="minutes"),
        }
        for line in inputs.history(spark, shop).collect()
    ]
    rows = live_orders.publish_order_messages(spark, shop).collect()
    published = [json.loads(row.message_value) for row in rows]
    assert sorted(map(repr, published)) == sorted(map(repr, expected))
    for row, order in zip(rows, published):
        assert (row.message_key, *row[2:]) == (
            str(order["CustomerID"]),
            *order.values(),
        )


def test_streaming_read_matches_batch_read(spark, odd_shop, tmp_path):
    log = FolderLog(str(tmp_path / "log"))
    lines = inputs.history(spark, odd_shop)
    log.publish(encode_orders(lines))
    log.publish(encode_orders(lines))
    writer = decode_orders(log.stream(spark)).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(streamed, decode_orders(log.read(spark)))
    assert streamed.select("message_id").distinct().count() == 2 * lines.count()


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    sent_at = datetime(2011, 12, 10, 8, 0, 0, 1, tzinfo=UTC)
    records = spark.createDataFrame(
        [
            (b"1", b"{}", partition, offset, sent_at)
            for partition in (0, 1)
            for offset in (0, 1)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages = from_kafka_records(records).collect()
    assert len({row.message_id for row in messages}) == 4
    assert {row.arrived_at for row in messages} == {sent_at.replace(tzinfo=None)}


def test_kafka_credentials_are_passed_to_connector_but_hidden_from_repr():
    log = KafkaLog(
        "broker:9092", "orders", options={"kafka.sasl.jaas.config": "made-up secret"}
    )
    assert log.source_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "kafka.sasl.jaas.config": "made-up secret",
    }
    assert log.sink_options()["kafka.sasl.jaas.config"] == "made-up secret"
    assert "secret" not in repr(log)
