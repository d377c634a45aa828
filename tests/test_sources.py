"""Tests for order file and JSON message ingestion. All lines and payloads, including corrupt ones, are synthetic."""

import gzip

from tests.support import assert_rows
from tierwise.plans.landing import (
    MALFORMED_LINES,
    UNUSABLE_MESSAGES,
    ingest_change_messages,
    ingest_order_files,
)
from tierwise.plans.refresh import refresh
from tierwise.retail import CUSTOMERS_CDF, CUSTOMERS_HISTORY, ORDERS_CLEAN, ORDERS_RAW
from tierwise.sources import order_files, schemas
from tierwise.sources.change_messages import parse_messages
from tierwise.sources.tables import create_local_dataframe

HEADER = "order_id,customer_id,quantity,unit_price"

REJECT_REASON_BY_PAYLOAD = {
    '{"customer_id": "", "sequence_num": -1}': None,
    '{"extra": {"a": [1]}, "sequence_num": 9223372036854775807, "customer_id": "k"}\n': None,
    None: "malformed",
    "": "malformed",
    "[1]": "malformed",
    '{"customer_id": "k", "sequence_num": 1': "malformed",
    '{"customer_id": "k", "sequence_num": 1,}': "malformed",
    '{"customer_id": "k", "sequence_num": 1}, 2': "malformed",
    '{"customer_id": "k", "sequence_num": 01}': "malformed",
    '{"customer_id": "k", "sequence_num": NaN}': "malformed",
    '{"customer_id": 7, "sequence_num": "1"}': "no_key",
    '{"CUSTOMER_ID": "k", "sequence_num": 1}': "no_key",
    '{"customer_id": "k", "sequence_num": null}': "no_sequence",
    '{"customer_id": "k", "sequence_num": "1"}': "bad_sequence",
    '{"customer_id": "k", "sequence_num": 1.0}': "bad_sequence",
    '{"customer_id": "k", "sequence_num": 9223372036854775808}': "bad_sequence",
}


def make_messages_df(spark, *payloads):
    return create_local_dataframe(spark, enumerate(payloads), schemas.CHANGE_MESSAGES)


def test_order_files_are_ingested_with_source_file_names(namespace, tmp_path):
    (tmp_path / "day 1+2 (50%).csv").write_text(
        f"{HEADER}\r\n1, k ,2, 0.5\r\n\r\n,,3,\r\n2,k,1.5,1\r\n3,k\r\n"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"4,k,1,-2\n"))
    for _ in range(2):
        assert ingest_order_files(namespace, str(tmp_path)).is_success

    file_name = "day 1+2 (50%).csv"
    expected_orders = [
        (file_name, 1, " k ", 2, 0.5),
        (file_name, None, None, 3, None),
        ("packed.csv.gz", 4, "k", 1, -2.0),
    ]
    assert_rows(namespace.read(ORDERS_RAW), expected_orders)
    assert_rows(
        namespace.read(MALFORMED_LINES), [(file_name, "2,k,1.5,1"), (file_name, "3,k")]
    )
    assert refresh(namespace, tables={ORDERS_CLEAN}).is_success
    assert_rows(
        namespace.read(ORDERS_CLEAN), [(1, " k ", 2, 0.5, 1.0), (4, "k", 1, -2.0, -2.0)]
    )


def test_archived_lines_round_trip(spark, tmp_path):
    file_names = [
        ".hidden",
        "_temporary",
        "a b+c%20d",
        "ü*?[1]{2}:.gz",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    file_names += ["я" * 127 + "a", "b._COPYING_", "Case.csv", "case.csv"]
    lines = [
        (file_name, text)
        for file_name in file_names
        for text in ("", " padded ", '"quoted",\\', '"quoted",\\')
    ]
    order_files.write_lines(
        create_local_dataframe(spark, lines, "file_name string, line_text string"),
        str(tmp_path),
    )
    assert_rows(order_files.read_lines(spark, str(tmp_path)), lines)


def test_cast_errors_distinguish_overflow_from_malformed_values(spark):
    lines = [
        "9223372036854775808,k,2147483647,1e3",
        " 1 ,k,-2147483649, ",
        "+1,k,,",
        "x,k,x",
        HEADER,
    ]
    errors_df = order_files.find_cast_errors(
        create_local_dataframe(spark, enumerate(lines), "line int, line_text string")
    )
    assert_rows(
        errors_df.drop("line_text"),
        [
            (0, "order_id", "9223372036854775808", "overflow"),
            (0, "unit_price", "1e3", "malformed"),
            (1, "quantity", "-2147483649", "overflow"),
            (1, "unit_price", " ", "malformed"),
            (2, "order_id", "+1", "malformed"),
        ],
    )


def test_each_message_gets_first_matching_reject_reason(spark):
    assert_rows(
        parse_messages(make_messages_df(spark, *REJECT_REASON_BY_PAYLOAD)).select(
            "payload", "reason"
        ),
        REJECT_REASON_BY_PAYLOAD.items(),
    )


def test_mismatched_json_types_parse_as_null(spark):
    payload = '{"customer_id": "\\u00e9", "tier": 5, "city": "5", "operation": ["DELETE"], "sequence_num": 3}'
    parsed_df = parse_messages(make_messages_df(spark, payload))
    assert_rows(
        parsed_df.select(schemas.CUSTOMER_CHANGES.names), [("é", None, "5", None, 3)]
    )


def test_messages_replace_change_feed_only_if_all_are_valid(spark, namespace):
    first_payload = '{"customer_id": "a", "sequence_num": 1}'
    second_payload = '{"customer_id": "b", "sequence_num": 2}'
    assert ingest_change_messages(
        namespace, make_messages_df(spark, first_payload)
    ).is_success
    assert refresh(namespace, tables={CUSTOMERS_HISTORY}).is_success

    status = ingest_change_messages(
        namespace, make_messages_df(spark, second_payload, "{}", "{}")
    )
    assert status.violations == {
        "malformed": 0,
        "no_key": 2,
        "no_sequence": 0,
        "bad_sequence": 0,
    }
    assert_rows(
        namespace.read(UNUSABLE_MESSAGES), [(1, "{}", "no_key"), (2, "{}", "no_key")]
    )
    assert_rows(namespace.read(CUSTOMERS_CDF), [("a", None, None, None, 1)])

    assert ingest_change_messages(
        namespace, make_messages_df(spark, second_payload)
    ).is_success
    assert refresh(namespace, tables={CUSTOMERS_HISTORY}).is_success
    assert_rows(namespace.read(UNUSABLE_MESSAGES), [])
    assert_rows(namespace.read(CUSTOMERS_HISTORY), [("b", None, None, 2, None)])
