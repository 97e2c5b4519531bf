"""Tests for parsing values and JSON from untrusted text. The malformed inputs are synthetic."""

import hashlib
import json
import random
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import MARCH_1_MS, change, frame, messages, collect_sorted_rows
from tillhouse.functions.buckets import bucket_name
from tillhouse.functions.payloads import (
    FIELD_MAP_TYPE,
    format_fields,
    with_prefixed_fields,
)
from tillhouse.functions.text import single_line, strip
from tillhouse.functions.times import day_text, partition_day
from tillhouse.functions.values import epoch_millis, money, whole_number
from tillhouse.plans.money import decode_money, parse_wire_amount, wire_form
from tillhouse.sources.changes import read_changes, validate_changes
from tillhouse.sources.messages import (
    parse_json_payloads,
    prefilter_by_text,
    parse_or_quarantine,
)


def apply_column_function(spark, function, inputs, data_type="string") -> dict:
    df = frame(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", function(F.col("value"))).collect())


def test_whole_number_accepts_only_digits_with_optional_minus(spark):
    expected = {"7": 7, "-07": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        [None, "", "+7", " 7", "7\n", "7.0", "1e2", "７", str(2**63)]
    )
    assert apply_column_function(spark, whole_number, expected) == expected


def test_money_rounds_half_up_to_cents(spark):
    expected = {
        "10": Decimal("10"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "1.004": Decimal("1"),
    }
    expected |= dict.fromkeys([None, "", "AQID", "1,50", "NaN", "1" * 15])
    assert apply_column_function(spark, money, expected) == expected


def test_epoch_millis_requires_thirteen_digits(spark):
    expected = {str(MARCH_1_MS): MARCH_1_MS} | dict.fromkeys(
        [str(MARCH_1_MS // 1000), f"{MARCH_1_MS}0", f"-{MARCH_1_MS // 10}"]
    )
    assert apply_column_function(spark, epoch_millis, expected) == expected


def test_day_boundaries_use_session_time_zone(spark, configure):
    end_of_day_ms = MARCH_1_MS - 1
    assert apply_column_function(spark, day_text, [end_of_day_ms], "bigint") == {
        end_of_day_ms: "2025-02-28"
    }
    configure({"spark.sql.session.timeZone": "Asia/Shanghai"})
    assert apply_column_function(spark, partition_day, [end_of_day_ms], "bigint") == {
        end_of_day_ms: "20250301"
    }


def test_strip_and_single_line(spark):
    expected = {"　\xa0a b\t\r": "a b", " \n ": "", "a": "a", None: None}
    assert apply_column_function(spark, strip, expected) == expected
    assert apply_column_function(spark, single_line, ["a\r\nb\n"]) == {
        "a\r\nb\n": "a  b "
    }


def test_bucketing_uses_md5_with_dedicated_buckets_for_hot_keys(spark):
    expected = {
        key: f"{int(hashlib.md5(key.encode()).hexdigest()[-3:], 16) % 128:04}"
        for key in ("15", "", "名", "A")
    }
    expected |= {"hot": "9001", "HOT": "9001", "warm": "9002", None: None}
    assert (
        apply_column_function(
            spark, lambda key: bucket_name(key, hot_keys=["hot", "warm"]), expected
        )
        == expected
    )


def test_json_parsing_preserves_numeric_literals(spark):
    numbers = [
        "19.90",
        "12345678.90",
        "1e2",
        "-0",
        "-0.10",
        "1E-7",
        "123456789012345678901234567890",
        "0",
    ]
    payloads = [
        f'{{"note": "a \\"quote\\": 1.50, \\\\", "fields": {{"n" : {number} }}}}'
        for number in numbers
    ]
    parsed_df = parse_json_payloads(
        messages(spark, *payloads), f"note string, fields {FIELD_MAP_TYPE}"
    )
    expected = [
        (seq, 'a "quote": 1.50, \\', number)
        for seq, number in enumerate(numbers, start=1)
    ]
    assert (
        collect_sorted_rows(parsed_df, "seq", "body.note", "body.fields.n") == expected
    )


def test_accepts_single_json_objects_and_quarantines_other_payloads(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    rng = random.Random(1)
    valid_json = '{"a":{"b":1.50,"c":"x\\"y"},"d":[1,{"e":null}],"f":-0,"g":true}'
    payloads = {
        valid_json,
        "",
        " {} ",
        "[{}]",
        "{}{}",
        "{},{}",
        '{}],"x":[{}',
        "{'a':1}",
        '{"f":NaN}',
        '{"a":[],"d":{}}',
    }
    while len(payloads) < 2000:
        offset = rng.randrange(len(valid_json) + 1)
        payloads.add(
            valid_json[:offset]
            + rng.choice(["", *'{}[],:"\\ 0.e-'])
            + valid_json[offset + rng.choice((0, 1, 2, 99)) :]
        )
    valid_df, quarantined_df = parse_or_quarantine(
        messages(spark, None, *payloads),
        f"a {FIELD_MAP_TYPE}, d array<string>, f string",
    )
    valid_payloads = set(filter(is_json_object, payloads))
    assert {row.payload for row in valid_df.collect()} == valid_payloads
    assert {
        row.payload for row in quarantined_df.collect()
    } == payloads - valid_payloads | {None}


def test_strict_mode_fails_on_malformed_json_but_not_on_tombstones(spark):
    assert (
        read_changes(
            messages(spark, None, "{}", change("t", "c", id=1)), strict=True
        ).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="message 2 is not a JSON object"):
        read_changes(
            messages(spark, change("t", "c", id=1), '{"op":'), ["t"], strict=True
        ).collect()


def test_validation_reports_first_failed_check_per_message(spark):
    expected = {
        None: "tombstone",
        "[]": "not_object",
        '{"op":"C"}': "bad_op",
        '{"op":"c","source":"t"}': "no_table",
        change("t", "c", MARCH_1_MS // 1000, id=1): "bad_time",
        change("t", "c", id=1).replace('"op": "c"', '"op": "d"'): "no_image",
        change("t", "d"): "ok",
    }
    assert (
        dict(
            validate_changes(messages(spark, *expected))
            .select("payload", "verdict")
            .collect()
        )
        == expected
    )


def test_text_prefilter_keeps_names_with_unicode_escapes(spark):
    filtered_df = prefilter_by_text(
        messages(spark, '{"t":"cart"}', '{"t":"c\\u0061rt"}', '{"t":"carts"}', None),
        ["cart"],
    )
    assert collect_sorted_rows(filtered_df, "seq") == [(1,), (2,)]


def test_field_maps_serialize_to_text_and_prefixed_json_fields(spark):
    fields = F.create_map(*map(F.lit, ("b", 'say "hi"', "a", "", "c", None)))
    row = (
        spark.range(1)
        .select(
            format_fields(fields), with_prefixed_fields(F.lit('{"id":1}'), fields, "x_")
        )
        .first()
    )
    assert row[0] == 'a=|b=say "hi"'
    assert json.loads(row[1]) == {"id": 1, "x_a": "", "x_b": 'say "hi"'}


def test_json_parsing_preserves_nested_numeric_literals(spark):
    nested = {"size": '{"w":1.50,"note":"2.0","parts":[1e3,-0]}', "list": "[0.10]"}
    payload = f'{{"after":{{"price":19.90,"text":"{{[","size":{nested["size"]},"list":{nested["list"]}}}}}'
    valid_row, truncated_row = (
        parse_json_payloads(
            messages(spark, payload, payload[:-1]), f"after {FIELD_MAP_TYPE}"
        )
        .orderBy("seq")
        .collect()
    )
    assert valid_row.body.after == {"price": "19.90", "text": "{[", **nested}
    assert truncated_row.body is None


def test_duplicate_json_keys_use_last_value_with_or_without_field_selection(spark):
    duplicate_key_df = messages(
        spark, change("t", "c", id=1, name="a", again=2).replace("again", "id")
    )
    assert read_changes(duplicate_key_df).select(
        "image.id", F.size("image")
    ).collect() == [("2", 2)]
    assert read_changes(duplicate_key_df, fields=["name"]).first().image.id == "2"


def test_money_is_decoded_exactly_from_every_wire_format(spark):
    amounts = {
        "plain": {
            "1234": "1234",
            "-0.005": "-0.01",
            "0.00499999999999999999999": "0",
            "9" * 14 + ".995": None,
        },
        "exponent": {
            "1.23456789E7": "12345678.90",
            "5e-3": "0.01",
            "0e999": "0",
            "1e-9999999999": "0",
            "1e14": None,
        },
        "bytes": {
            "BLk=": "12.09",
            "/w==": "-0.01",
            "AA==": 0,
            "AIA=": "1.28",
            "///////////+": "-0.02",
            "f" * 12: None,
        },
        "unreadable": {
            "": None,
            " 1": None,
            "1.": None,
            "BLk": None,
            "B===": None,
            "NaN": None,
        },
    }
    expected = {
        text: (encoding, value and Decimal(value))
        for encoding in amounts
        for text, value in amounts[encoding].items()
    }
    assert (
        apply_column_function(
            spark,
            lambda text: F.struct(wire_form(text), parse_wire_amount(text)),
            expected,
        )
        == expected
    )


def test_decode_money_leaves_rest_of_payload_unchanged(spark):
    def build_payload(old_price, new_price, total_amount):
        return (
            f'{{"before": {{"price" : {old_price}}}, "source": {{"table": "t", "price": 1e2}}, "op": "u", "ts_ms": {MARCH_1_MS},'
            f' "after": {{"note": "\\"price\\": 1e2 {{[", "spec": {{"price": 1e2}}, "tags": ["price"], "Price": 1e2,'
            f' "price": {new_price}, "total_\\u0061mount":{total_amount}, "bad_amount": "?", "weight": 1.50, "no_price": null}}}}'
        )

    decoded_row = decode_money(
        read_changes(
            messages(spark, build_payload("1.23456789E7", '"BLk="', '"\\/w=="'))
        )
    ).first()
    assert decoded_row.payload == build_payload('"12345678.90"', '"12.09"', '"-0.01"')
    assert [entry.field_name for entry in decoded_row.money] == [
        "price",
        "price",
        "total_amount",
        "bad_amount",
    ]
