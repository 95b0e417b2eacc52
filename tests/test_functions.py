"""Boundary tests for business rules and type conversions. Malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, concat, lit, transform

from ordertrail.functions import csv_fields, delivery, documents, measures, text
from ordertrail.schemas import MONEY, DOUBLE, STRING, TIMESTAMP, LONG
from ordertrail.session import create_local_dataframe
from ordertrail.warehouse.staging import build_delivery_stages
from tests.support import index_by_key, make_df, order


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string"):
    df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


def make_field_converter(data_type):
    def convert(value):
        line = concat(lit('{"before":"1 \\" 2","x":'), value, lit("}"))
        return documents.extract_typed_field(
            documents.parse_document(line), line, "x", data_type
        )

    return convert


def test_delivery_status_and_delay_at_every_boundary(spark):
    expected = {
        "2018-01-09 00:00:00": ("early", -24),
        "2018-01-09 00:00:01": ("on_time", -23),
        "2018-01-10 00:00:00": ("on_time", 0),
        "2018-01-10 00:00:00.000001": ("late_1_3_days", 0),
        "2018-01-13 23:59:59": ("late_1_3_days", 95),
        "2018-01-14 00:00:00": ("late_4_7_days", 96),
        "2018-01-17 23:59:59": ("late_4_7_days", 191),
        "2018-01-18 00:00:00": ("late_8_plus_days", 192),
    }
    orders = [order(ts, arrived=ts, due="2018-01-10") for ts in expected]
    orders += [
        order("no estimate", arrived="2018-01-10"),
        order("open", due="2018-01-10"),
    ]
    rows = index_by_key(
        build_delivery_stages(make_df(spark, "shop_orders", *orders)), "order_id"
    )

    for ts, (status, hours) in expected.items():
        assert (rows[ts].delivery_status, rows[ts].delivery_delay_days) == (
            status,
            hours / 24,
        )
    assert rows["no estimate"].delivery_status == "late_8_plus_days"
    assert rows["open"].delivery_status == "not_delivered"
    assert rows["open"].delivery_delay_days is None


def test_durations_ignore_session_timezone_dst(spark):
    dst_order = order("o1", bought="2017-08-13 00:30", arrived="2017-08-14 00:30")
    stages_df = build_delivery_stages(make_df(spark, "shop_orders", dst_order))
    assert stages_df.first().total_delivery_days == 1


def test_billable_weight_is_max_of_actual_and_volumetric_weight(spark):
    cases = [
        (250.0, 5.0, 5.0, 5.0, "1"),
        (251.0, 5.0, 5.0, 5.0, "2"),
        (100.0, 10.0, 10.0, 50.0, "2"),
        (5000.0, 5.0, 5.0, 5.0, "3"),
        (15000.0, 5.0, 5.0, 5.0, "4"),
        (100.0, 50.0, 50.0, 31.0, "5"),
        (None, 5.0, 5.0, 5.0, "?"),
        (100.0, None, 5.0, 5.0, "?"),
        (float("nan"), 5.0, 5.0, 5.0, "?"),
    ]
    size_ddl = ", ".join(
        f"product_{dim}_cm double" for dim in ("length", "height", "width")
    )
    products_df = create_local_dataframe(
        spark, cases, f"product_weight_g double, {size_ddl}, expected string"
    )
    bands = (
        delivery.billable_weight_band(unknown_label="?"),
        delivery.billable_weight_band(),
    )
    for expected, custom_band, default_band in products_df.select(
        "expected", *bands
    ).collect():
        assert (custom_band[0], default_band[0]) == (
            expected,
            expected.replace("?", "5"),
        )


def test_status_label_passes_through_unknown_codes(spark):
    cases = {"late_1_3_days": "1–3 days late", "lost": "lost", None: None}
    assert_maps(spark, delivery.status_label, cases)


def test_rounds_ties_to_even(spark):
    cases = {0.25: 0.2, 0.75: 0.8, -0.25: -0.2, None: None}
    assert_maps(
        spark, lambda value: measures.round_half_even(value, 1), cases, "double"
    )


def test_money_sum_has_no_floating_point_error(spark):
    amounts_df = spark.range(1000).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(measures.money_sum_or_zero("amount")).first()[0] == 100.0


def test_csv_integer_parsing_is_strict(spark):
    cases = {
        "3": 3,
        "-03.0": -3,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
    }
    cases |= dict.fromkeys(["3.00", "3.5", " 3", "3\n", "+3", "?", "٣", "1e3", ""])
    assert_maps(spark, lambda value: csv_fields.convert_field(value, LONG), cases)


def test_parse_timestamp_returns_null_for_incomplete_or_invalid_values(spark):
    cases = {"2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)}
    cases |= dict.fromkeys(["2018-02-29 00:00:00", "2018-01-01 24:00:00", "2018-01-01"])
    cases |= dict.fromkeys(
        ["01/02/2018 10:00", "2018-01-01T00:00:00", "2018-1-1 0:00:00"]
    )
    assert_maps(spark, text.parse_timestamp, cases)


def test_parse_iso_timestamp_converts_to_utc(spark):
    cases = {
        "2018-11-01T01:00:00Z": datetime(2018, 11, 1, 1),
        "2018-11-01T01:00:00.250": datetime(2018, 11, 1, 1, 0, 0, 250_000),
        "2018-11-01T01:00:00+05:30": datetime(2018, 10, 31, 19, 30),
        "2018-11-01T01:00-0030": datetime(2018, 11, 1, 1, 30),
        "2018-11-01T01:00:00-03": datetime(2018, 11, 1, 4),
        "2018-11-01": datetime(2018, 11, 1),
        "2018-13-01T00:00:00Z": None,
        "yesterday": None,
    }
    assert_maps(spark, text.parse_iso_timestamp, cases)


def test_csv_parsing_handles_quoted_and_long_fields(spark):
    long_text = 'a "quoted", line\n' * 20_000
    cases = {
        'a,"b,c",,"say ""hi""",\\': ["a", "b,c", "", 'say "hi"', "\\"],
        ",": ["", ""],
        '"{}",x'.format(long_text.replace('"', '""')): [long_text, "x"],
    }

    def parse_fields(record):
        return transform(csv_fields.split_fields(record), csv_fields.unquote)

    assert_maps(spark, parse_fields, cases)


def test_parse_document_requires_single_complete_json_object(spark):
    cases = {'{"a":1}': True, ' {"a":null} ': True}
    cases |= dict.fromkeys(
        ['{"a":1', '{"a":1} x', '{"a":1},{"b":2}', '{"a":1}]'], False
    )
    cases |= dict.fromkeys(["[]", "7", ""], False)
    assert_maps(spark, lambda line: documents.parse_document(line).isNotNull(), cases)


def test_document_string_fields_preserve_number_formatting(spark):
    cases = {number: number for number in ["1037", "1037.0", "1.50", "1e3", "-0", "0"]}
    cases |= {'" a\\n\\u00e7"': " a\nç", '"NaN"': "NaN", '{"$numberLong":"07"}': "07"}
    cases |= dict.fromkeys(
        ["null", "true", "[1]", '{"a":1}', '{"$numberDouble":"NaN"}']
    )
    assert_maps(spark, make_field_converter(STRING), cases)


def test_document_numbers_parse_from_plain_and_extended_json(spark):
    long_cases = {"3": 3, "3.0": 3, '"3.00"': 3, "1e2": 100, '{"$numberLong":"-4"}': -4}
    long_cases |= dict.fromkeys(["3.5", "1e-1", "1e30", '"1e2"', "true", '"?"'])
    assert_maps(spark, make_field_converter(LONG), long_cases)

    money_cases = {
        "1.005": Decimal("1.01"),
        '{"$numberDecimal":"-1.005"}': Decimal("-1.01"),
    }
    money_cases |= dict.fromkeys(['"1,50"', "10000000000", '{"$numberDouble":"NaN"}'])
    assert_maps(spark, make_field_converter(MONEY), money_cases)

    double_cases = {
        "0.00000001": 1e-8,
        "2.5E3": 2500.0,
        '{"$numberDouble":"Infinity"}': None,
    }
    assert_maps(spark, make_field_converter(DOUBLE), double_cases)


def test_document_timestamps_parse_from_string_or_extended_json_date(spark):
    noon = datetime(2018, 5, 1, 12)
    cases = {
        '"2018-05-01 12:00:00"': noon,
        '{"$date":"2018-05-01T12:00:00Z"}': noon,
        "1525176000": None,
    }
    assert_maps(spark, make_field_converter(TIMESTAMP), cases)
