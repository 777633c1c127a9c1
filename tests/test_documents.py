"""Reading JSON payloads and typed texts. The damaged payloads are made up for the tests."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, create_df, messages
from tidehouse.functions.documents import (
    get_string_map,
    get_variant_map,
    prefilter_by_keywords,
    text,
    to_message,
    with_document,
)
from tidehouse.functions.texts import (
    as_count,
    as_integer,
    as_millis,
    as_money,
    as_seconds,
    safe_folder_name,
)
from tidehouse.operators.logs import page_views
from tidehouse.sources.archive import read_table


def evaluate(spark, column, payloads) -> dict:
    parsed_df = with_document(create_df(spark, "db_changes", messages(*payloads)))
    return dict(parsed_df.select("payload", column).collect())


def test_extracts_field_as_string(spark):
    cases = {
        "1": "1",
        '"1"': "1",
        '"1.50"': "1.50",
        "1.50": "1.5",
        "100.00": "100",
        "1e3": "1000",
        "-1.5E-7": "-0.00000015",
        "1.741e12": "1741000000000",
        "145784875725006258": "145784875725006258",
        "true": "true",
        "null": None,
        '""': "",
        '"2e5, \\"1e3}"': '2e5, "1e3}',
        '[ 1e1, "1e1", {"b" : null} ]': '[10,"1e1",{"b":null}]',
    }
    expected = {
        f'{{"a": {value}}}': expected_text for value, expected_text in cases.items()
    }
    expected |= {'{"A": 1}': None, '{"a": 1, "a": 2}': "2"}
    assert evaluate(spark, text("a"), expected) == expected


def test_arbitrary_precision_numbers_preserve_value_and_type(spark):
    cases = {
        "1e100": "1" + "0" * 100,
        "1e400": "1" + "0" * 400,
        "1.23456789012345678e17": "123456789012345678",
        "123456789012345678901234567890123456789012": "123456789012345678901234567890123456789012",
        "-0.0120E-50": "-0." + "0" * 51 + "12",
        "0.00e+07": "0",
        "0." + "7" * 38: "0." + "7" * 38,
        "1." + "0" * 60: "1",
        "[1e50]": "[1" + "0" * 50 + "]",
        "1e999999999": "1e999999999",
    }
    expected = {
        f'{{"a": {value}, "b": null}}': expected_text
        for value, expected_text in cases.items()
    }
    assert evaluate(spark, text("a"), expected) == expected
    assert evaluate(spark, get_string_map("")["a"], expected) == expected
    for payload, serialized in evaluate(
        spark, to_message(get_variant_map("")), expected
    ).items():
        expected_value = json.loads(payload, parse_float=Decimal)["a"]
        assert json.loads(serialized, parse_float=Decimal) == {"a": expected_value}


def test_document_must_be_single_json_object(spark):
    valid = ["{}", ' \n{"a":\n1}\r\n']
    invalid = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
    ]
    invalid += ['{"a":1,}', '{"a":NaN}', '{"a":01}', '{"a":01e3}', '{"a":"\n"}']
    invalid += [
        '{"a":1},"end of payload"] junk',
        '{"a":1e}',
        "{1e400:1}",
        '{"a":1.e400}',
    ]
    actual = evaluate(spark, F.col("doc").isNotNull(), valid + invalid)
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_long_string_is_not_truncated(spark):
    trace = 'at \\"frame\\"\\n' * 20_000
    payload = f'{{"a": "{trace}", "b": 1e2}}'
    assert evaluate(spark, F.length(text("a")), [payload]) == {payload: 11 * 20_000}


@pytest.mark.parametrize(
    ("reading", "expected"),
    [
        (
            as_millis,
            {"0": 0, "9" * 13: 10**13 - 1, "1" * 14: None, "-1": None, "5\n": None},
        ),
        (
            as_seconds,
            {"007": 7, "1" * 11: None, " 5": None, "\N{ARABIC-INDIC DIGIT FIVE}": None},
        ),
        (
            as_count,
            {"9" * 9: 10**9 - 1, "1" * 10: None, "1.0": None, "": None, None: None},
        ),
        (as_integer, {"-" + "9" * 18: 1 - 10**18, "1" * 19: None, "+1": None}),
        (
            as_money,
            {
                "-1.5": Decimal("-1.5"),
                "1.": None,
                ".5": None,
                "1.005": None,
                "1e2": None,
            },
        ),
    ],
)
def test_invalid_values_cast_to_null(spark, reading, expected):
    assert evaluate(spark, reading(F.col("payload")), expected) == expected


def test_folder_names_are_safe_and_distinct(spark):
    names = evaluate(
        spark,
        safe_folder_name(F.col("payload")),
        ["orders", "ORDERS", "../x", "x" * 300],
    )
    assert names["orders"] == "orders"
    assert len(set(names.values())) == 4
    assert all(len(name) < 100 and "/" not in name for name in names.values())


def test_keyword_prefilter_keeps_json_escaped_matches(spark):
    df = create_df(
        spark, "db_changes", messages('"cart"', '"c\\u0061rt"', '"a\\/b"', '"order"')
    )
    assert [
        row.seq for row in prefilter_by_keywords(df, "cart").orderBy("seq").collect()
    ] == [1, 2]
    assert prefilter_by_keywords(df, "a/b").count() == 4


def test_parses_json_once_and_prunes_unused_columns(spark, shop_archive):
    views_df = page_views(read_table(spark, shop_archive, "app_logs"))
    plan = get_final_plan(views_df.filter("channel is null").select("mid", "page_id"))
    assert plan.count("parseJson") == 1
    assert "stay_ms" not in plan and "arrived_at" not in plan
