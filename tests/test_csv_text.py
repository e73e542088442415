"""Tests for CSV field parsing and type conversion. Malformed inputs are intentional."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from martwright.functions import csv_text
from martwright.runtime import create_literal_df
from martwright.sources.feeds import ORDERS
from tests.support import assert_rows

VALUES = {
    "item_id": {
        " -7.00 ": -7,
        "+2147483647": 2**31 - 1,
        "2147483648": None,
        "7.5": None,
        "7.": None,
        "٧": None,
    },
    "payment_amount": {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 50: Decimal(0),
        "999999999999.994": Decimal("999999999999.99"),
        "999999999999.995": None,
        ".5": None,
        "1e2": None,
    },
    "date_time": {
        "20200229": datetime(2020, 2, 29),
        " 2021-03-14T02:30:00.25 ": datetime(2021, 3, 14, 2, 30, 0, 250_000),
        "20210229": None,
        "0000-01-01": None,
        "2021-01-01 24:00:00": None,
        "2021-01-01 10:00:00Z": None,
    },
    "uniq_id": {
        " 0000000A-000B-400C-800D-00000000000E": "0000000a-000b-400c-800d-00000000000e",
        "0" * 32: None,
    },
    "item_name": {"NA": "NA", " a ": " a ", "🍵" * 100: "🍵" * 100, "a" * 101: None},
}

LINES = {
    "a,,b,": ["a", None, "b", None],
    '"a,b","",""""': ["a,b", None, '"'],
    'a\\,"\\"': ["a\\", "\\"],
    '"' + 'a""' * 50_000 + '"': ['a"' * 50_000],
    'a"b': None,
    ' "a"': None,
    '"a"b': None,
    '"a': None,
    '"a\nb"': None,
    "a\r": None,
}


def make_text_df(spark, texts):
    return create_literal_df(spark, [(text,) for text in texts], "text string")


@pytest.mark.parametrize(
    "field",
    [field for field in ORDERS.fields if field.name in VALUES],
    ids=lambda f: f.kind,
)
def test_converts_valid_values_and_returns_null_for_invalid(spark, field):
    cases = VALUES[field.name]
    assert_rows(
        make_text_df(spark, cases).select("text", field.convert(col("text"))),
        cases.items(),
    )


def test_splits_only_lines_with_valid_quoting(spark):
    fields = transform(csv_text.split_fields(col("text")), csv_text.unquote)
    assert_rows(make_text_df(spark, LINES).select("text", fields), LINES.items())
