"""Tests for strict parsing of numbers, timestamps and keywords. Malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from pinmap.functions import parsing, periods, text


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def test_parse_incident_time_requires_valid_fixed_width_fields(either_spark):
    valid_cases = {
        "01/05/2015 12:00:00 AM": datetime(2015, 1, 5, 0),
        "01/05/2015 12:00:00 pm": datetime(2015, 1, 5, 12),
        "02/29/2016 11:59:59 Pm": datetime(2016, 2, 29, 23, 59, 59),
        "03/11/2018 02:30:00 AM": datetime(2018, 3, 11, 2, 30),
    }
    invalid_inputs = [
        "1/5/2015 01:00:00 AM",
        "01/05/2015 00:00:00 AM",
        "01/05/2015 13:00:00 PM",
        "01/05/2015 01:00:60 AM",
        "02/29/2015 01:00:00 AM",
        "01/05/2015 01:00:00 AM\n",
        " 01/05/2015 01:00:00 AM",
        "01/05/2015",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(either_spark, parsing.parse_incident_time, expected) == expected


def test_parse_post_time_requires_exact_format(either_spark):
    invalid_inputs = [
        "2021-3-14 02:30:00",
        "2021-03-14T02:30:00",
        "2021-03-14 24:00:00",
        None,
    ]
    expected = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)} | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate(either_spark, parsing.parse_post_time, expected) == expected


def test_parse_decimal_accepts_padding_and_exponents_but_not_other_formats(
    either_spark,
):
    invalid_inputs = ["NaN", "Infinity", "1d", "0x10", "41,5", "1 2", ".", "", None]
    expected = {
        " -87.5 ": -87.5,
        "+4.15E1": 41.5,
        ".5": 0.5,
        "5.": 5.0,
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(either_spark, parsing.parse_decimal, expected) == expected


def test_integers_must_fit_64_bits(either_spark):
    expected = {"007": 7, str(-(2**63)): -(2**63)} | dict.fromkeys(
        [str(2**63), "1.0", " 1", ""]
    )
    assert evaluate(either_spark, parsing.parse_integer, expected) == expected


def test_epoch_seconds_ignore_dst_transitions(either_spark):
    def parse_epoch_seconds(column):
        return periods.to_epoch_seconds(parsing.parse_post_time(column))

    timestamps = ["2021-03-14 01:00:00", "2021-03-14 04:00:00"]
    before, after = evaluate(either_spark, parse_epoch_seconds, timestamps).values()
    assert after - before == 3 * periods.SECONDS_PER_HOUR


def test_keywords_preserve_order_spaces_duplicates_and_empty_elements(spark):
    expected = {"A, b,,É,a,": ["a", " b", "", "é", "a", ""], "": [""], None: None}
    assert evaluate(spark, text.keywords, expected) == expected


def test_has_keyword_matches_exactly_and_prevents_sql_injection(spark):
    expected = {
        "a": True,
        "A": False,
        "b": False,
        'it\'s "x"': True,
        '") OR ("1" = "1': False,
    }
    keywords_col = text.keywords(lit('A, b,It\'s "x"'))
    actual_df = spark.range(1).select(
        *(text.has_keyword(keywords_col, keyword) for keyword in expected)
    )
    assert list(actual_df.first()) == list(expected.values())


@pytest.mark.parametrize(
    ("reader", "value"),
    [
        (parsing.date_argument, "1/1/2018"),
        (parsing.date_argument, "02/30/2018"),
        (parsing.date_argument, None),
        (parsing.number_argument, "nan"),
        (parsing.number_argument, "1e999"),
        (parsing.number_argument, None),
        (periods.period_unit, "week"),
    ],
)
def test_invalid_arguments_raise_value_error(reader, value):
    with pytest.raises(ValueError):
        reader(value)
