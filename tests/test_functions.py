from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from pitchledger.functions import envelope
from pitchledger.functions.fields import to_instant, to_integer, to_nearest_integer
from pitchledger.functions.names import comparable_name, slug
from pitchledger.functions.numbers import clamp, ratio
from pitchledger.functions.times import (
    MINUTE,
    elapsed_units,
    format_snapshot_timestamp,
    parse_stamp,
    utc_date,
)
from tests.builders import parse_utc, collect_sorted_rows


def apply_column_function(spark, function, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(
        collect_sorted_rows(df.select("value", function(col("value")).alias("result")))
    )


def as_column_function(sql_builder):
    """Adapt a SQL expression builder for ``apply_column_function``, binding it to the ``value`` column."""
    return lambda _: expr(sql_builder("value"))


def test_integer_parsing_accepts_digits_with_optional_minus(spark):
    valid = {"12": 12, "-3": -3, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys([None, "", "-", "n/a", " 4", "+5", "7\n", "٣", str(2**63)])
    fractions = {"2.5": 3, "-2.5": -3, "1.0E10": 10**10}
    exact, nearest = (
        valid | invalid | f for f in (dict.fromkeys(fractions), fractions)
    )
    assert apply_column_function(spark, as_column_function(to_integer), exact) == exact
    assert (
        apply_column_function(spark, as_column_function(to_nearest_integer), nearest)
        == nearest
    )


def test_int64_overflow_is_null_in_predicates(spark):
    parse = as_column_function(to_nearest_integer)
    is_not_null = apply_column_function(
        spark, lambda text: parse(text).isNotNull(), [str(2**63), "1"]
    )
    assert is_not_null == {str(2**63): False, "1": True}


def test_timestamp_parsing_requires_offset_and_valid_date(spark):
    expected = {
        "2024-10-01T02:00:00+02:00": parse_utc("2024-10-01"),
        "2024-10-01T00:00:00.25Z": parse_utc("2024-10-01 00:00:00.25"),
        "2024-10-01T02:00+02:00": parse_utc("2024-10-01"),
        "2024-09-30T18:30:00-0530": parse_utc("2024-10-01"),
        "2024-10-01T00:00:00": None,
        "2024-10-01": None,
        "2023-02-29T00:00:00+00:00": None,
        "2024": None,
        "today": None,
    }
    assert (
        apply_column_function(spark, as_column_function(to_instant), expected)
        == expected
    )


def test_verdicts_and_error_counts(spark):
    # The malformed payloads are synthetic.
    expected = {
        **{
            f'{{"errors": {e}}}': ("accepted", 0)
            for e in ("null", "false", "0", "0.0", '""')
        },
        **{
            text: ("accepted", 0)
            for text in ("{}", ' {\n"errors": [ ]}\n', '{"Errors": [1]}')
        },
        **{
            f'{{"errors": {e}}}': ("api_error", 1)
            for e in ('[""]', '"0"', '"[]"', "true", "2")
        },
        '{"errors": {"a": 1, "b": null}, "response": [1]}': ("api_error", 2),
        '{"errors": [[], [], []]}': ("api_error", 3),
        **dict.fromkeys(
            [None, "", "[{}]", "null", '"{}"', '{"a": ', "<p>"], ("unreadable", None)
        ),
        **dict.fromkeys(
            ["{} x", "{}{}", "{},{}", "{}]", "{'a': 1}", "{,}"], ("unreadable", None)
        ),
    }
    payloads_df = spark.createDataFrame([(text,) for text in expected], "text string")
    validated_df = payloads_df.select(
        "text", envelope.parse_document("text")
    ).withColumn("verdict", envelope.verdict())
    rows = collect_sorted_rows(
        validated_df.select("text", "verdict", envelope.error_count(col("verdict")))
    )
    assert {text: (verdict, errors) for text, verdict, errors in rows} == expected


@pytest.mark.parametrize(
    ("value", "spellings", "others"),
    [
        (
            "NS",
            ['"NS"', r'"\u004eS"', r'"\u004E\u0053"'],
            ['"FT"', r'"\u00e9 \" \n"', '"ns"'],
        ),
        ("Övre", ['"Övre"', r'"\u00d6vre"'], [r'"\u00f6vre"']),
        ("A/B", ['"A/B"', r'"A\/B"'], ['"AB"']),
        ("\U0001f3df", [r'"\ud83c\udfdf"'], [r'"\u00e9"']),
        ("2023", ["2023", "2023.0", '"2023"'], ["2024"]),
    ],
)
def test_text_prefilter_matches_every_json_encoding_of_a_value(
    spark, value, spellings, others
):
    matches = apply_column_function(
        spark, lambda text: envelope.may_contain_any(text, [value]), spellings + others
    )
    assert matches == dict.fromkeys(spellings, True) | dict.fromkeys(others, False)


def test_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    cases = [(201, 200, "1.01"), (-201, 200, "-1.01"), (1, -8, "-0.13"), (2, 3, "0.67")]
    null_cases = [(1, 0, None), (None, 1, None), (1, None, None), (2**62, 1, None)]
    df = spark.createDataFrame(
        cases + null_cases, "a bigint, b bigint, expected string"
    )
    for expected, actual in collect_sorted_rows(
        df.select("expected", ratio(col("a"), col("b"), 2))
    ):
        assert actual == (expected and Decimal(expected))


def test_clamp_preserves_null(spark):
    clamped = apply_column_function(
        spark, lambda value: clamp(value, 15, 70), [None, 3, 40, 71], "bigint"
    )
    assert clamped == {None: None, 3: 15, 40: 40, 71: 70}


def test_snapshot_timestamps_round_trip_in_utc(spark):
    # The last two fall in the DST gap and overlap of the session time zone.
    timestamps = [
        "20241001T050709Z",
        "19691231T235959Z",
        "20240310T023000Z",
        "20241103T040000Z",
    ]
    round_trip = apply_column_function(
        spark,
        lambda ts: format_snapshot_timestamp(as_column_function(parse_stamp)(ts)),
        timestamps,
    )
    assert round_trip == {ts: ts for ts in timestamps}
    invalid = ["20240230T000000Z", "20241001T240000Z", "2024", None]
    assert apply_column_function(
        spark, as_column_function(parse_stamp), invalid
    ) == dict.fromkeys(invalid)


def test_dates_and_durations_are_floored_to_whole_units(spark):
    end_of_day = parse_utc("2024-09-30 23:59:59.999999")
    assert apply_column_function(spark, utc_date, [end_of_day], "timestamp") == {
        end_of_day: end_of_day.date()
    }
    minutes = apply_column_function(
        spark,
        lambda end: elapsed_units(lit(parse_utc("2024-10-01")), end, MINUTE),
        [end_of_day],
        "timestamp",
    )
    assert minutes == {end_of_day: -1}


def test_slug_and_name_normalization(spark):
    assert apply_column_function(spark, slug, [" Élite  Serien"]) == {
        " Élite  Serien": "_élite__serien"
    }
    expected = {" ÖRN ": "örn", "Örn": "örn", "Orn": "orn", None: None}
    assert apply_column_function(spark, comparable_name, expected) == expected
