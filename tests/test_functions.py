"""Tests for parsing, money and time expressions."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction
from math import floor, prod

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import money, parsing, times


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.parse_number,
            {"129.90": 129.9, " 007 ": 7.0, "-.5": -0.5, "+3.": 3.0, "1E-2": 0.01},
            [
                "",
                " ",
                "NaN",
                "Infinity",
                "1e999",
                "12,90",
                "1d",
                "0x10",
                "1 2",
                "\t1",
                "1\n",
                ".",
            ],
        ),
        (
            parsing.parse_whole_number,
            {" 02": 2, "-3": -3, "+4 ": 4, "9223372036854775807": 2**63 - 1},
            ["", "1.0", "3x", "1e2", "9223372036854775808", "٣", "1\t"],
        ),
        (
            parsing.parse_time,
            {
                "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            [
                "2023-02-29 00:00:00",
                "0000-00-00 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01",
                "2024-01-01T10:00:00",
                "2024-01-01 10:00:00 ",
                "2024-01-01 10:00:00.5",
                "2024-1-1 10:00:00",
            ],
        ),
    ],
)
@pytest.mark.parametrize("ansi", [True, False])
def test_parsers_accept_only_valid_formats(
    spark, configure, ansi, parser, readable, unreadable
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    values = evaluate(
        spark, parser("text"), "text string", [(text,) for text in expected]
    )
    assert dict(zip(expected, values)) == expected


def test_exact_sum_avoids_floating_point_error(spark):
    amounts_df = spark.createDataFrame(
        [(1e15,), (0.004,), (0.001,), (-1e15,), (None,)], "x double"
    )
    assert amounts_df.agg(money.round_amount(money.exact_sum("x"))).first()[0] == 0.01


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    just_under_half = (49_999_999_999.99, 10**13)
    cases = {(2.01, 2): 1.01, (-2.01, 2): -1.01, just_under_half: 0.0, (5.0, 0): None}
    ratio = money.rounded_ratio(money.amount("total"), col("n"))
    assert evaluate(spark, ratio, "total double, n bigint", list(cases)) == list(
        cases.values()
    )


def test_volumes_are_exact_decimal_products(spark):
    cases = {
        (1.5, 2.5, 3.5): 13.13,
        (0.7, 0.5, 0.1): 0.04,
        (1.03125, 5.6, 1.0): 5.78,
        (1e10, 2.0, 1.0): 2e10,
        (1.0, None, 1.0): None,
    }
    volume = money.rounded_volume("a", "b", "c")
    assert evaluate(spark, volume, "a double, b double, c double", [*cases]) == [
        *cases.values()
    ]


def round_to_cents(value):
    return float(Fraction(floor(abs(value) * 100 + Fraction(1, 2)), 100)) * (
        -1 if value < 0 else 1
    )


def test_amounts_of_any_magnitude_match_exact_arithmetic(spark):
    rng = random.Random(5)
    groups = [
        [1.0049996],
        [1.0049996, 3e-7, 1e-7],
        [-1.005, 1e-21],
        [1e40, 0.5],
        [1e-300],
        [None],
    ]
    groups += [
        [0.0049999999999999],
        [-0.005],
        [9999999999999998.0, -9999999999999996.0, 0.005],
    ]
    groups += [
        [
            round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 12), rng.randint(0, 12))
            for _ in "abc"
        ]
        for _ in range(300)
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    total = money.exact_sum("x")
    metrics = [
        money.round_amount(total),
        money.rounded_ratio(money.times(total, lit(8)), lit(32)),
    ]
    result_df = (
        spark.createDataFrame(rows, "id int, x double").groupBy("id").agg(*metrics)
    )
    for (_, *metrics), values in zip(sorted(result_df.collect()), groups, strict=True):
        exact_total = sum(Fraction(str(value or 0)) for value in values)
        assert metrics == [
            round_to_cents(exact_total / n) if any(values) else None for n in (1, 4)
        ]


def test_high_precision_volumes_match_exact_arithmetic(spark):
    rng = random.Random(6)
    cases = [
        (1e-200, 1.005e200, -1.0),
        (1e100, 1e100, 2.5),
        (0.0, 0.123456, 1.0),
        (1e-300,) * 3,
    ]
    cases += [(0.1, 0.04999999999999999, 1.0000000000000002)]
    cases += [
        tuple(rng.random() * 10 ** rng.randint(-3, 9) for _ in "abc")
        for _ in range(200)
    ]
    volumes = evaluate(
        spark, money.rounded_volume(*"abc"), "a double, b double, c double", cases
    )
    assert volumes == [
        round_to_cents(prod(Fraction(str(side)) for side in case)) for case in cases
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 9, 2, 30)
    end = datetime(2024, 3, 10, 14, 30)
    df = spark.range(1).select(
        times.timestamp_literal(start).alias("start"),
        times.timestamp_literal(end).alias("end"),
    )
    result_df = df.select(
        times.seconds_between("start", "end"),
        times.days_between("end", "start"),
        times.day_start("end"),
        times.month_start("end"),
    )
    assert result_df.first() == (
        36 * 3600,
        -1.5,
        datetime(2024, 3, 10),
        date(2024, 3, 1),
    )


def test_batch_timestamp_is_utc(spark):
    (batch_ts,) = spark.range(1).select(times.batch_timestamp()).first()
    assert abs(batch_ts - times.utc_now()) < timedelta(minutes=5)
