"""Test column expressions against Python's date, arithmetic and CSV implementations."""

import csv
import io
import math
import random
import statistics
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions import csv_text, dates, risk, rounding
from shelfcast.functions.statistics import r_squared, rmse, row_mean, row_stddev
from shelfcast.scaling.frames import create_small_df
from tests.support import values


def evaluate_expression(spark, expression, schema, rows):
    return values(
        create_small_df(spark, rows, schema).select(expression.alias("result")),
        "result",
    )


def test_date_parts_match_python_over_28_year_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(28 * 366)]
    date_parts = F.struct(
        dates.zero_pad(dates.calendar_week("day"), 2),
        dates.week_start("day"),
        dates.month_start("day"),
        dates.is_weekend("day"),
    )
    assert evaluate_expression(
        spark, date_parts, "day date", [(day,) for day in days]
    ) == [
        (
            day.strftime("%W"),
            day - timedelta(day.weekday()),
            day.replace(day=1),
            day.weekday() > 4,
        )
        for day in days
    ]


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-25, 26)
        for denominator in (-200, -8, -3, 1, 8, 40, 10**4)
    ]
    pairs += [
        (5 * 10**20 - 1, 10**23),
        (5 * 10**20, 10**23),
        ("20.01", 2),
        (10**12, "0.01"),
    ]
    pairs = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]
    ratio = rounding.rounded_ratio(F.col("a"), F.col("b"), 2)
    actual = evaluate_expression(
        spark, ratio, "a decimal(28,2), b decimal(28,2)", pairs
    )
    with localcontext(prec=60):
        assert actual == [
            float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, b in pairs
        ]
    assert "-0.0" not in map(repr, actual)


def test_rounded_ratio_is_null_for_zero_denominator_or_null_input(spark):
    ratio = rounding.rounded_ratio(F.col("a"), F.col("b"), 1)
    assert (
        evaluate_expression(
            spark, ratio, "a int, b int", [(1, 0), (1, None), (None, 1)]
        )
        == [None] * 3
    )


def test_round_half_even_matches_numpy(spark):
    means = [
        numerator / denominator
        for numerator in range(-300, 300)
        for denominator in (8, 40, 200, 1000)
    ]
    rounded = rounding.round_half_even(F.col("x"), 2)
    assert (
        evaluate_expression(spark, rounded, "x double", zip(means))
        == np.round(means, 2).tolist()
    )


def test_stock_levels_change_at_10_25_and_50(spark):
    counts = zip([-1, 9, 10, 24, 25, 49, 50, None])
    levels = evaluate_expression(
        spark, risk.stock_level(F.col("stock")), "stock bigint", counts
    )
    assert levels == [
        "CRITICAL",
        "CRITICAL",
        "HIGH",
        "HIGH",
        "MEDIUM",
        "MEDIUM",
        "LOW",
        None,
    ]


def test_stock_out_risk_changes_at_3_and_7_days_and_applies_velocity_floor(spark):
    items = [
        (29, 10.0),
        (30, 10.0),
        (69, 10.0),
        (70, 10.0),
        (0, 0.0),
        (1, 0.0),
        (1, -4.0),
    ]
    risk_level = risk.stock_out_risk(F.col("stock"), F.col("velocity"))
    actual = evaluate_expression(
        spark, risk_level, "stock bigint, velocity double", items
    )
    assert actual == ["HIGH", "MEDIUM", "MEDIUM", "LOW", "HIGH", "LOW", "LOW"]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_fields_written_by_csv_module(spark, quoting):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('a,"\\é\t', k=rng.randrange(5)))
            for _ in range(row_index % 9 + 2)
        ]
        for row_index in range(500)
    ] + [['"' * 50_000, "x," * 50_000]]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    fields = F.transform(csv_text.split_fields(F.col("line")), csv_text.unquote)
    assert (
        evaluate_expression(
            spark, fields, "line string", zip(buffer.getvalue().splitlines())
        )
        == rows
    )


def test_split_fields_returns_null_for_malformed_quotes(spark):
    lines = zip(['a,"b', '"a"b,c', 'a,"b""'])
    assert (
        evaluate_expression(
            spark, csv_text.split_fields(F.col("line")), "line string", lines
        )
        == [None] * 3
    )


@pytest.mark.parametrize(
    "known", [(3, 8, -1), (10**15, 10**15 + 1, 10**15 + 3), (4, 4, 4), (1, 2)]
)
def test_row_statistics_ignore_nulls_and_preserve_precision(spark, known):
    columns = [F.col(name) for name in "abc"]
    row_stats = F.array(row_mean(columns), row_stddev(columns))
    [actual] = evaluate_expression(
        spark, row_stats, "a bigint, b bigint, c bigint", [(*known, None)[:3]]
    )
    assert actual == pytest.approx(
        [statistics.mean(known), statistics.stdev(known)], rel=1e-14
    )


@pytest.mark.parametrize(
    ("pairs", "scores"),
    [
        ([(1, 2.0), (3, 5.0)], (-1.5, math.sqrt(2.5))),
        ([(2, 2.0), (2, 2.0)], (1.0, 0.0)),
        ([(2, 3.0), (2, 1.0)], (0.0, 1.0)),
        ([(2, 5.0)], (None, 3.0)),
        ([], (None, None)),
    ],
)
def test_regression_metrics_handle_constant_and_small_groups(spark, pairs, scores):
    actual = F.col("actual")
    predicted = F.col("predicted")
    metrics = F.struct(r_squared(actual, predicted), rmse(actual, predicted))
    assert evaluate_expression(
        spark, metrics, "actual bigint, predicted double", pairs
    ) == [scores]
