"""Tests for rounding and thresholds, using exact fractions as the reference."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest

from tests.support import time_after_open, create_df, make_tick_rows, values
from tickloom.functions.decimals import parse_error_sign, rounded_percent_change
from tickloom.functions.numbers import parse_decimal, parse_integer
from tickloom.schemas import RAW_TICKS


def exact(price: float) -> Fraction:
    return Fraction(repr(price))


def round_exact(value: Fraction, scale: int, sqrt: bool = False) -> float:
    with localcontext(prec=80):
        number = Decimal(value.numerator) / value.denominator
        return float(
            (number.sqrt() if sqrt else number).quantize(
                Decimal(10) ** -scale, ROUND_HALF_UP
            )
        )


def mean_and_variance(prices: list[float]) -> tuple[Fraction, Fraction]:
    mean = sum(map(exact, prices)) / len(prices)
    return mean, sum((exact(price) - mean) ** 2 for price in prices) / (len(prices) - 1)


@pytest.fixture(scope="module")
def windows(spark):
    """Generate closely spaced prices that produce frequent ties near digit-carry boundaries."""
    rng = random.Random(3)
    prices = {}
    for index in range(3000):
        base_price = Decimal(
            rng.choice(
                [
                    "0",
                    "0.01",
                    "-7.5",
                    "211.37",
                    "10000",
                    "5000.005",
                    "731245.1",
                    "99999000",
                ]
            )
        )
        step = Decimal(rng.choice(["0.01", "0.005", "0.00005", "0.07", "3"]))
        offsets = (
            [-1, *[0] * 7, 1]
            if index % 5 == 0
            else rng.choices([-2, -1, 0, 0, 0, 0, 1, 3], k=rng.randint(2, 17))
        )
        prices[str(index)] = [
            float(base_price + offset * step)
            for offset in rng.sample(offsets, len(offsets))
        ]
    prices["huge"] = [9999999999.97, *[9999999999.98] * 7, 9999999999.99]
    high_precision_cases = {
        "211.123456789": "1e-9",
        "5e10": "0.01",
        "99999999999.9": "0.03",
        "0.9999999999999": "1e-14",
    }
    for base_price, step in high_precision_cases.items():
        for shift in range(20):
            offsets = [shift + offset * (1 + shift % 3) for offset in (-1, *[0] * 7, 1)]
            sequence = [
                float(Decimal(base_price) + offset * Decimal(step))
                for offset in offsets
            ]
            prices[f"{base_price} {shift}"], prices[f"{base_price} {shift} and one"] = (
                sequence,
                [*sequence, sequence[1]],
            )
    prices["tiny"] = [1e-8, *[2e-8] * 7, 3e-8]
    prices["long"] = [9999.99, 10000.02] * 10_000
    rows = [
        row
        for symbol, sequence in prices.items()
        for row in make_tick_rows(sequence, symbol)
    ]
    return prices, create_df(spark, RAW_TICKS, rng.sample(rows, len(rows))).repartition(
        5
    )


def test_percent_change_rounds_half_away_from_zero(spark):
    start_prices = [200.0, 80.0, -40.0, 0.16, 3.0, 1234.5, 2e9]
    pairs = [
        (start, float(exact(start) + Fraction(step, 1000)))
        for start in start_prices
        for step in range(-300, 300)
    ]
    pairs += [(start, 9999999999.99) for start in (200.0, 57.31, 8.0)]
    df = create_df(
        spark,
        "a double, b double",
        [{"a": start, "b": end} for start, end in [*pairs, (0.0, 1.0), (None, 1.0)]],
    )
    for start, end, change in values(
        df.withColumn("change", rounded_percent_change("a", "b")), "a", "b", "change"
    ):
        assert change == (
            round_exact((exact(end) / exact(start) - 1) * 100, 2) if start else None
        )


def test_parsers_accept_only_plain_decimal_notation(spark):
    expected = {
        " -12.50 ": (-12.5, None),
        "+007": (7.0, 7),
        "9223372036854775808": (2.0**63, None),
    }
    expected |= dict.fromkeys(
        ["", "1e3", "NaN", "1.", ".5", "1,5", "$1", "\t1", "1\n", "1 2", "١", "1d"],
        (None, None),
    )
    input_df = create_df(spark, "text string", [{"text": text} for text in expected])
    parsed_df = input_df.withColumns(
        {"real": parse_decimal("text"), "whole": parse_integer("text")}
    )
    assert {
        text: tuple(numbers)
        for text, *numbers in values(parsed_df, "text", "real", "whole")
    } == expected


def test_parse_error_sign_is_exact_for_high_precision_strings(spark):
    literals = [
        "100",
        "99.999999999999999999",
        "100.000000000000000001",
        "0.1000000000000000000",
        "0.29999999999999999999",
    ]
    literals += [
        "0.30000000000000004",
        "12345678901234567890.5",
        "0." + "0" * 400 + "12345678901234567",
    ]
    input_df = create_df(
        spark,
        "text string",
        [{"text": sign + text} for text in literals for sign in ("", "-")],
    )
    parsed_df = input_df.withColumn("number", parse_decimal("text")).withColumn(
        "tilt", parse_error_sign("text", "number")
    )
    for text, number, error_sign in values(parsed_df, "text", "number", "tilt"):
        assert error_sign == (Fraction(text) > exact(number)) - (
            Fraction(text) < exact(number)
        ), text
