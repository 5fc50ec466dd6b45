"""Tests for histograms, outliers and exact quantiles, with quantiles checked against a Python reference."""

import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.types import DecimalType

from tests.support import create_df, collect_sorted_rows
from tillhouse.operators.distribution import exact_quantiles, histogram, find_outliers
from tillhouse.schemas import schema_of

MILLIONTHS_GENERATORS = {
    "spread out": lambda rng: int(rng.choice([1, -1]) * 10 ** rng.uniform(0, 30)),
    "mostly one value": lambda rng: rng.choice([0, 0, 0, 2_500_000, -1]),
    "closer than doubles can tell": lambda rng: 10**31 + rng.randrange(10**9),
}


def create_amounts_df(spark, millionths):
    rows = [
        {"amount": None if value is None else Decimal(f"{value}e-6")}
        for value in millionths
    ]
    return create_df(spark, rows, schema_of(amount=DecimalType(33, 6)))


@pytest.mark.parametrize("kind", MILLIONTHS_GENERATORS)
def test_quantiles_are_exact(spark, kind):
    rng = random.Random(4)
    values = [MILLIONTHS_GENERATORS[kind](rng) for _ in range(5002)]
    expected = statistics.quantiles(
        [Fraction(value, 10**6) for value in values], method="inclusive"
    )
    assert (
        exact_quantiles(create_amounts_df(spark, [*values, None]), "amount") == expected
    )


def test_values_on_iqr_bounds_are_not_outliers(spark):
    # Q1 is 10 and Q3 is 20, so the 1.5 * IQR bounds are -5 and 35.
    outliers_df = find_outliers(
        create_amounts_df(spark, [-6, -5, 10, 15, 15, 15, 20, 35, 36]), "amount"
    )
    assert collect_sorted_rows(outliers_df) == [
        (Decimal("-6e-6"), "low"),
        (Decimal("36e-6"), "high"),
    ]


def test_bins_include_lower_edge_and_last_bin_includes_upper_edge(spark):
    histogram_df = histogram(
        create_amounts_df(spark, [0, 99_999, 100_000, 300_000, None]), "amount", bins=3
    )
    assert collect_sorted_rows(histogram_df, "bin", "line_count") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_single_value_quantiles_and_histogram(spark):
    single_value_df = create_amounts_df(spark, [2_000_000])
    assert exact_quantiles(single_value_df, "amount") == [2, 2, 2]
    assert collect_sorted_rows(histogram(single_value_df, "amount", bins=2)) == [
        (1, 1.5, 2.0, 0),
        (2, 2.0, 2.5, 1),
    ]
