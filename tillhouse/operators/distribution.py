"""Distribution statistics for decimal columns: exact and approximate quantiles, histograms and outliers."""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start, year_month
from tillhouse.operators.frames import empty_frame
from tillhouse.schemas import DOUBLE, EXACT_AMOUNT, INT, LONG, schema_of

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
HISTOGRAM = schema_of(bin=INT, lower_edge=DOUBLE, upper_edge=DOUBLE, line_count=LONG)

# The first pass yields fewer than 45,000 buckets for any decimal; later passes subdivide by ``_BUCKETS_PER_SPLIT``.
_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_SPLIT = 4096
# Approximate quantiles have a relative rank error of at most ``1 / _RANK_ACCURACY``.
_RANK_ACCURACY = 1000


class _Bucket(NamedTuple):
    """A value range and the number of values in the column that fall below it."""

    below: int
    low: Decimal
    high: Decimal


def count_values(rows: DataFrame, name: str) -> DataFrame:
    """Build a frequency table, which ``exact_quantiles``, ``describe_amounts`` and ``histogram`` also accept."""
    return rows.groupBy(name).agg(F.count("*").alias("_frequency"))


def _frequency(rows: DataFrame) -> Column:
    return F.col("_frequency") if "_frequency" in rows.columns else F.lit(1)


def _count_by_bucket(rows: DataFrame, name: str, bucket: Column) -> list[Row]:
    """Collect each bucket's count, min and max. The constants above bound the result regardless of input size."""
    count = F.sum(_frequency(rows)).alias("n")
    return (
        rows.groupBy(bucket)
        .agg(count, F.min(name).alias("low"), F.max(name).alias("high"))
        .collect()
    )


def _locate_rank_buckets(
    ranks: Iterable[int], counts: Iterable[Row], offset: int
) -> dict[int, _Bucket]:
    """Map each rank to its bucket, given the counts of adjacent buckets with ``offset`` values below them."""
    buckets = []
    for row in sorted(counts, key=lambda row: row.low):
        buckets.append(_Bucket(offset, row.low, row.high))
        offset += row.n
    return {
        rank: buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.below) - 1]
        for rank in ranks
    }


def _refine_buckets(
    rows: DataFrame, name: str, rank_buckets: dict[int, _Bucket]
) -> dict[int, _Bucket]:
    """Split the buckets containing the target ranks and map each rank to its sub-bucket."""
    value = F.col(name)
    buckets = sorted(set(rank_buckets.values()))

    def locate_in_bucket(index: int, bucket: _Bucket) -> Column:
        sub_bucket = F.floor(
            (value - bucket.low).cast(DOUBLE)
            * (_BUCKETS_PER_SPLIT / float(bucket.high - bucket.low))
        )
        return F.when(
            value.between(bucket.low, bucket.high),
            F.struct(F.lit(index).alias("parent"), sub_bucket.alias("part")),
        )

    position = F.coalesce(
        *(locate_in_bucket(index, bucket) for index, bucket in enumerate(buckets))
    )
    sub_buckets = defaultdict(list)
    for row in _count_by_bucket(
        rows.filter(position.isNotNull()), name, position.alias("position")
    ):
        sub_buckets[buckets[row.position.parent]].append(row)
    return {
        rank: _locate_rank_buckets([rank], sub_buckets[bucket], bucket.below)[rank]
        for rank, bucket in rank_buckets.items()
    }


def exact_quantiles(
    rows: DataFrame, name: str, probabilities: Sequence[Fraction] = QUARTILES
) -> list[Fraction] | None:
    """Compute exact quantiles with linear interpolation, or return None if there are no non-null values.

    Spark's built-in ``percentile`` gathers every distinct value in one task. This instead counts values in
    logarithmic buckets and splits only those containing a target rank, until each has one distinct
    value. That usually takes two scans of the column, and only the counts are shuffled.
    """
    rows = rows.dropna(subset=name)
    as_double = F.col(name).cast(DOUBLE)
    counts = _count_by_bucket(
        rows,
        name,
        F.floor(
            F.signum(as_double) * F.log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT
        ),
    )
    if not counts:
        return None
    positions = [
        probability * (sum(row.n for row in counts) - 1)
        for probability in probabilities
    ]
    rank_buckets = _locate_rank_buckets(
        {round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)},
        counts,
        0,
    )
    while unresolved := {
        rank: bucket
        for rank, bucket in rank_buckets.items()
        if bucket.low != bucket.high
    }:
        rank_buckets |= _refine_buckets(rows, name, unresolved)
    values = {rank: Fraction(bucket.low) for rank, bucket in rank_buckets.items()}
    return [
        values[math.floor(pos)] * (1 - pos % 1) + values[math.ceil(pos)] * (pos % 1)
        for pos in positions
    ]


def describe_amounts(lines: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles of ``amount``."""
    quartiles = exact_quantiles(lines, "amount")
    q1, median, q3 = (
        (F.lit(float(q)) for q in quartiles)
        if quartiles
        else [F.lit(None).cast(DOUBLE)] * 3
    )
    frequency = _frequency(lines)
    count = F.sum(frequency)
    # Center on the median for numerical stability: it is always within one standard deviation of the mean.
    deviation = F.col("amount").cast(DOUBLE) - median
    sum_of_squares = F.sum(frequency * deviation**2) - F.try_divide(
        F.sum(frequency * deviation) ** 2, count
    )
    return lines.dropna(subset="amount").agg(
        F.coalesce(count, F.lit(0)).alias("line_count"),
        F.try_divide(F.sum(frequency * F.col("amount")).cast(DOUBLE), count).alias(
            "mean_amount"
        ),
        F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("std_amount"),
        F.expr("double(min(amount)) as min_amount"),
        q1.alias("q1"),
        median.alias("median_amount"),
        q3.alias("q3"),
        F.expr("double(max(amount)) as max_amount"),
    )


def find_outliers(
    rows: DataFrame, name: str, iqr_multiplier: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Return rows more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3, labeled by ``side``."""
    q1, _, q3 = exact_quantiles(rows, name) or (0, 0, 0)
    scale = rows.schema[name].dataType.scale
    # Rounding the bounds inward to the column's scale does not change the result of a strict comparison.
    low = Decimal(
        f"{math.ceil((q1 - iqr_multiplier * (q3 - q1)) * 10**scale)}e-{scale}"
    )
    high = Decimal(
        f"{math.floor((q3 + iqr_multiplier * (q3 - q1)) * 10**scale)}e-{scale}"
    )
    value = F.col(name)
    return rows.filter((value < low) | (value > high)).withColumn(
        "side", F.when(value < low, "low").otherwise("high")
    )


def histogram(rows: DataFrame, name: str, bins: int = 50) -> DataFrame:
    """Count values in ``bins`` equal-width bins between the min and max, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant column uses a range of 1.
    """
    spark = rows.sparkSession
    min_value, max_value = rows.agg(F.min(name), F.max(name)).first()
    if min_value is None:
        return empty_frame(spark, HISTOGRAM)
    margin = Decimal("0.5") if min_value == max_value else Decimal(0)
    data_type = rows.schema[name].dataType
    low = (F.lit(min_value) - margin).cast(data_type)
    high = (F.lit(max_value) + margin).cast(data_type)
    index = F.call_function("div", (F.col(name) - low) * bins, high - low)
    bin_number = F.least(index + 1, F.lit(bins)).alias("bin")
    counts = rows.dropna(subset=name).select(
        bin_number, _frequency(rows).alias("line_count")
    )
    all_bins = spark.range(1, bins + 1, numPartitions=1).selectExpr(
        "id as bin", "0 as line_count"
    )

    def compute_edge(edge_index: Column) -> Column:
        steps = edge_index.cast(f"decimal({len(str(bins))})")
        return (low * bins + (high - low) * steps).cast(DOUBLE) / bins

    return (
        counts.unionByName(all_bins)
        .groupBy(F.col("bin").cast(INT).alias("bin"))
        .agg(F.sum("line_count").alias("line_count"))
        .select(
            "bin",
            compute_edge(F.col("bin") - 1).alias("lower_edge"),
            compute_edge(F.col("bin")).alias("upper_edge"),
            "line_count",
        )
    )


def approx_quartiles(lines: DataFrame) -> DataFrame:
    """Return approximate quartiles and the exact count, min and max of ``amount``, per month and overall (``all``)."""
    low = F.min("amount").cast(EXACT_AMOUNT)
    high = F.max("amount").cast(EXACT_AMOUNT)
    estimates = F.percentile_approx(
        "amount", [float(probability) for probability in QUARTILES], _RANK_ACCURACY
    )
    # Clamp the estimates: the sketch uses doubles, so rounding could push them outside the exact min and max.
    quartiles = [
        F.least(F.greatest(estimates[index].cast(EXACT_AMOUNT), low), high).alias(name)
        for index, name in enumerate(("q1", "median_amount", "q3"))
    ]
    return (
        lines.withColumn("_month", month_start("invoicedate"))
        .rollup("_month")
        .agg(
            F.when(F.grouping("_month") == 1, "all")
            .otherwise(year_month("_month"))
            .alias("period"),
            F.count("*").alias("line_count"),
            low.alias("min_amount"),
            *quartiles,
            high.alias("max_amount"),
        )
        .drop("_month")
    )
