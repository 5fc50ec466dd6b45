"""Skew-resistant group aggregates and prefix sums that never move a whole group or table into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.frames import array_literal
from tillhouse.sources.tables import set_aside

_NUM_SALTS = 64


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column that distributes each group's rows evenly by the hash of ``spread_by``."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)).cast("int")
    )


def salt_bitmask() -> Column:
    """Aggregate the salt values in a group into a bitmask named ``salts``."""
    return F.expr("bit_or(shiftleft(1L, salt)) as salts")


def join_totals(
    salted_df: DataFrame, totals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows salted by ``with_salt`` to their group aggregates, which must include ``salt_bitmask``.

    Each aggregate row is replicated once per salt in use, so a hot key is joined across many tasks
    at no extra cost to small groups.
    """
    single_salt = "array(length(bin(salts)) - 1)"
    multi_salt = f"filter(sequence(0, {_NUM_SALTS - 1}), n -> bit_get(salts, n) = 1)"
    exploded_salts = F.expr(
        f"explode(if(bit_count(salts) = 1, {single_salt}, {multi_salt}))"
    )
    return salted_df.join(
        totals_df.withColumn("salt", exploded_salts).drop("salts"), [*keys, "salt"]
    ).drop("salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join to a lookup table of any size that is unique on ``keys``, salting hot keys by ``spread_by``."""
    df = with_salt(df, spread_by)
    return join_totals(
        df, df.groupBy(*keys).agg(salt_bitmask()).join(lookup_df, list(keys)), keys
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return all rows with duplicate ``keys``, adding the group's minimum ``order_col`` as ``first``."""
    df = with_salt(df, order_col)
    groups_df = df.groupBy(*keys).agg(
        F.min(order_col).alias("first"), F.count("*").alias("members"), salt_bitmask()
    )
    return join_totals(df, groups_df.filter("members > 1").drop("members"), keys)


def sum_before(amount: Column | str, window: WindowSpec) -> Column:
    """Return the running total over an ordered window, excluding the current row."""
    return F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def compute_range_bounds(df: DataFrame, value: Column, num_ranges: int) -> list[int]:
    """Return up to ``num_ranges`` ascending lower bounds that split the rows into roughly equal ranges.

    Every bound occurs in the data, and the first is the minimum.
    """
    probabilities = array_literal([i / num_ranges for i in range(num_ranges)], "double")
    min_value, quantiles = df.agg(
        F.min(value),
        F.percentile_approx(value, probabilities, max(1000, 10 * num_ranges)),
    ).first()
    return [] if min_value is None else sorted({min_value, *quantiles[1:]})


def range_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search for the index of the last lower bound at or below ``value``. Nulls map to 0."""
    bounds = array_literal(lower_bounds, "long")
    strides = array_literal(
        [1 << power for power in reversed(range(len(lower_bounds).bit_length()))], "int"
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(bounds, idx + stride) <= value, idx + stride
        ).otherwise(idx),
    )


def with_offsets(
    df: DataFrame, order_cols: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its global exclusive prefix sum, ordered by ``order_cols``.

    Each range partition sums its own rows; only the partition totals go through a single task and are broadcast.
    """
    partitioned_df = set_aside(
        df.repartitionByRange(*order_cols).withColumn("part", F.spark_partition_id()),
        "ranges",
    )
    totals_df = partitioned_df.groupBy("part").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    base_offsets_df = totals_df.select(
        "part",
        *(sum_before(name, Window.orderBy("part")).alias(name) for name in amounts),
    )
    partition_window = Window.partitionBy("part").orderBy(*order_cols)
    offsets = {
        name: F.col(name) + sum_before(amount, partition_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(F.broadcast(base_offsets_df), "part")
        .withColumns(offsets)
        .drop("part")
    )
