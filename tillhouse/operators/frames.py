"""General-purpose DataFrame utilities shared by the other operators."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.session import shuffle_partitions

# Maximum number of 64-bit key hashes to broadcast (a hash table of about 200 MB).
BROADCAST_FINGERPRINTS = 3_000_000
# A partition is skewed once it reaches this multiple of the average row count.
OVERLOAD_FACTOR = 2


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    null_exprs = [
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan as a literal, so it needs no Python worker."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array that stays a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_eagerly(summary: DataFrame) -> DataFrame:
    """Collect a small, fixed-size result into a literal DataFrame to avoid recomputing it."""
    rows = [list(row.asDict(recursive=True).values()) for row in summary.collect()]
    return literal_frame(summary.sparkSession, rows, summary.schema)


def aggregate_in_single_scan(
    rows: DataFrame, aggregations: Mapping[str, Sequence[Column]]
) -> dict[str, DataFrame]:
    """Eagerly compute all ``aggregations`` in a single scan and return a one-row DataFrame per name."""
    combined = evaluate_eagerly(
        rows.agg(
            *(F.struct(*exprs).alias(name) for name, exprs in aggregations.items())
        )
    )
    return {name: combined.select(f"{name}.*") for name in aggregations}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_values(values: Mapping[str, Column], name: str, value: str) -> Column:
    """Return a generator expression that yields one ``(name, value)`` row per entry of ``values``."""
    return F.inline(
        F.array(
            *(F.struct(F.lit(k).alias(name), v.alias(value)) for k, v in values.items())
        )
    )


def top(rows: DataFrame, size: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``size`` rows sorted by ``order_by``, with a 1-based row number in ``place``.

    Each task keeps only its top rows, so the unpartitioned window processes at most ``size`` rows.
    """
    top_rows = rows.orderBy(*order_by).limit(size)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    The optimizer inlines a column's expression into every filter that references it. It cannot
    inline through a generator, so the values are wrapped in one that yields a single row.
    """
    computed = rows.withColumns(dict(columns))
    other_cols = [column(name) for name in computed.columns if name not in columns]
    return computed.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *map(column, computed.columns)
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if at least a quarter would be idle during expensive text processing.

    A small extract would otherwise be cleaned by a single task. Larger inputs are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() <= 0.75 * parallelism
        else rows
    )


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that a later, finer-grained aggregation needs no extra shuffle.

    The keys are scanned first to detect skew. If a hot key would overload a partition, the input is
    returned unchanged, and the aggregation does its usual partial aggregation and shuffle.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_sizes = rows.groupBy(F.pmod(F.hash(*keys), F.lit(num_partitions))).count()
    (is_balanced,) = partition_sizes.agg(
        F.max("count") * num_partitions < F.sum("count") * OVERLOAD_FACTOR
    ).first()
    return rows.repartition(*keys) if is_balanced else rows


def reset_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide any existing partitioning by ``keys`` from the planner so that a hot key can be split.

    Spark skips a shuffle when it can reuse an earlier partitioning. However, adaptive query execution
    only splits a skewed join between shuffles, and a finer-grained aggregation would inherit the
    skewed partition. Wrapping the keys in an identity expression avoids both problems.
    """
    return rows.withColumns({key: F.greatest(key, key) for key in keys})


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``keys`` exist in ``other``, tolerating key skew on either side."""
    distinct_keys = reset_partitioning(other.select(*keys).distinct(), keys)
    return reset_partitioning(rows.join(distinct_keys, list(keys), "left_semi"), keys)


def prefilter_by_keys(
    rows: DataFrame, keys: Sequence[str], lookup: DataFrame, lookup_count: int
) -> DataFrame:
    """Prefilter ``rows`` to the ``keys`` in ``lookup`` if its ``lookup_count`` rows are few enough to broadcast.

    Only 64-bit key hashes are broadcast, so no shuffle is needed. This is purely an optimization:
    unmatched rows may remain, so an exact join or filter must follow.
    """
    if lookup_count > BROADCAST_FINGERPRINTS:
        return rows
    key_hashes = lookup.select(F.xxhash64(*keys).alias("_fingerprint"))
    return rows.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_fingerprint"), "left_semi"
    )
