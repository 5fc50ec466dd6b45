"""Partitioning by sale month, so that jobs read and rewrite only the partitions they need."""

import re
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.sources.tables import LINE_WRITE_OPTIONS

MONTH_COLUMN = "sale_month"

_MONTH_PARTITION_PATTERN = re.compile(rf"/{MONTH_COLUMN}=(-?\d+)(/[^/]+)?$")


def sale_month() -> Column:
    """Return the month of ``invoicedate`` as a yyyyMM integer such as 202203, or 0 if it is null."""
    return F.expr("coalesce(year(invoicedate) * 100 + month(invoicedate), 0)")


def to_month_key(timestamp: datetime) -> int:
    """Convert a timestamp to the yyyyMM key used by ``sale_month``."""
    return timestamp.year * 100 + timestamp.month


def parse_partition_month(path: str) -> int | None:
    """Parse the month from a partition directory or a file in it. None means the path may contain any month."""
    match = _MONTH_PARTITION_PATTERN.search(path)
    return int(match[1]) if match else None


def save_by_month(
    df: DataFrame, path: str, *metric_exprs: Column
) -> tuple[list[str], dict[str, Any]]:
    """Write ``df`` to the new directory ``path``, partitioned by month.

    Return the partition paths and the observed metrics, including ``row_count`` and ``metric_exprs``.
    The rebalance hint splits large months across tasks and coalesces small ones.
    """
    observation = Observation()
    partitioned_df = (
        df.withColumn(MONTH_COLUMN, sale_month())
        .hint("rebalance", MONTH_COLUMN)
        .sortWithinPartitions(MONTH_COLUMN, "invoicedate")
    )
    agg_exprs = (
        F.count("*").alias("row_count"),
        F.collect_set(MONTH_COLUMN).alias("months"),
        *metric_exprs,
    )
    partitioned_df.observe(observation, *agg_exprs).write.options(
        **LINE_WRITE_OPTIONS
    ).partitionBy(MONTH_COLUMN).parquet(path)
    metrics = observation.get
    return [
        f"{path}/{MONTH_COLUMN}={month}" for month in sorted(metrics["months"])
    ], metrics
