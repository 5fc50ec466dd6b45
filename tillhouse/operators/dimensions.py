"""Assign surrogate keys and build new rows for the date, customer, country and invoice dimensions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_attributes, date_labels
from tillhouse.operators.frames import array_literal, reset_partitioning
from tillhouse.schemas import DIMENSION_LOOKUP_COLUMNS
from tillhouse.session import scratch_folder
from tillhouse.sources.tables import LINE_WRITE_OPTIONS, save_with_metrics

# ``monotonically_increasing_id`` stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def get_max_key(table: DataFrame) -> int:
    """Return the maximum of the table's first column, or 0 if it is null or negative."""
    return max(table.agg(F.max(table.columns[0])).first()[0] or 0, 0)


def assign_keys(
    df: DataFrame, key_col: str, max_key: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive surrogate keys, starting at ``max_key + 1``, to rows with no ``key_col`` value.

    Each partition is sorted by the business key ``order_by``, numbered and saved, and the partition row counts
    determine the offsets. Keys derive from the saved numbers, so they are stable across task retries and rereads.
    """
    other_cols = [name for name in df.columns if name != key_col]
    if key_col not in df.columns:
        df = df.withColumn(key_col, F.lit(None).cast("long"))
    ordered = df.sortWithinPartitions(F.isnotnull(key_col), *order_by)
    numbered = ordered.withColumn("_number", F.monotonically_increasing_id())
    partition_id = F.when(
        F.isnull(key_col), F.shiftright("_number", _ROW_BITS).cast("int")
    )
    path = scratch_folder(df.sparkSession, "keys")
    saved, metrics = save_with_metrics(
        numbered,
        path,
        F.max(partition_id).alias("last_task"),
        storage=LINE_WRITE_OPTIONS,
    )

    preceding_partitions = range(metrics["last_task"] or 0)
    counts = (
        dict(saved.groupBy(partition_id).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in preceding_partitions),
            initial=max_key + 1,
        )
    )
    new_key = F.get(array_literal(offsets, "long"), partition_id) + F.col("_number") % (
        1 << _ROW_BITS
    )
    return saved.select(F.coalesce(key_col, new_key).alias(key_col), *other_cols)


def new_members(lines: DataFrame, dimension: DataFrame, max_key: int) -> DataFrame:
    """Assign surrogate keys to members in ``lines`` that are missing from a ``(key, member, ...)`` dimension."""
    key_col, member_col = dimension.columns[:2]
    members = (
        lines.select(member_col)
        .dropna()
        .distinct()
        .join(reset_partitioning(dimension, [member_col]), member_col, "left")
    )
    return assign_keys(
        members.filter(F.isnull(key_col)).select(member_col),
        key_col,
        max_key,
        [member_col],
    )


def visits(lines: DataFrame) -> DataFrame:
    """Return the ``first_sale`` and ``last_sale`` timestamps per date, invoice, customer and country."""
    grouped = lines.withColumn("full_date", F.to_date("invoicedate")).groupBy(
        *DIMENSION_LOOKUP_COLUMNS
    )
    return grouped.agg(
        F.min("invoicedate").alias("first_sale"),
        F.max("invoicedate").alias("last_sale"),
    )


def select_sale_dates(lines: DataFrame) -> DataFrame:
    """Select each line's sale date as ``full_date``."""
    return lines.selectExpr("to_date(invoicedate) as full_date")


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Add all date dimension attributes, derived from ``full_date``."""
    return dates.withColumns(
        {**calendar_attributes("full_date"), **date_labels("full_date")}
    )


def key_lookup(dimension: DataFrame) -> DataFrame:
    """Return the smallest key per member, so that duplicate members cannot fan out sales in a join."""
    key_col, member_col = dimension.columns[:2]
    return reset_partitioning(
        dimension.groupBy(member_col)
        .agg(F.min(key_col).alias(key_col))
        .select(key_col, member_col),
        [member_col],
    )
