"""Skew-resistant window operations that avoid processing a key's entire history in one task.

A window partitioned by product sends the best seller, which may account for a third of all rows, to a
single task. These operations instead split each key's history into four-week slices, process the slices
in parallel, and combine them using at most two boundary rows per slice. At one row per second, the
finest point-of-sale timestamp resolution, a slice has under 2.5 million rows at any scale.

Throughout this module, ``order_by`` lists the timestamp column first, followed by any tie-breakers.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLICE_DAYS = 28


def _with_time_slice(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(
        "_slice", F.expr(f"unix_date(to_date(`{time_col}`)) div {SLICE_DAYS}")
    )


def _within_slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order_by)


def _cross_slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window over the first and last rows of a key's slices; interior rows stay partitioned by slice."""
    return Window.partitionBy(*keys, "_interior").orderBy(*order_by)


def _with_slice_boundaries(
    sliced: DataFrame, window: WindowSpec, **columns: Column
) -> DataFrame:
    marker = F.lit(True)
    flags = {
        "_first": F.lag(marker).over(window).isNull(),
        "_last": F.lead(marker).over(window).isNull(),
    }
    return sliced.withColumns({**flags, **columns}).selectExpr(
        "*", "if(_first or _last, null, _slice) as _interior"
    )


def _with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column | str,
    name: str,
    *,
    following: bool,
) -> DataFrame:
    shift, boundary = (F.lead, "_last") if following else (F.lag, "_first")
    slice_window = _within_slice_window(keys, order_by)
    flagged = _with_slice_boundaries(
        _with_time_slice(df, order_by[0]),
        slice_window,
        _nearby=shift(value).over(slice_window),
    )
    adjacent = F.when(
        F.col(boundary), shift(value).over(_cross_slice_window(keys, order_by))
    ).otherwise(F.col("_nearby"))
    return flagged.withColumn(name, adjacent).drop(
        "_slice", "_first", "_last", "_interior", "_nearby"
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the next row for the same key, like ``lead``."""
    return _with_adjacent_value(df, keys, order_by, value, name, following=True)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the previous row for the same key, like ``lag``."""
    return _with_adjacent_value(df, keys, order_by, value, name, following=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running ``sum``, ``min`` or ``max`` up to the current row.

    A carry-over row holding the aggregate of all preceding slices is prepended to each slice.
    """
    sliced = _with_time_slice(df, order_by[0])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in aggregations.items()
            }
        )
    )
    running_window = _within_slice_window(keys, ["_own", *order_by]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.withColumn("_own", F.lit(True))
        .unionByName(
            carry_over.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregations.items()
            }
        )
        .filter("_own")
        .drop("_slice", "_own")
    )


def build_scd2_history(
    events: DataFrame, keys: Sequence[str], attribute: str, time_col: str
) -> DataFrame:
    """Build the SCD2 history of ``attribute`` from events that are unique by ``keys`` and ``time_col``.

    A version starts at a key's first event and at each change, and ends where the next one starts,
    so A, B, A produces three versions. The last version is open-ended and current.
    """
    slice_window = _within_slice_window(keys, [time_col])
    boundary_window = _cross_slice_window(keys, [time_col])

    def is_new_version(window: WindowSpec) -> Column:
        return F.lag(time_col).over(window).isNull() | ~F.lag(attribute).over(
            window
        ).eqNullSafe(F.col(attribute))

    candidates = (
        _with_time_slice(events, time_col)
        .withColumn("_starts", is_new_version(slice_window))
        .filter("_starts")
    )
    # A slice's first event may just continue the previous version. That version then ends at the
    # slice's next candidate, or in a later slice if there is none.
    next_start = F.call_function(
        "lead", F.col("_start"), F.lit(1), F.lit(None), F.lit(True)
    ).over(boundary_window)
    return (
        _with_slice_boundaries(
            candidates, slice_window, _end=F.lead(time_col).over(slice_window)
        )
        .withColumn("_starts", ~F.col("_first") | is_new_version(boundary_window))
        .withColumn("_start", F.expr(f"if(_starts, `{time_col}`, _end)"))
        .withColumn("effective_to", F.coalesce("_end", next_start))
        .filter("_starts")
        .select(
            *keys,
            attribute,
            F.col(time_col).alias("effective_from"),
            "effective_to",
            F.isnull("effective_to").alias("is_current"),
        )
    )
