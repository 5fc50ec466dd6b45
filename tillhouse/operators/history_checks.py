"""Integrity checks for the SCD2 product history that avoid comparing all pairs of versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import is_positive_period
from tillhouse.operators.frames import unpivot_values, semi_join
from tillhouse.operators.history import VERSION_ORDER
from tillhouse.operators.intervals import (
    BLOCK_KEYS,
    explode_timestamp_blocks,
    explode_interval_blocks,
)
from tillhouse.operators.ordered import with_running_aggregates, with_next

# The earlier version of any overlapping pair is still in effect when its next version starts.
_OVERLAP_CONDITION = (
    "next_from is not null and (effective_to is null or effective_to > next_from)"
)
_BOUNDARY_MISMATCH_CONDITION = "effective_to is distinct from next_from"
_VIOLATION_COLUMNS = (
    "invalid_current",
    "invalid_periods",
    "invalid_boundaries",
    "duplicate_versions",
    "null_values",
)


def _with_next_from(versions: DataFrame) -> DataFrame:
    return with_next(
        versions, ["stockcode"], VERSION_ORDER, "effective_from", "next_from"
    )


def _sum_or_zero(name: str) -> Column:
    return F.expr(f"coalesce(sum({name}), 0) as {name}")


def _version_counts() -> list[Column]:
    return [
        F.expr("count(*) as versions"),
        F.expr("count_if(is_current) as current_versions"),
        F.expr("count_if(effective_to <= effective_from) as invalid_periods"),
    ]


def find_boundary_mismatches(versions: DataFrame) -> DataFrame:
    """Find versions that do not end exactly where the next one starts, classified in ``problem``."""
    return (
        _with_next_from(versions)
        .filter(_BOUNDARY_MISMATCH_CONDITION)
        .selectExpr(
            "product_key",
            "stockcode",
            "effective_from",
            "effective_to",
            "next_from",
            """case when effective_to is null then 'unclosed' when next_from is null then 'closed_last'
                    when effective_to < next_from then 'gap' else 'overlap' end as problem""",
        )
    )


def _join_versions_starting_within(
    periods: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each row of ``periods`` to the versions of the same product that start in ``[_from, _to)``."""
    start_blocks = explode_timestamp_blocks(
        semi_join(versions, periods, ["stockcode"]), "effective_from"
    )
    return explode_interval_blocks(periods, "_from", "_to").join(
        start_blocks.hint("merge"), ["stockcode", *BLOCK_KEYS]
    )


def find_overlapping_pairs(versions: DataFrame) -> DataFrame:
    """Find pairs of versions of the same product in which each starts before the other ends."""
    overlapping_versions = _with_next_from(versions).filter(_OVERLAP_CONDITION)
    earlier_periods = overlapping_versions.selectExpr(
        "stockcode",
        "product_key as _key",
        "effective_from as _from",
        "effective_to as _to",
    )
    return (
        _join_versions_starting_within(earlier_periods, versions)
        .filter(
            "(_from < effective_from or _key < product_key) and (effective_to is null or effective_to > _from)"
        )
        .selectExpr(
            "least(_key, product_key) as first_key",
            "greatest(_key, product_key) as second_key",
            "stockcode",
            "effective_from as overlap_from",
            "least(_to, effective_to) as overlap_to",
        )
    )


def count_overlaps(versions: DataFrame) -> DataFrame:
    """Count ``overlapping_pairs`` per product with a sweep line, without materializing the pairs.

    A version overlaps every version in effect when it starts. An empty or reversed period overlaps the
    versions that enclose it: those started before its earlier bound, minus those ended by its later
    bound, plus those that lie between the two bounds, which were subtracted without being counted.
    """
    is_positive = is_positive_period()
    endpoints = versions.select(
        "stockcode",
        is_positive.alias("_positive"),
        F.expr(
            "stack(2, true, effective_from, false, effective_to) as (_opens, _time)"
        ),
    )
    counts = (
        endpoints.filter("_time is not null")
        .groupBy("stockcode", "_time")
        .agg(
            F.expr("count_if(_positive and _opens) as starting"),
            F.expr("count_if(_positive and _opens) as begun"),
            F.expr("count_if(_positive and not _opens) as ended"),
            F.expr("count_if(not _positive and not _opens) as earlier_bounds"),
            F.expr("count_if(not _positive and _opens) as later_bounds"),
        )
    )
    overlaps = with_running_aggregates(
        counts, ["stockcode"], ["_time"], {"begun": F.sum, "ended": F.sum}
    ).selectExpr(
        "stockcode",
        """starting * (begun - starting - ended) + starting * (starting - 1) div 2
           + earlier_bounds * (begun - starting) - later_bounds * ended as overlapping_pairs""",
    )
    reversed_periods = versions.filter("effective_to < effective_from").selectExpr(
        "stockcode", "effective_to as _from", "effective_from as _to"
    )
    contained = _join_versions_starting_within(
        reversed_periods, versions.filter(is_positive)
    ).filter("effective_to <= _to")
    partial_counts = overlaps.unionByName(
        contained.selectExpr("stockcode", "1L as overlapping_pairs")
    )
    return partial_counts.groupBy("stockcode").agg(_sum_or_zero("overlapping_pairs"))


def find_blocking_products(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Find products whose invalid history blocks publishing, with their violation counts.

    ``extra_aggs`` are additional aggregates to compute over each product's versions.
    """
    return (
        versions.groupBy("stockcode")
        .agg(*_version_counts(), *extra_aggs)
        .join(count_overlaps(versions), "stockcode", "left")
        .filter("current_versions != 1 or overlapping_pairs > 0 or invalid_periods > 0")
    )


def history_checks(blocking_products: DataFrame) -> DataFrame:
    """Summarize the output of ``find_blocking_products`` as four checks with their ``violations`` counts."""
    checks = {
        "many_current": F.expr("count_if(current_versions > 1)"),
        "not_one_current": F.expr("count_if(current_versions != 1)"),
        "invalid_period": F.expr("coalesce(sum(invalid_periods), 0)"),
        "overlap": F.expr("coalesce(sum(overlapping_pairs), 0)"),
    }
    return blocking_products.agg(unpivot_values(checks, "check_name", "violations"))


def summarize_history(versions: DataFrame) -> DataFrame:
    """Return one row with a validity flag (``sound``) and the maximum versions per product (``longest_history``).

    ``sound`` is true if and only if ``find_blocking_products`` returns no rows, but is cheaper to compute.
    """
    product_stats = (
        _with_next_from(versions)
        .groupBy("stockcode")
        .agg(*_version_counts(), F.expr(f"any({_OVERLAP_CONDITION}) as overruns"))
    )
    return product_stats.selectExpr(
        "count_if(current_versions != 1 or invalid_periods > 0 or overruns) = 0 as sound",
        "coalesce(max(versions), 0) as longest_history",
    )


def audit(versions: DataFrame) -> DataFrame:
    """Return one row with the history size, five violation counts and a PASSED or FAILED ``status``."""
    product_stats = (
        _with_next_from(versions)
        .groupBy("stockcode")
        .agg(
            *_version_counts(),
            F.expr("count_if(not is_current) as historical_versions"),
            F.expr(f"count_if({_BOUNDARY_MISMATCH_CONDITION}) as invalid_boundaries"),
            F.expr(
                "count(distinct if(next_from = effective_from, effective_from, null)) as duplicate_versions"
            ),
            F.expr(
                "count_if(stockcode is null or effective_from is null or is_current is null) as null_values"
            ),
        )
    )
    totals = product_stats.agg(
        F.expr("count(stockcode) as products"),
        _sum_or_zero("versions"),
        _sum_or_zero("historical_versions"),
        F.expr(
            "count_if(historical_versions > 0 and stockcode is not null) as products_with_history"
        ),
        F.expr("count_if(current_versions != 1) as invalid_current"),
        *map(_sum_or_zero, _VIOLATION_COLUMNS[1:]),
    )
    return totals.selectExpr(
        "*", f"if({' + '.join(_VIOLATION_COLUMNS)} = 0, 'PASSED', 'FAILED') as status"
    )
