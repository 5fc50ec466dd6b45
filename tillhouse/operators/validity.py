"""Point-in-time lookup of the product version that was valid at the time of sale.

Each product's history is first split into non-overlapping segments, so a sale matches at most one
row. Sales are then joined on the product, with a range condition on the validity period.

That join costs O(sales * versions), which is quadratic for a best seller with a long history. Long
histories are therefore grouped into pages of consecutive segments: one join finds a sale's page, and
the next compares the sale with that page only. Sales go through joins only, never windows or aggregations.

A sale that matches no later page defaults to the first, so the page index omits all short histories.
The index is then usually small enough to broadcast, and the sales are shuffled only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import period_contains, is_positive_period
from tillhouse.operators.frames import semi_join, reset_partitioning
from tillhouse.operators.intervals import (
    BLOCK_KEYS,
    explode_timestamp_blocks,
    explode_interval_blocks,
)
from tillhouse.operators.ordered import with_running_aggregates, with_next
from tillhouse.session import materialize

# Maximum number of versions, or pages of versions, that a sale is compared with in one join.
PAGE_SIZE = 128
# Maximum number of pages to broadcast, equivalent to a hash table of about 50 MB.
BROADCAST_PAGES = 400_000


@dataclass(frozen=True)
class HistoryStats:
    """Statistics that select the lookup strategy: maximum versions per product and whether any may overlap."""

    longest: int
    may_overlap: bool


def _compute_history_stats(versions: DataFrame) -> HistoryStats:
    (max_versions,) = versions.groupBy("stockcode").count().agg(F.max("count")).first()
    return HistoryStats(max_versions or 0, may_overlap=True)


def _segment_short_histories(versions: DataFrame) -> DataFrame:
    """Split each history at its version boundaries using arrays. The caller must ensure all histories are short."""
    boundaries_sql = (
        "sort_array(array_compact(array_union(_all.effective_from, _all.effective_to)))"
    )
    active_versions_sql = "filter(_all, v -> v.effective_from <= _from and (v.effective_to is null or v.effective_to > _from))"
    return (
        versions.groupBy("stockcode")
        .agg(F.collect_list("version").alias("_all"))
        .selectExpr("*", f"{boundaries_sql} as _bounds")
        .selectExpr("*", "posexplode_outer(_bounds) as (_index, _from)")
        .selectExpr(
            "stockcode",
            "_from",
            "get(_bounds, _index + 1) as _to",
            f"{active_versions_sql} as _running",
        )
        .selectExpr(
            "stockcode",
            "_from",
            "_to",
            "size(_running) as covering",
            "array_max(_running) as version",
        )
    )


def _with_latest_covering_version(
    segments: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add the latest ``version`` that is active at the start of each segment."""
    candidate_versions = semi_join(versions, segments, ["stockcode"])
    latest_per_block = (
        explode_interval_blocks(
            candidate_versions, "version.effective_from", "version.effective_to"
        )
        .groupBy("stockcode", *BLOCK_KEYS)
        .agg(F.max("version").alias("version"))
    )
    return (
        explode_timestamp_blocks(segments, "_from")
        .join(
            reset_partitioning(latest_per_block, ["stockcode"]).hint("merge"),
            ["stockcode", *BLOCK_KEYS],
        )
        .groupBy(*segments.columns)
        .agg(F.max("version").alias("version"))
    )


def _segment_long_histories(versions: DataFrame) -> DataFrame:
    """Split each history at its version boundaries using a sweep line over start and end events."""
    events = versions.selectExpr(
        "stockcode",
        "stack(2, version.effective_from, 1, version, version.effective_to, -1, null) as (_from, covering, version)",
    )
    aggregates = {"covering": F.sum, "version": F.max}
    boundaries = (
        events.filter("_from is not null")
        .groupBy("stockcode", "_from")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
    )
    timeline = with_next(
        with_running_aggregates(boundaries, ["stockcode"], ["_from"], aggregates),
        ["stockcode"],
        ["_from"],
        "_from",
        "_to",
    )
    segments = materialize(timeline.filter("covering > 0"))
    # The most recently started version may have expired while an older one is still active.
    is_active = period_contains(
        F.col("_from"), "version.effective_from", "version.effective_to"
    )
    corrected_segments = _with_latest_covering_version(
        segments.filter(~is_active).drop("version"), versions
    )
    return segments.filter(is_active).unionByName(corrected_segments)


def _build_validity_segments(versions: DataFrame, shape: HistoryStats) -> DataFrame:
    """Build disjoint ``[_from, _to)`` segments per product, with the ``covering`` count and latest ``version``."""
    if shape.may_overlap:
        return (
            _segment_short_histories(versions)
            if shape.longest <= PAGE_SIZE
            else _segment_long_histories(versions)
        )
    return versions.selectExpr(
        "*",
        "version.effective_from as _from",
        "version.effective_to as _to",
        "1 as covering",
    )


def _join_periods(
    df: DataFrame, periods: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join each row to the single period that matches on ``join_keys`` and contains its ``invoicedate``."""
    right_keys = {key: f"_their_{key}" for key in join_keys}
    conditions = [
        period_contains(F.col("invoicedate"), "_from", "_to"),
        *(F.col(key) == F.col(right_keys[key]) for key in join_keys),
    ]
    lookup = reset_partitioning(periods, join_keys).withColumnsRenamed(right_keys)
    return df.join(lookup, conditions, "left").drop(
        "_from", "_to", *right_keys.values()
    )


def _join_by_pages(df: DataFrame, segments: DataFrame, max_segments: int) -> DataFrame:
    """Range join to at most ``max_segments`` segments per product through a multi-level page index."""
    with_row_numbers = with_running_aggregates(
        segments.withColumn("_number", F.lit(1)),
        ["stockcode"],
        ["_from"],
        {"_number": F.sum},
    )
    numbered_segments = materialize(with_row_numbers)
    page_sizes = [PAGE_SIZE]
    while page_sizes[-1] * PAGE_SIZE < max_segments:
        page_sizes.append(page_sizes[-1] * PAGE_SIZE)

    def assign_pages(size: int) -> DataFrame:
        return numbered_segments.withColumn(
            "_page", F.expr(f"(_number - 1) div {size}")
        )

    join_keys = ("stockcode", "_page")
    df = df.withColumn("_page", F.lit(0))
    for size in reversed(page_sizes):
        after_first_page = assign_pages(size * PAGE_SIZE).filter(
            F.col("_number") > size
        )
        page_index = after_first_page.groupBy(
            *join_keys, F.expr(f"(_number - 1) div {size} as _inner_page")
        ).agg(F.min("_from").alias("_from"), F.max_by("_to", "_from").alias("_to"))
        if (
            after_first_page.filter(f"(_number - 1) % {size} = 0").count()
            <= BROADCAST_PAGES
        ):
            page_index = F.broadcast(page_index)
        joined = _join_periods(df, page_index, join_keys)
        df = joined.withColumn("_page", F.expr("coalesce(_inner_page, 0)")).drop(
            "_inner_page"
        )
    return _join_periods(df, assign_pages(PAGE_SIZE), join_keys).drop(
        "_page", "_number"
    )


def with_valid_version(
    df: DataFrame,
    versions: DataFrame,
    attributes: Sequence[str] = (),
    shape: HistoryStats | None = None,
) -> DataFrame:
    """Add ``covering_versions`` and ``version`` with a point-in-time join on ``stockcode`` and ``invoicedate``.

    ``version`` is a struct of the key, validity period and ``attributes`` of the most recently started
    covering version, or null if none covers the row. Rows are never dropped or duplicated. Callers that
    have already validated the history can pass its statistics as ``shape`` to avoid redundant work.
    """
    shape = shape or _compute_history_stats(versions)
    version_structs = versions.filter(is_positive_period()).select(
        "stockcode",
        F.struct("effective_from", "product_key", "effective_to", *attributes).alias(
            "version"
        ),
    )
    segments = _build_validity_segments(version_structs, shape)
    if shape.longest <= PAGE_SIZE:
        joined = _join_periods(df, segments, ["stockcode"])
    else:
        joined = _join_by_pages(
            df, segments, 2 * shape.longest if shape.may_overlap else shape.longest
        )
    return joined.select(
        *df.columns, F.expr("coalesce(covering, 0L) as covering_versions"), "version"
    )
