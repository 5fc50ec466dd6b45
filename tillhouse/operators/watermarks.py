"""High watermark tracking for incremental loads. The watermark is the latest sale timestamp loaded."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.functions.calendar import time_literal
from tillhouse.functions.sales import line_amount, money_total, ratio
from tillhouse.operators.ordered import with_running_aggregates, with_previous

LOAD_MODES = ("full", "incremental")
DELAY_HORIZONS = (1, 3, 7, 30, 90, 365)

_HAS_COMMITTED_WATERMARK = "status = 'SUCCESS' and watermark_end is not null"


def validate_load_mode(mode: str) -> None:
    """Raise ``SettingsError`` if ``mode`` is not a supported load mode."""
    if mode not in LOAD_MODES:
        raise SettingsError(
            f"Unknown load mode {mode!r}; choose from {', '.join(LOAD_MODES)}"
        )


def latest_success() -> Column:
    """Return a run log aggregate for the ``finished_at`` and ``watermark_end`` of the latest successful run.

    Uses the most recent run rather than the maximum watermark, so a full load can lower an incorrect one.
    """
    return F.expr(
        f"max(if({_HAS_COMMITTED_WATERMARK}, struct(finished_at, watermark_end), null))"
    )


def last_watermark(runs: DataFrame) -> datetime | None:
    """Return the starting watermark for the next run."""
    return runs.agg(latest_success()["watermark_end"]).first()[0]


def in_scope(mode: str, watermark: datetime | None) -> Column:
    """Return a predicate for the lines to load: those after the watermark in incremental mode, otherwise all."""
    validate_load_mode(mode)
    if mode == "full" or watermark is None:
        return F.lit(True)
    return F.col("invoicedate") > time_literal(watermark)


def preview_scopes(lines: DataFrame, watermark: datetime | None) -> DataFrame:
    """Preview the line counts and resulting watermark of the next run for each load mode."""
    watermark_start = time_literal(watermark)

    def preview_mode(mode: str) -> Column:
        is_in_scope = in_scope(mode, watermark)
        return F.struct(
            F.lit(mode).alias("load_mode"),
            watermark_start.alias("watermark_start"),
            F.coalesce(
                F.max(F.when(is_in_scope, F.col("invoicedate"))), watermark_start
            ).alias("watermark_end"),
            F.count_if(is_in_scope).alias("scope_lines"),
            (F.count("*") - F.count_if(is_in_scope)).alias("skipped_lines"),
        )

    return lines.agg(F.inline(F.array(*map(preview_mode, LOAD_MODES))))


def arrival_delays(
    lines: DataFrame, horizons: Sequence[int] = DELAY_HORIZONS
) -> DataFrame:
    """Return the count, share and amount of lines whose arrival delay, in calendar days, exceeds each horizon."""
    delay = F.datediff(F.to_date("arrived_at"), F.to_date("invoicedate"))
    by_delay = lines.groupBy(delay.alias("_days")).agg(
        F.count("*").alias("_lines"), F.sum(line_amount()).alias("_amount")
    )

    def summarize_late_arrivals(days: int) -> Column:
        late_count = F.expr(f"coalesce(sum(_lines) filter (where _days > {days}), 0)")
        return F.struct(
            F.lit(days).alias("later_than_days"),
            late_count.alias("line_count"),
            ratio(late_count, F.sum("_lines")).alias("line_share"),
            money_total(F.when(F.col("_days") > days, F.col("_amount"))).alias(
                "amount"
            ),
        )

    return by_delay.agg(F.inline(F.array(*map(summarize_late_arrivals, horizons))))


def audit_runs(runs: DataFrame) -> DataFrame:
    """Check each run's starting watermark against the expected value and flag runs that lowered the watermark."""
    order_cols = ("finished_at", "watermark_end", "run_id")
    successful_runs = runs.filter(
        f"{_HAS_COMMITTED_WATERMARK} and finished_at is not null"
    )
    # A zero-duration run would match its own finish event, so it falls back to the previous watermark.
    finish_events = with_previous(
        successful_runs, [], order_cols, "watermark_end", "replaced"
    ).selectExpr(
        "finished_at as _time",
        "false as _start",
        f"struct({', '.join(order_cols)}, replaced) as _latest",
    )
    start_events = runs.selectExpr("*", "started_at as _time", "true as _start")
    timeline = start_events.unionByName(finish_events, allowMissingColumns=True)
    return (
        with_running_aggregates(timeline, [], ["_time", "_start"], {"_latest": F.max})
        .filter("_start")
        .withColumn(
            "expected_start",
            F.expr(
                "if(_latest.run_id = run_id, _latest.replaced, _latest.watermark_end)"
            ),
        )
        .selectExpr(
            "run_id",
            "status",
            "expected_start",
            "watermark_start <=> expected_start as start_ok",
            "(status = 'SUCCESS' and watermark_end < watermark_start) is true as lowered",
            "cast(finished_at - started_at as bigint) as duration_seconds",
        )
    )
