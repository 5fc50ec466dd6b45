"""The staging stage: cast the cleaned lines to staging types and filter to sales of goods."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.staging import (
    calendar_hours,
    filter_commercial_lines,
    null_audit_measures,
    cast_to_staging_types,
)
from tillhouse.schemas import CALENDAR_HOURS, COMMERCIAL_LINES, TYPED_LINES
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import (
    LINE_WRITE_OPTIONS,
    read_dataset,
    save,
    save_with_metrics,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingTables:
    """The three staging tables. The calendar covers all typed lines, not only the sales."""

    typed: DataFrame
    calendar: DataFrame
    sales: DataFrame


def read_staging(spark: SparkSession, folder: str) -> StagingTables:
    """Read the staging tables from the latest refresh."""
    return StagingTables(
        typed=read_dataset(
            spark, f"{folder}/typed", TYPED_LINES, "The typed staging table"
        ),
        calendar=read_dataset(
            spark, f"{folder}/calendar", CALENDAR_HOURS, "The staging calendar"
        ),
        sales=read_dataset(
            spark, f"{folder}/sales", COMMERCIAL_LINES, "The staging table of sales"
        ),
    )


def refresh_staging_tables(
    cleaned: DataFrame, folder: str, run_id: str | None = None
) -> StagingTables:
    """Overwrite the ``typed``, ``calendar`` and ``sales`` tables under ``folder``."""
    lines = cast_to_staging_types(cleaned)
    (typed, null_audit), calendar, sales = run_concurrently(
        cleaned.sparkSession,
        lambda: save_with_metrics(
            lines, f"{folder}/typed", *null_audit_measures(), storage=LINE_WRITE_OPTIONS
        ),
        lambda: save(calendar_hours(lines), f"{folder}/calendar"),
        lambda: save(
            filter_commercial_lines(lines),
            f"{folder}/sales",
            storage=LINE_WRITE_OPTIONS,
        ),
    )
    log.info("Values that run %s lost in typing: %s", run_id, null_audit)
    return StagingTables(typed, calendar, sales)
