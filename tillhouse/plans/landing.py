"""Landing: convert delivered files to Parquet for all downstream stages to read."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingColumnsError
from tillhouse.operators import workbooks
from tillhouse.operators.columns import (
    conform_raw_schema,
    normalize_headers,
    require_columns,
)
from tillhouse.operators.extracts import check_headers, parse_extracts
from tillhouse.operators.frames import spread
from tillhouse.schemas import REQUIRED_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import (
    MALFORMED_COLUMN,
    TABLE_FORMATS,
    Delivery,
    read_extracts,
    read_sale_lines,
)
from tillhouse.sources.tables import save, save_with_metrics, set_aside
from tillhouse.sources.workbooks import parse_workbooks

log = logging.getLogger(__name__)

# Only messages are truncated; the saved report lists every file.
_MAX_LISTED_FILES = 20


@dataclass(frozen=True)
class Landed:
    """The result of a landing: saved ``lines``, the ``files`` report, line counts and any rejection message."""

    lines: DataFrame
    files: DataFrame
    landed_lines: int
    skipped_lines: int
    refusal: str | None


def _format_file_list(files: DataFrame, detail_column: str) -> str:
    rows = (
        files.select("file_name", detail_column)
        .orderBy("file_name")
        .take(_MAX_LISTED_FILES)
    )
    return "; ".join(f"{file_name} ({detail})" for file_name, detail in rows)


def _report_header_checks(
    header_checks: DataFrame, label: str, path: str, *measures: Column
) -> tuple[DataFrame, dict, str | None]:
    """Save and log file or sheet header checks. Return the report, its metrics and any rejection message."""
    has_extra_columns = F.expr("accepted and unexpected != ''")
    counts = (
        F.expr("count_if(not accepted) as refused"),
        F.count_if(has_extra_columns).alias("extended"),
    )
    report, totals = save_with_metrics(header_checks, path, *counts, *measures)
    if totals["extended"]:
        file_list = _format_file_list(report.filter(has_extra_columns), "unexpected")
        log.warning(
            "%d %s have unexpected columns, which are kept. See %s: %s",
            totals["extended"],
            label,
            path,
            file_list,
        )
    rejection_message = None
    if totals["refused"]:
        file_list = _format_file_list(report.filter("not accepted"), "missing")
        rejection_message = f"{totals['refused']} {label} are refused for missing columns. See {path}: {file_list}"
        log.error(rejection_message)
    return report, totals, rejection_message


def land_extracts(extracts: DataFrame, folder: str) -> Landed:
    """Overwrite ``lines`` under ``folder`` with the well-formed lines of accepted files, and write the ``files`` report."""
    data_line_count = F.expr(
        "coalesce(sum(if(accepted, data_lines, 0)), 0) as data_lines"
    )
    (files, input_totals, rejection_message), (lines, totals) = run_concurrently(
        extracts.sparkSession,
        lambda: _report_header_checks(
            check_headers(extracts), "files", f"{folder}/files", data_line_count
        ),
        lambda: save_with_metrics(parse_extracts(extracts), f"{folder}/lines"),
    )
    landed_count = totals["row_count"]
    skipped_count = input_totals["data_lines"] - totals["row_count"]
    log.log(
        logging.WARNING if skipped_count else logging.INFO,
        "Landed %d lines and skipped %d",
        landed_count,
        skipped_count,
    )
    return Landed(lines, files, landed_count, skipped_count, rejection_message)


def land_workbooks(files: DataFrame, folder: str) -> Landed:
    """Overwrite ``lines`` under ``folder`` with the data rows of every accepted sheet, including hidden sheets.

    ``unreadable`` lists the files rejected entirely, and ``sheets`` holds the header checks for the remaining files.
    """
    records = set_aside(parse_workbooks(spread(files)), "workbook-records")
    metadata = set_aside(workbooks.extract_workbook_metadata(records), "workbooks")
    path = f"{folder}/unreadable"
    (unreadable, unreadable_totals), rows = run_concurrently(
        files.sparkSession,
        lambda: save_with_metrics(
            metadata.select("file_name", "error").filter("error is not null"), path
        ),
        lambda: set_aside(
            workbooks.build_sheet_rows(records, metadata), "workbook-rows"
        ),
    )
    sheets, _, rejection_message = _report_header_checks(
        workbooks.check_sheets(rows, metadata), "sheets", f"{folder}/sheets"
    )
    if unreadable_totals["row_count"]:
        read_error = f"{unreadable_totals['row_count']} files are unreadable. See {path}: {_format_file_list(unreadable, 'error')}"
        log.error(read_error)
        rejection_message = (
            f"{read_error}. {rejection_message}" if rejection_message else read_error
        )
    lines, totals = save_with_metrics(
        workbooks.parse_sheet_lines(rows, sheets), f"{folder}/lines"
    )
    log.info("Landed %d lines", totals["row_count"])
    return Landed(lines, sheets, totals["row_count"], 0, rejection_message)


def _quarantine_malformed_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Save CSV lines whose fields may be misaligned to ``malformed``, and return the well-formed lines."""
    require_columns(normalize_headers(lines).columns, REQUIRED_COLUMNS, "The delivery")
    parsed = set_aside(lines, "csv")
    path = f"{folder}/malformed"
    _, totals = save_with_metrics(
        parsed.select(F.col(MALFORMED_COLUMN).alias("line")).dropna(), path
    )
    if totals["row_count"]:
        log.warning(
            "Skipped %d lines with too many or too few fields. See %s",
            totals["row_count"],
            path,
        )
    return parsed.filter(F.isnull(MALFORMED_COLUMN)).drop(MALFORMED_COLUMN)


def land_delivery(
    spark: SparkSession, source: Delivery, folder: str, *, strict: bool = False
) -> DataFrame:
    """Return a delivery's raw lines from Parquet, converting other formats first so they are parsed only once.

    For formats with per-file headers, each file name becomes the ``run_id`` of its lines. Rejected files
    then fail the job if no lines were landed or if ``strict``.
    """
    if source.file_format == "parquet":
        return conform_raw_schema(read_sale_lines(spark, source))
    if source.file_format in TABLE_FORMATS:
        lines = read_sale_lines(spark, source)
        well_formed = (
            _quarantine_malformed_lines(lines, folder)
            if source.file_format == "csv"
            else lines
        )
        return save(conform_raw_schema(well_formed), f"{folder}/lines")
    land_files = land_workbooks if source.file_format == "xlsx" else land_extracts
    landed = land_files(read_extracts(spark, source), folder)
    if landed.refusal and (strict or not landed.landed_lines):
        raise MissingColumnsError(landed.refusal)
    return landed.lines.withColumnRenamed("file_name", "run_id").drop(
        "sheet_no", "line_no"
    )
