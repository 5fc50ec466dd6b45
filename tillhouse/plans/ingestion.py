"""The ingestion stage: apply the quality gate to each extract, clean its lines and quarantine invalid ones."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import QualityGateError
from tillhouse.functions.calendar import time_literal, utc_now
from tillhouse.operators.cleaning import (
    clean_fields,
    get_quarantined_lines,
    filter_valid_lines,
)
from tillhouse.operators.columns import conform_raw_schema
from tillhouse.operators.frames import repartition_unless_skewed, column, spread
from tillhouse.operators.profiling import sign_counts
from tillhouse.operators.quality import (
    RULES,
    QualityRule,
    filter_accepted_lines,
    rule_violation_flags,
    count_flagged_failures,
    evaluate_quality_gate,
    apply_thresholds,
)
from tillhouse.schemas import CLEANED_LINES, QUALITY_METRICS, QUARANTINED_LINES, TEXT
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import SnapshotStore
from tillhouse.sources.tables import (
    LINE_WRITE_OPTIONS,
    read_dataset,
    save,
    save_with_metrics,
    set_aside,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """The saved ingestion outputs and the quality gate decision for each extract."""

    cleaned: DataFrame
    quarantined: DataFrame
    decisions: DataFrame


def _metrics_store(spark: SparkSession, folder: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{folder}/quality", {"metrics": QUALITY_METRICS})


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality metrics of every extract checked so far."""
    return _metrics_store(spark, folder).latest()["metrics"]


def saved_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned lines from the latest ingestion."""
    return read_dataset(
        spark, f"{folder}/cleaned", CLEANED_LINES, "The cleaned dataset"
    )


def saved_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines from the latest ingestion."""
    return read_dataset(
        spark, f"{folder}/quarantine", QUARANTINED_LINES, "The quarantine"
    )


def save_metrics(
    metrics: DataFrame, folder: str, job_run_id: str | None = None
) -> DataFrame:
    """Save and return the metrics, replacing any existing ones with the same ``run_id``.

    Metrics without a run id cannot be identified later, so they are returned but not saved.
    """
    if "run_id" not in metrics.columns:
        log.warning("The quality metrics have no run id and are not saved")
        return metrics
    with_audit_columns = metrics.withColumns(
        {
            "job_run_id": F.lit(job_run_id).cast(TEXT),
            "executed_at": time_literal(utc_now()),
        }
    )
    with _metrics_store(metrics.sparkSession, folder).draft() as draft:
        new_metrics, totals = draft.replace(
            "metrics", with_audit_columns, F.expr("count_if(run_id is null) as unnamed")
        )
        if totals["unnamed"]:
            log.warning("The quality metrics of lines without a run id are not saved")
            draft.replace("metrics", new_metrics.filter("run_id is not null"))
        if draft.base.paths["metrics"]:
            draft.append(
                "metrics",
                draft.base["metrics"].join(new_metrics, "run_id", "left_anti"),
            )
    return new_metrics.select(*metrics.columns)


def enforce_quality_gate(
    decisions: DataFrame, folder: str, *, strict: bool = False
) -> DataFrame:
    """Save the decisions with their ``error`` and ``warning`` messages to ``gate`` under ``folder``, and return them.

    Logs the count, the path and one example per severity. If ``strict``, a rejected extract fails the job.
    """
    path = f"{folder}/gate"
    error_col = F.format_string(
        "Extract %s is stopped by critical quality rules: %s", "run_id", "critical"
    )
    warning_col = F.format_string(
        "Extract %s fails non-critical quality rules: %s", "run_id", "warnings"
    )
    messages = {
        "error": F.when(F.col("stopped"), error_col),
        "warning": F.when(F.col("warnings") != "", warning_col),
    }
    summaries = (F.struct(F.count(name), F.min(name)).alias(name) for name in messages)
    saved, metrics = save_with_metrics(
        decisions.withColumns(messages), path, *summaries
    )
    (warning_count, first_warning), (rejected_count, first_error) = (
        metrics["warning"],
        metrics["error"],
    )
    if warning_count:
        log.warning(
            "%d extracts have warnings, all listed in %s. %s",
            warning_count,
            path,
            first_warning,
        )
    if rejected_count:
        error = f"{rejected_count} extracts are stopped, all listed in {path}. {first_error}"
        if strict:
            raise QualityGateError(error)
        log.error(error)
    return saved


def quarantine_invalid_lines(
    raw: DataFrame, country_codes: DataFrame | None, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Save and return the ``valid`` and ``quarantine`` datasets, without a quality gate or deduplication."""
    parsed = set_aside(
        clean_fields(spread(raw), country_codes), "parsed", storage=LINE_WRITE_OPTIONS
    )
    valid, quarantined = run_concurrently(
        raw.sparkSession,
        lambda: save(filter_valid_lines(parsed), f"{folder}/valid"),
        lambda: save(get_quarantined_lines(parsed), f"{folder}/quarantine"),
    )
    return valid, quarantined


def _save_cleaned(valid: DataFrame, path: str) -> DataFrame:
    """Deduplicate and save the valid lines, and log summary statistics.

    Each file is sorted by time. Staging preserves that order, so a watermark filter can skip reading old lines.
    Lines of the same invoice are co-located, so they compress well and later steps can aggregate them map-side.
    """
    fields = [column(name) for name in valid.columns if name != "run_id"]
    null_count = sum(F.count_if(field.isNull()) for field in fields)
    by_invoice = repartition_unless_skewed(valid, ["invoicedate", "invoiceno"])
    cleaned, totals = save_with_metrics(
        by_invoice.groupBy(*fields)
        .agg(F.count("*").alias("_copies"))
        .sortWithinPartitions("invoicedate"),
        path,
        null_count.alias("null_values"),
        F.expr("coalesce(sum(_copies - 1), 0) as duplicates_removed"),
        *sign_counts(),
        without=["_copies"],
        storage=LINE_WRITE_OPTIONS,
    )
    log.info("Cleaned data: %s", totals)
    return cleaned


def ingest(
    raw: DataFrame,
    country_codes: DataFrame | None,
    folder: str,
    *,
    run_id: str | None = None,
    rules: Sequence[QualityRule] = RULES,
    strict: bool = False,
    quarantine_folder: str | None = None,
) -> IngestionResult:
    """Write ``quality``, ``gate``, ``cleaned`` and ``quarantine`` under ``folder``.

    ``quarantine_folder`` overrides the quarantine location.

    Each value of the ``run_id`` column identifies one extract. A rejected extract is excluded or, if
    ``strict``, fails the job. Without that column, all lines form one extract with this job's
    ``run_id``, and rejecting it always fails the job. Metrics are saved before the gate runs, so a
    rejection can be diagnosed. The raw lines are parsed and materialized once for all outputs.
    """
    raw = conform_raw_schema(raw)
    if "run_id" not in raw.columns:
        raw = raw.withColumn("run_id", F.lit(run_id).cast(TEXT))
        strict = True
    parsed = set_aside(
        clean_fields(spread(raw), country_codes, rule_violation_flags(rules)),
        "parsed",
        storage=LINE_WRITE_OPTIONS,
    )
    metrics = save_metrics(
        apply_thresholds(count_flagged_failures(parsed, ["run_id"], rules), rules),
        folder,
        run_id,
    )
    decisions = enforce_quality_gate(
        evaluate_quality_gate(metrics, rules), folder, strict=strict
    )
    accepted = filter_accepted_lines(
        parsed.drop("_broken"), decisions.filter("stopped")
    )
    cleaned, (quarantined, totals) = run_concurrently(
        raw.sparkSession,
        lambda: _save_cleaned(filter_valid_lines(accepted), f"{folder}/cleaned"),
        lambda: save_with_metrics(
            get_quarantined_lines(accepted), f"{quarantine_folder or folder}/quarantine"
        ),
    )
    log.info("Quarantined %d lines", totals["row_count"])
    return IngestionResult(cleaned, quarantined, decisions)
