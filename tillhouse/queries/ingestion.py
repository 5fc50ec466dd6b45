"""Queries over source files and raw lines: landing, cleaning and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, profiling, quality, thresholds
from tillhouse.operators.extracts import check_headers
from tillhouse.operators.frames import spread
from tillhouse.plans import ingestion
from tillhouse.plans.landing import land_extracts, land_workbooks
from tillhouse.session import job_folder
from tillhouse.sources.tables import read_table, read_tables, table_path


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def extract_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source file has the required columns before loading."""
    return check_headers(read_table(spark, data_dir, "csv_extracts")).drop("data_lines")


def land_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the source CSV files as Parquet and return the required columns of the landed lines."""
    landed = land_extracts(
        read_table(spark, data_dir, "csv_extracts"), job_folder(spark, "landing")
    )
    return landed.lines.drop("extra")


def land_workbook_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every sheet of the source workbooks as Parquet and return the required columns of the landed lines."""
    landed = land_workbooks(
        read_table(spark, data_dir, "workbook_extracts"), job_folder(spark, "landing")
    )
    return landed.lines.drop("extra")


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the four text fields of each raw line."""
    normalized = cleaning.normalize_text(spread(_read_raw_lines(spark, data_dir)))
    return normalized.select(
        "run_id", "invoiceno", "stockcode", "description", "country"
    )


def canonical_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical mapping and line count for each raw country spelling."""
    return cleaning.summarize_country_mappings(
        *read_tables(spark, data_dir, "raw_lines", "country_codes")
    )


def coerce_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the quantity, unit price, invoice date and customer ID of each raw line to their target types."""
    typed = cleaning.coerce_types(_read_raw_lines(spark, data_dir))
    return typed.select(
        "run_id",
        "invoiceno",
        "stockcode",
        "quantity",
        "unitprice",
        "invoicedate",
        "customerid",
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and unparseable lines separately, and return the unparseable ones with their rejection reasons."""
    _, rejected = ingestion.quarantine_invalid_lines(
        _read_raw_lines(spark, data_dir), None, job_folder(spark, "quarantine")
    )
    return rejected.select(
        "run_id",
        "invoiceno",
        "stockcode",
        "quantity",
        "unitprice",
        "invoicedate",
        "reasons",
    )


def quarantine_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined lines per unparseable source value, for follow-up with the data providers."""
    return cleaning.summarize_unparseable_values(
        cleaning.get_quarantined_lines(
            cleaning.clean_fields(_read_raw_lines(spark, data_dir), None)
        )
    )


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates in the raw lines."""
    return cleaning.find_duplicate_lines(_read_raw_lines(spark, data_dir))


def quality_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven data quality rules for each extract and save the metrics."""
    return ingestion.save_metrics(
        quality.compute_quality_metrics(_read_raw_lines(spark, data_dir)),
        job_folder(spark, "quality"),
    )


def quality_gate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate decision and failed rules for each extract, based on its saved metrics."""
    decisions = quality.evaluate_quality_gate(quality_rule_metrics(spark, data_dir))
    saved_decisions = ingestion.enforce_quality_gate(
        decisions, job_folder(spark, "quality")
    )
    return saved_decisions.select("run_id", "stopped", "critical", "warnings")


def run_quality_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each extract's quality results to the outcome of its warehouse load."""
    decisions = quality.evaluate_quality_gate(
        quality.compute_quality_metrics(_read_raw_lines(spark, data_dir))
    )
    return quality.join_run_outcomes(
        decisions, read_table(spark, data_dir, "load_runs")
    )


def quality_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit thresholds for the non-critical rules on earlier extracts and evaluate them on the latest."""
    return thresholds.fit_thresholds(
        thresholds.dated_metrics(_read_raw_lines(spark, data_dir))
    )


def ingestion_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract's row counts by ingestion outcome."""
    return quality.reconcile_row_counts(
        _read_raw_lines(spark, data_dir), read_table(spark, data_dir, "country_codes")
    )


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stage and return the cleaned dataset."""
    raw = spark.read.parquet(table_path(data_dir, "raw_lines"))
    return ingestion.ingest(
        raw,
        read_table(spark, data_dir, "country_codes"),
        job_folder(spark, "ingestion"),
    ).cleaned


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and distinct values in each column of the raw lines."""
    return profiling.column_profile(_read_raw_lines(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the column profile in a single scan, using approximate distinct counts."""
    return profiling.approximate_column_profile(_read_raw_lines(spark, data_dir))
