"""Queries that load cleaned lines into the staging layer."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import staging
from tillhouse.plans.staging import refresh_staging_tables
from tillhouse.session import job_folder
from tillhouse.sources.tables import read_table


def refresh_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the staging tables and return the commercial sales lines."""
    return refresh_staging_tables(
        read_table(spark, data_dir, "cleaned_lines"), job_folder(spark, "staging")
    ).sales


def staging_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all cleaned lines to the staging types without applying business rules."""
    return staging.cast_to_staging_types(read_table(spark, data_dir, "cleaned_lines"))


def staging_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls after casting, which indicate values that overflow the staging types."""
    return staging_typed_lines(spark, data_dir).agg(*staging.null_audit_measures())


def staging_calendar_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date and hour in the cleaned lines."""
    return staging.calendar_hours(read_table(spark, data_dir, "cleaned_lines"))


def staging_exclusion_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned sales excluded by each business rule, per month."""
    return staging.summarize_exclusions(read_table(spark, data_dir, "cleaned_lines"))
