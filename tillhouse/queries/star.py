"""Queries for individual warehouse load steps and for validating the stored star schema."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import dimensions, facts, integrity, watermarks
from tillhouse.operators.frames import evaluate_eagerly, union_all
from tillhouse.operators.validity import with_valid_version
from tillhouse.plans.star import format_fact_failure
from tillhouse.schemas import (
    GRAIN,
    MEMBER_DIMENSIONS,
    UNVERSIONED_DIMENSIONS,
    STAR_TABLES,
)
from tillhouse.session import run_concurrently, job_folder
from tillhouse.sources.tables import read_table, read_tables, save

log = logging.getLogger(__name__)


def _extend_dimension(dim_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Append new members from ``lines`` to a dimension. New members have a null ``stored_key``."""
    new_members_df = dimensions.new_members(
        lines, dim_df, dimensions.get_max_key(dim_df)
    )
    return dim_df.withColumn("stored_key", dim_df[0]).unionByName(
        new_members_df, allowMissingColumns=True
    )


def date_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new dates from the cleaned lines to the date dimension and save it with calendar attributes."""
    dim_df, cleaned_df = read_tables(spark, data_dir, "dim_date", "cleaned_lines")
    dates_df = _extend_dimension(
        dim_df, dimensions.select_sale_dates(cleaned_df)
    ).select("full_date", "date_key", "stored_key")
    return save(
        dimensions.with_calendar_attributes(dates_df),
        f"{job_folder(spark, 'dimensions')}/dim_date",
    )


def member_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new customers, countries and invoices to their dimensions and save all three."""
    lines = read_table(spark, data_dir, "staged_lines")
    folder = job_folder(spark, "dimensions")

    def load_dimension(table: str) -> DataFrame:
        saved_df = save(
            _extend_dimension(read_table(spark, data_dir, table), lines),
            f"{folder}/{table}",
        )
        dimension = F.lit(table.removeprefix("dim_")).alias("dimension")
        return saved_df.toDF("member_key", "member", "stored_key").select(
            dimension, "member", "member_key", "stored_key"
        )

    return union_all(
        run_concurrently(
            spark, *(partial(load_dimension, table) for table in MEMBER_DIMENSIONS)
        )
    )


def fact_grain_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged lines to the fact grain, reporting source line counts and discarded amounts."""
    return facts.deduplicate_to_grain(read_table(spark, data_dir, "staged_lines"))


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surrogate keys for staged lines that match all four dimensions, flagging sales already loaded."""
    lines, facts_df, *dim_dfs = read_tables(
        spark, data_dir, "staged_lines", "fact_sales", *UNVERSIONED_DIMENSIONS
    )
    resolved_df = facts.mark_loaded(
        facts.resolve_keys(lines, map(dimensions.key_lookup, dim_dfs)), facts_df
    )
    return resolved_df.select(
        *GRAIN,
        "date_key",
        "customer_key",
        "country_key",
        "invoice_key",
        "already_loaded",
    )


def product_version_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored product version in effect at each staged line's sale time."""
    joined_df = with_valid_version(
        *read_tables(spark, data_dir, "staged_lines", "dim_product"), ["description"]
    )
    description = F.col("version.description").alias("version_description")
    return joined_df.select(
        *GRAIN, "covering_versions", "version.product_key", description
    )


def fact_product_key_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap all facts to the correct product versions, save them, and return those whose product key changed."""
    facts_df, versions_df = read_tables(spark, data_dir, "fact_sales", "dim_product")
    remapped_df = save(
        facts.repoint(facts_df, versions_df),
        f"{job_folder(spark, 'repointing')}/fact_sales",
    )
    return facts.get_product_key_changes(remapped_df, versions_df)


def incremental_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the input row count and resulting watermark of the next full or incremental run."""
    lines, runs_df = read_tables(spark, data_dir, "staged_lines", "load_runs")
    return watermarks.preview_scopes(lines, watermarks.last_watermark(runs_df))


def late_lines_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving sales that incremental runs skipped because they are dated at or before the watermark."""
    lines, facts_df, runs_df = read_tables(
        spark, data_dir, "staged_lines", "fact_sales", "load_runs"
    )
    return facts.find_missed_late_sales(
        lines, facts_df, watermarks.last_watermark(runs_df)
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data by delay threshold, to help decide how often a full load is needed."""
    return watermarks.arrival_delays(read_table(spark, data_dir, "staged_lines"))


def staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged lines against the stored facts by month."""
    return facts.reconcile(*read_tables(spark, data_dir, "staged_lines", "fact_sales"))


def run_watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the run log, flagging runs that started from the wrong watermark or moved it backwards."""
    return watermarks.audit_runs(read_table(spark, data_dir, "load_runs"))


def fact_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the three fact integrity checks that a load must pass, logging any failures."""
    checks_df = evaluate_eagerly(
        integrity.fact_checks(
            *read_tables(spark, data_dir, "fact_sales", "dim_product")
        )
    )
    if error_message := format_fact_failure(checks_df):
        log.error(error_message)
    return checks_df


def warehouse_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, business key, not-null, validity period and foreign key violations in the star schema."""
    return integrity.constraint_checks(
        {table: read_table(spark, data_dir, table) for table in STAR_TABLES}
    )


def warehouse_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star schema table's row count and maximum surrogate key, above which new keys are assigned."""
    return integrity.table_sizes(
        {table: read_table(spark, data_dir, table) for table in STAR_TABLES}
    )
