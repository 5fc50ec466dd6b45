"""Queries that derive, merge, read and audit the SCD2 product history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import history, history_checks
from tillhouse.operators.dimensions import get_max_key
from tillhouse.operators.frames import evaluate_eagerly
from tillhouse.plans.loading import audit_history
from tillhouse.plans.star import format_history_failure
from tillhouse.session import job_folder
from tillhouse.sources.tables import read_validated_table, read_table, save

log = logging.getLogger(__name__)

CATALOG_MOMENT = datetime(2023, 1, 1, 11, 5)

_VERSION_COLUMNS = (
    "stockcode",
    "effective_from",
    "description",
    "effective_to",
    "is_current",
)


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's description history from the staged lines."""
    return history.derive_versions(read_table(spark, data_dir, "staged_lines")).select(
        *_VERSION_COLUMNS
    )


def product_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the derived versions into the existing dimension, save it, and return each row with its merge action."""
    existing = read_validated_table(spark, data_dir, "dim_product")
    merged = history.merge_versions(
        existing, product_version_history(spark, data_dir), get_max_key(existing)
    )
    result = merged.select(*_VERSION_COLUMNS, "action", "stored_key", "product_key")
    return save(result, f"{job_folder(spark, 'dimensions')}/dim_product")


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold under multiple descriptions at the same timestamp."""
    return history.find_description_conflicts(
        read_table(spark, data_dir, "staged_lines")
    )


def product_catalog_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = CATALOG_MOMENT
) -> DataFrame:
    """Return the product catalog as of ``moment``, alongside the current descriptions."""
    return history.catalog_as_of(read_table(spark, data_dir, "dim_product"), moment)


def most_versioned_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the product with the most versions."""
    return history.get_most_versioned_history(
        read_table(spark, data_dir, "dim_product")
    )


def reverted_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reverted description changes, to distinguish typos from intentional renames."""
    return history.find_reverted_versions(read_table(spark, data_dir, "dim_product"))


def audit_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load history audit. On failure, return a FAILED status instead of raising."""
    return audit_history(
        read_validated_table(spark, data_dir, "dim_product"),
        job_folder(spark, "audit"),
        strict=False,
    )


def product_dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the four history checks that a load must pass, and log any failures."""
    blocking_products = history_checks.find_blocking_products(
        read_table(spark, data_dir, "dim_product")
    )
    checks = evaluate_eagerly(history_checks.history_checks(blocking_products))
    if failure_message := format_history_failure(checks):
        log.error(failure_message)
    return checks


def overlapping_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of versions of the same product whose validity periods overlap."""
    return history_checks.find_overlapping_pairs(
        read_table(spark, data_dir, "dim_product")
    )


def version_boundary_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions whose ``effective_to`` does not match the next version's ``effective_from``."""
    return history_checks.find_boundary_mismatches(
        read_table(spark, data_dir, "dim_product")
    )
