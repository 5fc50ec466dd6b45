"""Queries for the SCD2 change drill, which deliberately renames products to verify that history is preserved."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import DrillRefusedError
from tillhouse.operators import changes
from tillhouse.operators.frames import empty_frame
from tillhouse.plans import drills
from tillhouse.schemas import CLEANED_LINES
from tillhouse.session import job_folder
from tillhouse.sources.tables import read_validated_table, read_table, read_tables
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Renamed first when eligible: the best seller has the most facts that a bug could assign to the wrong version.
PREFERRED_PRODUCTS = ("BG1001",)


def latest_valid_line_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid raw sales line for each current product."""
    raw_lines, versions = read_tables(spark, data_dir, "raw_lines", "dim_product")
    return changes.latest_valid_lines(changes.scan_products(raw_lines), versions)


def description_change_set(
    spark: SparkSession, data_dir: str, preferred: Sequence[str] = PREFERRED_PRODUCTS
) -> DataFrame:
    """Add two sales with changed descriptions to a restorable view of the raw lines.

    If the drill's preconditions are not met, log the error and return an empty DataFrame.
    """
    versions = read_validated_table(spark, data_dir, "dim_product")
    source = drills.DrillSource(spark, job_folder(spark, "drill"))
    try:
        return source.apply(
            read_table(spark, data_dir, "raw_lines"), versions, preferred
        )
    except DrillRefusedError as error:
        log.error(error)
        return empty_frame(spark, CLEANED_LINES)


def change_set_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for drill invoices, joined to their product versions on the surrogate key."""
    return changes.change_set_facts(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def change_set_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of the products on drill invoices, with the drill fact count per version."""
    return changes.change_set_history(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def verify_description_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each renamed product has a valid new version and that its drill facts reference it."""
    facts, versions = (
        read_validated_table(spark, data_dir, table)
        for table in ("fact_sales", "dim_product")
    )
    _, product_results = drills.verify_drill(
        facts, versions, job_folder(spark, "verification")
    )
    return product_results


def description_change_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged lines, rename two products, load again, and return those products' versions."""
    output_dir = job_folder(spark, "drill")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    return drills.run_rename_drill(
        warehouse,
        read_table(spark, data_dir, "staged_lines"),
        f"{output_dir}/verification",
    )
