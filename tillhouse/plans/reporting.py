"""The report stage and the dashboard datasets."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal, utc_now
from tillhouse.operators import reporting
from tillhouse.schemas import SALES_REPORT, TEXT
from tillhouse.sources.tables import read_dataset, save, save_all


def write_report(
    star_tables: Mapping[str, DataFrame], folder: str, run_id: str | None = None
) -> DataFrame:
    """Overwrite ``sales_report`` under ``folder``, adding ``run_id`` and ``created_at`` columns, and return it."""
    report = reporting.sales_report(
        star_tables["fact_sales"],
        star_tables["dim_product"],
        star_tables["dim_country"],
    )
    with_audit_columns = report.withColumns(
        {"run_id": F.lit(run_id).cast(TEXT), "created_at": time_literal(utc_now())}
    )
    # The report has at most 17 rows, so write a single file.
    return save(with_audit_columns.coalesce(1), f"{folder}/sales_report")


def saved_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest sales report."""
    return read_dataset(
        spark, f"{folder}/sales_report", SALES_REPORT, "The sales report"
    )


def write_dashboard(
    star_tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite each dashboard dataset under its name in ``folder``, and return them by name."""
    facts = star_tables["fact_sales"]
    builders = {
        "kpis": partial(reporting.kpis, facts),
        "kpi_slices": partial(
            reporting.kpi_slices,
            facts,
            star_tables["dim_date"],
            star_tables["dim_country"],
        ),
        "products": partial(reporting.product_sales, facts, star_tables["dim_product"]),
        "product_versions": partial(
            reporting.version_revenue, facts, star_tables["dim_product"]
        ),
        "customers": partial(
            reporting.customer_analysis, facts, star_tables["dim_customer"]
        ),
    }
    return save_all(facts.sparkSession, builders, folder)
