"""Queries that build the sales report and dashboard datasets from the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import reporting
from tillhouse.plans.reporting import write_report
from tillhouse.session import job_folder
from tillhouse.sources.tables import read_table, read_tables


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report stage and return seven summary metrics plus the top five countries and products by revenue."""
    star_tables = {
        table: read_table(spark, data_dir, table)
        for table in ("fact_sales", "dim_product", "dim_country")
    }
    return write_report(star_tables, job_folder(spark, "report")).drop(
        "run_id", "created_at"
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count, customer count and average order value."""
    return reporting.kpis(read_table(spark, data_dir, "fact_sales"))


def dashboard_kpi_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs by month, by country, by both and overall."""
    return reporting.kpi_slices(
        *read_tables(spark, data_dir, "fact_sales", "dim_date", "dim_country")
    )


def dashboard_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product, using each product's current description."""
    return reporting.product_sales(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def dashboard_customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics and first and last purchase dates for each identified customer."""
    return reporting.customer_analysis(
        *read_tables(spark, data_dir, "fact_sales", "dim_customer")
    )


def revenue_by_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product version, for comparison before and after a description change."""
    return reporting.version_revenue(
        *read_tables(spark, data_dir, "fact_sales", "dim_product")
    )


def approx_dashboard_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and approximate distinct order and customer counts per month, per year and overall."""
    return reporting.approx_distinct_counts(read_table(spark, data_dir, "fact_sales"))
