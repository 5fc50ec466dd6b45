"""Exploratory queries over the cleaned lines, including cancellations and service charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import distribution, exploration, profiling
from tillhouse.plans.exploration import key_findings, write_datasets
from tillhouse.schemas import EXACT_AMOUNT, GRAIN
from tillhouse.session import job_folder
from tillhouse.sources.tables import read_table


def _read_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cleaned_lines")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.with_amounts(_read_cleaned_lines(spark, data_dir))


def explore_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration datasets and return their key findings."""
    return key_findings(
        write_datasets(
            _read_cleaned_lines(spark, data_dir), job_folder(spark, "exploration")
        )
    )


def cleaned_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range, country count, and counts of negative and zero values."""
    return profiling.summarize_lines(_read_cleaned_lines(spark, data_dir))


def special_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-product lines such as postage, discounts and adjustments."""
    return exploration.special_records(_read_cleaned_lines(spark, data_dir))


def cleaned_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue and distinct counts of invoices, products, customers and countries."""
    return exploration.kpi_summary(_lines(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales and the invoice count per month."""
    return exploration.monthly_trend(_lines(spark, data_dir))


def top_countries_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by net sales."""
    return exploration.top_countries(_lines(spark, data_dir))


def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (stockcode, description) pairs by net sales."""
    return exploration.top_products(_lines(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten identified customers by net sales."""
    return exploration.top_customers(_lines(spark, data_dir))


def line_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the line amounts."""
    return distribution.describe_amounts(_lines(spark, data_dir))


def line_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the line amounts with 50 equal-width bins."""
    return distribution.histogram(_lines(spark, data_dir), "amount")


def line_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose amount is more than 1.5 * IQR below Q1 or above Q3."""
    outliers = distribution.find_outliers(_lines(spark, data_dir), "amount")
    return outliers.select(*GRAIN, F.col("amount").cast(EXACT_AMOUNT), "side")


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the line amounts, per month and overall."""
    return distribution.approx_quartiles(_lines(spark, data_dir))
