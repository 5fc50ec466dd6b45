"""Exploratory metrics on cleaned lines, before business rules remove cancellations and services.

These functions expect the output of ``with_amounts``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start, year_month
from tillhouse.functions.sales import NON_COMMERCIAL_WORDS, line_amount, money_total
from tillhouse.functions.text import contains_any, first_contained
from tillhouse.operators.frames import top, with_columns_evaluated_once
from tillhouse.schemas import EXACT_AMOUNT, NOT_AVAILABLE

RANKING_SIZE = 10


def with_amounts(cleaned: DataFrame) -> DataFrame:
    """Add each line's exact ``amount``, its ``sale_date`` and the first day of its ``month``."""
    return cleaned.withColumns(
        {
            "amount": line_amount(),
            "sale_date": F.to_date("invoicedate"),
            "month": month_start("invoicedate"),
        }
    )


def _total_sales() -> Column:
    return F.sum("amount").cast(EXACT_AMOUNT).alias("total_sales")


def _total_orders() -> Column:
    return F.count_distinct("invoiceno").alias("total_orders")


def kpi_measures() -> list[Column]:
    """Return aggregate expressions for net revenue and distinct invoice, product, customer and country counts."""
    count_cols = {
        "invoices": "invoiceno",
        "products": "stockcode",
        "customers": "customerid",
        "countries": "country",
    }
    distinct_counts = (
        F.count_distinct(field).alias(name) for name, field in count_cols.items()
    )
    return [money_total("amount").alias("total_revenue"), *distinct_counts]


def kpi_summary(lines: DataFrame) -> DataFrame:
    """Return a single row with the ``kpi_measures``."""
    return lines.agg(*kpi_measures())


def aggregate_invoice_amounts(lines: DataFrame) -> DataFrame:
    """Pre-aggregate amounts by invoice, preserving the monthly trend, top countries and top customers."""
    return lines.groupBy("month", "invoiceno", "customerid", "country").agg(
        F.sum("amount").alias("amount")
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Return net sales and invoice counts per month."""
    monthly_totals = lines.groupBy("month").agg(_total_sales(), _total_orders())
    return monthly_totals.select(
        year_month("month").alias("year_month"), "total_sales", "total_orders"
    )


def _rank_by_sales(
    lines: DataFrame, keys: list[str], measure: Column, size: int
) -> DataFrame:
    return top(
        lines.groupBy(*keys).agg(_total_sales(), measure),
        size,
        F.desc("total_sales"),
        *keys
    )


def top_countries(lines: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top countries by net sales, with invoice counts."""
    return _rank_by_sales(lines, ["country"], _total_orders(), size)


def top_products(lines: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top (stockcode, description) pairs by net sales, with net quantities."""
    return _rank_by_sales(
        lines,
        ["stockcode", "description"],
        F.sum("quantity").alias("total_quantity"),
        size,
    )


def top_customers(lines: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top identified customers by net sales, with invoice counts."""
    return _rank_by_sales(
        lines.filter(F.col("customerid") != NOT_AVAILABLE),
        ["customerid"],
        _total_orders(),
        size,
    )


def special_records(cleaned: DataFrame) -> DataFrame:
    """Return non-commercial lines (services and stock notes), each with its first matching ``keyword``."""
    tagged = with_columns_evaluated_once(
        cleaned, {"keyword": first_contained("description", NON_COMMERCIAL_WORDS)}
    )
    return tagged.filter("keyword is not null")


def overview_measures() -> list[Column]:
    """Return aggregate expressions for net sales and total, non-positive and non-commercial line counts."""
    return [
        F.count("*").alias("line_count"),
        money_total("amount").alias("total_sales"),
        F.expr("count_if(quantity <= 0 or unitprice <= 0) as nonpositive_lines"),
        F.count_if(contains_any("description", NON_COMMERCIAL_WORDS)).alias(
            "special_lines"
        ),
    ]
