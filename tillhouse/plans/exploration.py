"""Exploratory analysis of the cleaned sales: summary datasets and key findings."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import distribution, exploration, profiling
from tillhouse.operators.frames import aggregate_in_single_scan
from tillhouse.session import run_concurrently, scratch_space
from tillhouse.sources.tables import save_all, set_aside

DatasetBuilders = dict[str, Callable[[], DataFrame]]


def write_datasets(cleaned: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Save each exploration dataset under its name in ``folder``, and return them by name.

    The twelve datasets need only seven scans of the lines because they share aggregations where possible.
    """
    spark = cleaned.sparkSession
    lines = exploration.with_amounts(cleaned)

    def prepare_line_builders() -> DatasetBuilders:
        return {
            "column_profile": partial(profiling.column_profile, cleaned),
            "duplicates": partial(profiling.duplicate_count, cleaned),
            "top_products": partial(exploration.top_products, lines),
            "special_records": partial(exploration.special_records, cleaned),
        }

    def prepare_summary_builders() -> DatasetBuilders:
        measures = {
            "summary": profiling.summary_measures(),
            "headline": exploration.overview_measures(),
            "kpis": exploration.kpi_measures(),
        }
        return {
            name: partial(df.select, "*")
            for name, df in aggregate_in_single_scan(lines, measures).items()
        }

    def prepare_invoice_builders() -> DatasetBuilders:
        invoices = set_aside(exploration.aggregate_invoice_amounts(lines), "invoices")
        return {
            "monthly_trend": partial(exploration.monthly_trend, invoices),
            "top_countries": partial(exploration.top_countries, invoices),
            "top_customers": partial(exploration.top_customers, invoices),
        }

    def prepare_amount_builders() -> DatasetBuilders:
        amount_counts = set_aside(distribution.count_values(lines, "amount"), "amounts")
        return {
            "amount_summary": partial(distribution.describe_amounts, amount_counts),
            "amount_histogram": partial(
                distribution.histogram, amount_counts, "amount"
            ),
        }

    def write_group(
        prepare_builders: Callable[[], DatasetBuilders],
    ) -> dict[str, DataFrame]:
        return save_all(spark, prepare_builders(), folder)

    with scratch_space(spark):
        groups = run_concurrently(
            spark,
            *(
                partial(write_group, prepare)
                for prepare in (
                    prepare_line_builders,
                    prepare_summary_builders,
                    prepare_invoice_builders,
                    prepare_amount_builders,
                )
            ),
        )
    return {name: dataset for group in groups for name, dataset in group.items()}


def key_findings(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the output of ``write_datasets`` as one row with the totals and the top entry of each ranking."""
    top_ranked = {
        name: datasets[f"top_{name}"].filter("place = 1")
        for name in ("countries", "customers", "products")
    }
    best_month = (
        datasets["monthly_trend"].orderBy(F.desc("total_sales"), "year_month").limit(1)
    )
    return datasets["headline"].select(
        "line_count",
        "total_sales",
        top_ranked["countries"].select("country").scalar().alias("top_country"),
        top_ranked["customers"].select("customerid").scalar().alias("top_customer"),
        best_month.select("year_month").scalar().alias("best_month"),
        top_ranked["products"].select("stockcode").scalar().alias("top_stockcode"),
        top_ranked["products"].select("description").scalar().alias("top_description"),
        "nonpositive_lines",
        "special_lines",
    )
