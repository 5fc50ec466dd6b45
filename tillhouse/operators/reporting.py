"""Aggregations for the sales report and the dashboard datasets.

Where the measure allows, facts are pre-aggregated by dimension key before joining the dimension,
which keeps the joins small and avoids key skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start, year_month
from tillhouse.functions.sales import money_total, ratio
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.frames import reset_partitioning, top, union_all
from tillhouse.operators.history import current_description
from tillhouse.schemas import NOT_AVAILABLE
from tillhouse.session import materialize

REPORT_RANKING_SIZE = 5


def _revenue(amount_col: str = "line_amount") -> Column:
    return money_total(amount_col).alias("revenue")


def _order_measures(amount_col: str = "line_amount") -> list[Column]:
    return [
        _revenue(amount_col),
        F.count_distinct("invoiceno").alias("orders"),
        F.count_distinct("customerid").alias("customers"),
    ]


def _avg_order_value() -> Column:
    return ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value")


def _version_sales(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return every product version with its fact count, units and revenue, defaulting to zero."""
    sales_by_key = facts.groupBy("product_key").agg(
        F.count("*").alias("facts"), F.sum("quantity").alias("units"), _revenue()
    )
    zero_filled = {
        name: F.coalesce(name, F.lit(0)) for name in ("facts", "units", "revenue")
    }
    return versions.join(sales_by_key, "product_key", "left").withColumns(zero_filled)


def _product_totals(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Roll up sales across versions for each product that has facts and a current version."""
    return (
        _version_sales(facts, versions)
        .groupBy("stockcode")
        .agg(
            current_description().alias("description"),
            _revenue("revenue"),
            F.expr("sum(units) as units"),
            F.expr("count_if(facts > 0) as versions_sold"),
        )
        .filter("versions_sold > 0 and description is not null")
    )


def _general_section(metrics: DataFrame, start_position: int) -> DataFrame:
    stack_args = ", ".join(
        f"{position}, '{label}', cast({label} as decimal(38, 2))"
        for position, label in enumerate(metrics.columns, start_position)
    )
    return metrics.selectExpr(
        f"stack({len(metrics.columns)}, {stack_args}) as (place, label, figure)"
    ).selectExpr(
        "'general' as section", "place", "string(null) as stockcode", "label", "figure"
    )


def sales_report(
    facts: DataFrame,
    versions: DataFrame,
    countries: DataFrame,
    top_n: int = REPORT_RANKING_SIZE,
) -> DataFrame:
    """Return seven summary metrics and the top countries and products by revenue, in long format."""
    sales_metrics = facts.agg(*_order_measures()).toDF(
        "total_revenue", "total_orders", "total_customers"
    )
    product_metrics = (
        versions.groupBy("stockcode")
        .agg(
            F.expr("count_if(is_current) as current"),
            F.expr("count_if(not is_current) as historical"),
        )
        .selectExpr(
            "count(stockcode) as total_products",
            "coalesce(sum(current), 0) as current_versions",
            "coalesce(sum(historical), 0) as historical_versions",
            "count_if(historical > 0) as products_with_history",
        )
    )
    by_key = facts.groupBy("country_key").agg(_revenue())
    by_country = (
        by_key.join(countries, "country_key")
        .groupBy("country")
        .agg(_revenue("revenue"))
    )
    top_countries = top(by_country, top_n, F.desc("revenue"), "country").selectExpr(
        "'top_countries' as section",
        "place",
        "string(null) as stockcode",
        "country as label",
        "revenue as figure",
    )
    top_products = top(
        _product_totals(facts, versions), top_n, F.desc("revenue"), "stockcode"
    ).selectExpr(
        "'top_products' as section",
        "place",
        "stockcode",
        "description as label",
        "revenue as figure",
    )
    return union_all(
        [
            _general_section(sales_metrics, 1),
            _general_section(product_metrics, 4),
            top_countries,
            top_products,
        ]
    )


def kpis(facts: DataFrame) -> DataFrame:
    """Return a single row with revenue, order count, customer count and average order value."""
    return facts.agg(*_order_measures()).select("*", _avg_order_value())


def kpi_slices(facts: DataFrame, dates: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute KPIs over a cube of month and country, with exact distinct counts.

    The four grouping sets and two distinct counts expand the input twelvefold, so lines are
    pre-aggregated by order.
    """
    orders = (
        facts.groupBy("invoiceno", "customerid", "date_key", "country_key")
        .agg(F.sum("line_amount").alias("line_amount"))
        .join(
            dates.select("date_key", month_start("full_date").alias("month")),
            "date_key",
        )
        .join(countries, "country_key")
    )
    grain = F.get(
        F.lit(["month_country", "month", "country", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        orders.cube("month", "country")
        .agg(grain.alias("grain"), *_order_measures())
        .select(
            "grain",
            F.coalesce(year_month("month"), F.lit("all")).alias("year_month"),
            F.expr("coalesce(country, 'all') as country"),
            "revenue",
            "orders",
            "customers",
            _avg_order_value(),
        )
    )


def product_sales(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return sales per product under its current description, counting each fact once across versions."""
    order_counts = (
        facts.select("product_key", "invoiceno")
        .join(versions, "product_key")
        .groupBy("stockcode")
        .agg(F.count_distinct("invoiceno").alias("orders"))
    )
    return (
        _product_totals(facts, versions)
        .join(order_counts, "stockcode")
        .select(
            "stockcode", "description", "revenue", "units", "orders", "versions_sold"
        )
    )


def customer_analysis(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue, orders, distinct products and first and last purchase time per identified customer."""
    identified_customers = customers.filter(F.col("customerid") != NOT_AVAILABLE)
    # The anonymous customer is the most skewed key. The join would drop its facts, so filter them before the shuffle.
    anonymous_key = (
        customers.filter(F.col("customerid") == NOT_AVAILABLE)
        .agg(F.min("customer_key"))
        .scalar()
    )
    return (
        facts.drop("customerid")
        .filter(~F.col("customer_key").eqNullSafe(anonymous_key))
        .join(identified_customers, "customer_key")
        .groupBy("customerid")
        .agg(
            _revenue(),
            F.count_distinct("invoiceno").alias("orders"),
            F.count_distinct("stockcode").alias("products"),
            F.min("invoicedate").alias("first_purchase"),
            F.max("invoicedate").alias("last_purchase"),
        )
        .select(
            "customerid",
            "revenue",
            "orders",
            "products",
            _avg_order_value(),
            "first_purchase",
            "last_purchase",
        )
    )


def version_revenue(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return sales per product version and each version's share of the product's revenue."""
    version_cols = ["product_key", "stockcode", "description", "effective_from"]
    # Materialize so the facts are scanned only once for both the version rows and the product totals.
    per_version = materialize(_version_sales(facts, versions.select(*version_cols)))
    per_product = per_version.groupBy("stockcode").agg(
        F.sum("revenue").alias("_product_revenue")
    )
    share = ratio(F.col("revenue"), F.col("_product_revenue")).alias("revenue_share")
    with_totals = per_version.join(
        reset_partitioning(per_product, ["stockcode"]), "stockcode"
    )
    return with_totals.select(*version_cols, "facts", "units", "revenue", share)


def approx_distinct_counts(facts: DataFrame) -> DataFrame:
    """Return exact revenue and approximate order and customer counts per month, per year and for ``all``.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    monthly_sketches = facts.groupBy(month_start("invoicedate").alias("month")).agg(
        _revenue(),
        distinct_sketch("invoiceno").alias("orders"),
        distinct_sketch("customerid").alias("customers"),
    )
    periods = F.array(year_month("month"), F.date_format("month", "yyyy"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            _revenue("revenue"),
            F.expr("hll_sketch_estimate(hll_union_agg(orders)) as approx_orders"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) as approx_customers"),
        )
    )
