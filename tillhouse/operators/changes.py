"""SCD Type 2 drill: generate synthetic sales that rename products and validate the resulting history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import descending_time_key
from tillhouse.functions.text import strip
from tillhouse.operators.cleaning import parse_measures
from tillhouse.operators.columns import require_columns
from tillhouse.operators.frames import semi_join, top
from tillhouse.operators.history import (
    VERSION_ORDER,
    current_products,
    get_product_history,
)
from tillhouse.operators.ordered import with_previous
from tillhouse.schemas import DIM_PRODUCT

# Markers that identify drill invoices and descriptions, and the number of products to rename.
DRILL_INVOICE_PREFIX = "SCD2DEMO"
DRILL_SUFFIX = " [SCD2 DEMO UPDATE]"
DRILL_PRODUCTS = 2
DRILL_HOUR = 9


def is_drill(prefix: str = DRILL_INVOICE_PREFIX) -> Column:
    """Return a predicate matching lines and facts from drill invoices."""
    return F.col("invoiceno").startswith(prefix)


def scan_products(raw: DataFrame) -> DataFrame:
    """Aggregate raw lines by stockcode into the ``best`` valid line, ``last_sale`` and a ``drilled`` flag.

    A valid line has a timestamp, a positive quantity and price, a customer and a country. Lines are
    ranked by timestamp and price descending, then by customer and country ascending.
    """
    stripped = {
        name: strip(name)
        for name in ("invoiceno", "stockcode", "customerid", "country")
    }
    lines = parse_measures(raw).withColumns(stripped)
    is_valid = F.expr(
        "invoicedate is not null and quantity > 0 and unitprice > 0 and customerid != '' and country != ''"
    )
    sort_keys = (
        descending_time_key(F.col("invoicedate")),
        -F.col("unitprice"),
        "customerid",
        "country",
    )
    return lines.groupBy("stockcode").agg(
        F.min(F.when(is_valid, F.struct(*sort_keys, "invoicedate", "unitprice"))).alias(
            "best"
        ),
        F.max("invoicedate").alias("last_sale"),
        F.bool_or(is_drill()).alias("drilled"),
    )


def latest_valid_lines(product_summary: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each current product's ``best`` line from ``scan_products``, with its current description."""
    return (
        product_summary.filter("best is not null")
        .join(current_products(versions), "stockcode")
        .select(
            "stockcode",
            "description",
            "best.invoicedate",
            "best.unitprice",
            "best.customerid",
            "best.country",
        )
    )


def build_rename_lines(
    candidates: DataFrame,
    last_sale: Column,
    preferred: Sequence[str] = (),
    count: int = DRILL_PRODUCTS,
    suffix: str = DRILL_SUFFIX,
) -> DataFrame:
    """Build one synthetic sale with a suffixed description for each of up to ``count`` candidate products.

    The ``preferred`` stockcodes are selected first, then the rest in ascending order. Sales are one minute
    apart on the morning after ``last_sale``, so that each starts its product's latest version.
    """
    priority = F.nullif(
        F.array_position(
            F.lit(list(preferred)).cast("array<string>"), F.col("stockcode")
        ),
        F.lit(0),
    )
    selected = top(
        candidates, count, priority.asc_nulls_last(), "stockcode"
    ).withColumn("_day", F.to_date(last_sale) + 1)
    return selected.select(
        F.concat(
            F.lit(f"{DRILL_INVOICE_PREFIX}-"), F.date_format("_day", "yyyyMMdd")
        ).alias("invoiceno"),
        "stockcode",
        F.concat("description", F.lit(suffix)).alias("description"),
        F.lit(1).alias("quantity"),
        "unitprice",
        F.expr(
            f"cast(_day as timestamp_ntz) + make_dt_interval(0, {DRILL_HOUR}, place - 1) as invoicedate"
        ),
        "customerid",
        "country",
    )


def change_set_facts(
    facts: DataFrame, versions: DataFrame, prefix: str = DRILL_INVOICE_PREFIX
) -> DataFrame:
    """Join facts with this invoice prefix to their product versions, flagging unmatched keys as ``orphan``."""
    return (
        facts.filter(is_drill(prefix))
        .join(
            versions.drop("stockcode").withColumn("_found", F.lit(True)),
            "product_key",
            "left",
        )
        .selectExpr(
            "invoiceno",
            "stockcode",
            "invoicedate",
            "product_key",
            "description",
            "effective_from",
            "effective_to",
            "is_current",
            "_found is null as orphan",
        )
    )


def change_set_history(
    facts: DataFrame, versions: DataFrame, prefix: str = DRILL_INVOICE_PREFIX
) -> DataFrame:
    """Return all versions of products sold under this invoice prefix, with a drill fact count per version."""
    drill_facts = facts.filter(is_drill(prefix))
    fact_counts = drill_facts.groupBy("product_key").agg(
        F.count("*").alias("drill_facts")
    )
    return (
        get_product_history(versions, drill_facts)
        .join(fact_counts, "product_key", "left")
        .fillna({"drill_facts": 0})
    )


def verify_changes(
    facts: DataFrame,
    versions: DataFrame,
    prefix: str = DRILL_INVOICE_PREFIX,
    suffix: str = DRILL_SUFFIX,
) -> DataFrame:
    """Validate each renamed product's SCD2 history, returning its ``versions`` count, ``failures`` and ``passed``."""
    require_columns(
        facts.columns,
        ("invoiceno", "stockcode", "invoicedate", "product_key"),
        "The fact table",
    )
    require_columns(versions.columns, DIM_PRODUCT.names, "The product dimension")
    drill_facts = facts.filter(is_drill(prefix))
    sales_summary = (
        change_set_facts(facts, versions, prefix)
        .groupBy("stockcode")
        .agg(
            F.expr("any(orphan) as orphaned"),
            F.expr(
                "any(invoicedate < effective_from or invoicedate >= effective_to) as outside"
            ),
            F.expr("min(invoicedate) as first_sale"),
            F.expr(
                "if(min(product_key) = max(product_key), min(product_key), null) as only_key"
            ),
        )
    )
    version = F.struct(*VERSION_ORDER, "effective_to", "description")
    history_summary = (
        with_previous(
            semi_join(versions, drill_facts, ["stockcode"]),
            ["stockcode"],
            VERSION_ORDER,
            version,
            "previous",
        )
        .groupBy("stockcode")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("currents"),
            F.max(F.when(F.col("is_current"), version)).alias("current"),
            F.max(F.struct(*VERSION_ORDER, "previous")).alias("latest"),
        )
    )
    basic_checks = {
        "orphan_key": F.col("orphaned"),
        "outside_period": F.col("outside"),
        "too_few_versions": F.expr("versions < 2"),
        "current_count": F.expr("versions >= 2 and currents != 1"),
    }
    current_version_checks = {
        "current_not_latest": F.expr("current.product_key != latest.product_key"),
        "current_closed": F.expr("current.effective_to is not null"),
        "no_suffix": ~F.lower("current.description").endswith(suffix.lower()),
        "previous_boundary": F.expr(
            "latest.previous.effective_to is distinct from current.effective_from"
        ),
        "previous_current": F.expr("latest.previous.product_key = current.product_key"),
        "unchanged": F.expr("latest.previous.description = current.description"),
        "start_mismatch": F.expr("current.effective_from != first_sale"),
        "other_key": F.expr("only_key is distinct from current.product_key"),
    }
    has_current = F.expr("versions >= 2 and currents = 1")
    checks = {
        **basic_checks,
        **{
            name: has_current & failed
            for name, failed in current_version_checks.items()
        },
    }
    return (
        sales_summary.join(history_summary, "stockcode", "left")
        .fillna({"versions": 0})
        .withColumn(
            "failures",
            F.concat_ws(
                ",", *(F.when(failed, name) for name, failed in checks.items())
            ),
        )
        .selectExpr("stockcode", "versions", "failures", "failures = '' as passed")
    )
