"""Build sales facts from staged lines and reconcile them against the source."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start, time_literal, year_month
from tillhouse.functions.sales import line_amount, money_total
from tillhouse.operators.frames import reset_partitioning
from tillhouse.operators.validity import HistoryStats, with_valid_version
from tillhouse.schemas import (
    FACT_AMOUNT,
    GRAIN,
    GRAIN_BY_TIME,
    MONEY_TOTAL,
    DIMENSION_LOOKUP_COLUMNS,
)


def fact_amount() -> Column:
    """Return a sale's ``line_amount``, cast to the fact table's amount type."""
    return line_amount().cast(FACT_AMOUNT)


def deduplicate_to_grain(lines: DataFrame) -> DataFrame:
    """Keep one line per grain key, preferring the highest quantity, then highest price, then smallest country.

    Duplicates are discarded rather than summed. ``source_lines`` and ``discarded_amount`` provide an audit trail.
    """
    # Bitwise NOT reverses integer ordering and, unlike negation, cannot overflow.
    grouped = lines.groupBy(*GRAIN_BY_TIME).agg(
        F.expr(
            "min(struct(~quantity as quantity, -unitprice as unitprice, country)) as _best"
        ),
        F.count("*").alias("source_lines"),
        F.sum(line_amount()).alias("_staged"),
    )
    deduped = grouped.selectExpr(
        "*",
        "~_best.quantity as quantity",
        "-_best.unitprice as unitprice",
        "_best.country",
    )
    return deduped.select(
        *GRAIN,
        "quantity",
        "unitprice",
        "country",
        fact_amount().alias("line_amount"),
        "source_lines",
        (F.col("_staged") - line_amount()).cast(MONEY_TOTAL).alias("discarded_amount"),
    )


def filter_since(sales: DataFrame, start_time: datetime | None) -> DataFrame:
    """Return sales at or after ``start_time``, or no rows if it is None."""
    return sales.filter(F.col("invoicedate") >= time_literal(start_time))


def find_unloaded_sales(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Return deduplicated sales whose grain key is not in the fact table."""
    return deduplicate_to_grain(lines).join(facts, list(GRAIN_BY_TIME), "left_anti")


def resolve_keys(
    lines: DataFrame, lookups: Iterable[DataFrame], how: str = "inner"
) -> DataFrame:
    """Add each lookup's surrogate key by joining on the one column it shares with ``lines``.

    The date dimension is joined on the sale date. An inner join drops unmatched lines.
    """
    keyed = lines.withColumn("full_date", F.to_date("invoicedate"))
    source_cols = set(keyed.columns)
    for lookup in lookups:
        keyed = keyed.join(
            lookup, [name for name in lookup.columns if name in source_cols], how
        )
    return keyed.drop("full_date")


def with_dimension_keys(sales: DataFrame, keyed_visits: DataFrame) -> DataFrame:
    """Add the dimension keys that ``resolve_keys`` found for each sale's visit, or nulls if unmatched.

    This shuffles the sales once, whereas resolving keys directly would shuffle them for every large dimension.
    """
    date_cols = {"full_date": F.to_date("invoicedate")}
    lookup = reset_partitioning(
        keyed_visits.withColumns(date_cols).drop("invoicedate"),
        DIMENSION_LOOKUP_COLUMNS,
    )
    return (
        sales.withColumns(date_cols)
        .join(lookup, list(DIMENSION_LOOKUP_COLUMNS), "left")
        .drop(*date_cols)
    )


def mark_loaded(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Add an ``already_loaded`` flag indicating whether the line's grain key exists in the fact table."""
    loaded = reset_partitioning(facts.select(*GRAIN).distinct(), GRAIN[:1]).withColumn(
        "already_loaded", F.lit(True)
    )
    return lines.join(loaded, list(GRAIN), "left").fillna({"already_loaded": False})


def repoint(
    facts: DataFrame, versions: DataFrame, shape: HistoryStats | None = None
) -> DataFrame:
    """Rekey facts to the product version valid at the time of sale, keeping the original as ``old_product_key``.

    Facts outside every version's validity period keep their existing key.
    """
    keys = {
        "old_product_key": F.col("product_key"),
        "product_key": F.coalesce("version.product_key", "product_key"),
    }
    return (
        with_valid_version(facts, versions, shape=shape)
        .withColumns(keys)
        .drop("version", "covering_versions")
    )


def denormalize_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to the country and product dimensions on their surrogate keys."""
    versions = tables["dim_product"].select(
        "product_key", "description", "effective_from"
    )
    return (
        tables["fact_sales"]
        .join(tables["dim_country"], "country_key", "left")
        .join(versions, "product_key", "left")
    )


def get_product_key_changes(repointed: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the product key changes made by ``repoint``, flagging facts whose old key was orphaned."""
    known_keys = versions.selectExpr("product_key as old_product_key", "true as _known")
    return (
        repointed.filter("product_key != old_product_key")
        .join(known_keys, "old_product_key", "left")
        .selectExpr(
            "sales_key",
            "old_product_key",
            "product_key as new_product_key",
            "_known is null as was_orphan",
        )
    )


def find_missed_late_sales(
    lines: DataFrame, facts: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Find unloaded late-arriving sales at or before the watermark, which only a full load would recover."""
    up_to_watermark = F.col("invoicedate") <= time_literal(watermark)
    return (
        lines.filter(up_to_watermark)
        .groupBy(*GRAIN)
        .agg(
            F.count("*").alias("line_count"), F.min("arrived_at").alias("first_arrival")
        )
        .join(facts.filter(up_to_watermark).select(*GRAIN), list(GRAIN), "left_anti")
        .withColumn(
            "days_late",
            F.expr("datediff(to_date(first_arrival), to_date(invoicedate))"),
        )
    )


def reconcile(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarize sale counts and amounts by month and outcome: match, differs, not_loaded or not_in_source.

    Staged lines and facts are unioned and aggregated rather than joined, so partial aggregation
    collapses duplicate lines before the shuffle.
    """
    compare_cols = (*GRAIN, "quantity", "unitprice")
    unioned = lines.selectExpr(*compare_cols, "true as _staged").unionByName(
        facts.selectExpr(*compare_cols, "false as _staged", "line_amount"),
        allowMissingColumns=True,
    )
    aggregated = unioned.groupBy(*compare_cols).agg(
        F.expr("count_if(_staged) as lines"),
        F.expr("any(not _staged) as stored"),
        F.expr("sum(line_amount) as total"),
    )
    outcome = """case when not any(stored) then 'not_loaded' when sum(lines) = 0 then 'not_in_source'
                      when any(lines > 0 and stored and quantity is not null and unitprice is not null) then 'match'
                      else 'differs' end as outcome"""
    return (
        aggregated.groupBy(*GRAIN)
        .agg(
            F.expr(outcome),
            F.sum(line_amount() * F.col("lines")).alias("staged_amount"),
            F.sum("total").alias("stored_amount"),
        )
        .groupBy(month_start("invoicedate").alias("year_month"), "outcome")
        .agg(
            F.count("*").alias("sale_count"),
            money_total("staged_amount").alias("staged_amount"),
            money_total("stored_amount").alias("stored_amount"),
        )
        .withColumn("year_month", year_month("year_month"))
    )
