"""Cast cleaned lines to the staging schema and filter them to commercial sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_attributes, month_start, year_month
from tillhouse.functions.sales import (
    MIN_QUANTITY,
    line_amount,
    is_cancellation,
    is_non_commercial,
)
from tillhouse.functions.text import default_if_blank
from tillhouse.operators.frames import with_columns_evaluated_once
from tillhouse.schemas import (
    EXACT_AMOUNT,
    INT,
    NOT_AVAILABLE,
    PRICE,
    STAGED_AMOUNT,
    TYPED_LINES,
    UNKNOWN,
)


def _staging_types() -> dict[str, Column]:
    return {
        "description": default_if_blank("description", UNKNOWN),
        "quantity": F.bround("quantity").try_cast(INT),
        "unitprice": F.col("unitprice").try_cast(PRICE),
        "customerid": default_if_blank("customerid", NOT_AVAILABLE),
        "country": default_if_blank("country", UNKNOWN),
    }


def cast_to_staging_types(cleaned_lines: DataFrame) -> DataFrame:
    """Cast lines to the staging types, fill blanks with defaults and drop extra columns.

    Quantities are rounded to integers (half to even) and prices to cents. Values that overflow become null.
    """
    return cleaned_lines.select(*TYPED_LINES.names).withColumns(_staging_types())


def _with_outcome(typed_lines: DataFrame) -> DataFrame:
    """Add ``outcome``: the name of the first rule that excludes the line, or ``kept``."""
    rules = {
        "cancelled": ~is_cancellation(F.col("invoiceno")),
        "quantity": F.col("quantity") >= MIN_QUANTITY,
        "price": F.col("unitprice") > 0,
        "undated": F.isnotnull("invoicedate"),
        "description": ~F.col("_non_commercial"),
    }
    violations = [
        F.when(~condition.eqNullSafe(True), rule_name)
        for rule_name, condition in rules.items()
    ]
    flagged_lines = with_columns_evaluated_once(
        typed_lines, {"_non_commercial": is_non_commercial(F.col("description"))}
    )
    return flagged_lines.withColumn(
        "outcome", F.coalesce(*violations, F.lit("kept"))
    ).drop("_non_commercial")


def filter_commercial_lines(typed_lines: DataFrame) -> DataFrame:
    """Keep the lines that are valid sales of goods and add ``line_amount``."""
    sales = _with_outcome(typed_lines).filter("outcome = 'kept'").drop("outcome")
    return sales.withColumn("line_amount", line_amount().try_cast(STAGED_AMOUNT))


def summarize_exclusions(cleaned_lines: DataFrame) -> DataFrame:
    """Aggregate line counts and unrounded amounts by month and outcome (first failed rule, or ``kept``)."""
    return (
        _with_outcome(
            cleaned_lines.withColumns({"_amount": line_amount(), **_staging_types()})
        )
        .groupBy(month_start("invoicedate").alias("_month"), "outcome")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("_amount").cast(EXACT_AMOUNT).alias("amount"),
        )
        .select(
            year_month("_month").alias("year_month"), "outcome", "line_count", "amount"
        )
    )


def null_audit_measures() -> list[Column]:
    """Return aggregate expressions for the row count and the null counts after casting."""
    null_counts = [
        F.sum(F.isnull(name).cast(INT)).alias(f"null_{name}")
        for name in ("quantity", "unitprice", "invoicedate")
    ]
    return [F.count("*").alias("total_rows"), *null_counts]


def calendar_hours(lines: DataFrame) -> DataFrame:
    """Return each distinct sale date and hour with its calendar attributes."""
    hours = lines.filter("invoicedate is not null").select(
        F.to_date("invoicedate").alias("full_date"),
        F.hour("invoicedate").alias("sale_hour"),
    )
    return hours.distinct().withColumns(calendar_attributes("full_date"))
