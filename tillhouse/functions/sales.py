"""Business rules and measures for sale lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import contains_any
from tillhouse.schemas import MONEY_TOTAL

# Keywords that mark a line as a service or inventory note rather than a sale of goods. They match
# as substrings, so "Checked Napkin" is excluded too.
NON_COMMERCIAL_WORDS = (
    "POSTAGE",
    "TEST",
    "SAMPLE",
    "ADJUST",
    "DISCOUNT",
    "CHARGES",
    "CARRIAGE",
    "GIFT",
    "MANUAL",
    "UNKNOWN",
    "CHECK",
    "DAMAGED",
)
# Descriptions that are excluded only on an exact match.
NON_COMMERCIAL_DESCRIPTIONS = ("?",)
CANCELLATION_PREFIX = "C"
MIN_QUANTITY = 1


def is_cancellation(invoiceno: Column) -> Column:
    """Return true where the invoice number has the cancellation prefix."""
    return invoiceno.startswith(CANCELLATION_PREFIX)


def is_non_commercial(description: Column) -> Column:
    """Return true for descriptions of services, inventory notes and placeholders."""
    return description.isin(*NON_COMMERCIAL_DESCRIPTIONS) | contains_any(
        description, NON_COMMERCIAL_WORDS
    )


def line_amount() -> Column:
    """Return the unrounded line amount: quantity times unit price."""
    return F.col("quantity") * F.col("unitprice")


def money_total(amounts: Column | str) -> Column:
    """Sum the amounts and round to cents, treating nulls and empty groups as zero."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(MONEY_TOTAL)


def ratio(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as an unrounded double, or null where ``whole`` is zero."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
