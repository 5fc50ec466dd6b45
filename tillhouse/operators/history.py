"""Build, merge and query the SCD Type 2 history of product descriptions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal
from tillhouse.functions.periods import period_contains
from tillhouse.functions.text import default_if_blank
from tillhouse.operators.columns import require_columns
from tillhouse.operators.dimensions import assign_keys
from tillhouse.operators.frames import semi_join, reset_partitioning
from tillhouse.operators.ordered import (
    with_running_aggregates,
    build_scd2_history,
    with_next,
    with_previous,
)
from tillhouse.schemas import BUSINESS_KEYS, DIM_PRODUCT, INT, PRODUCT_VERSIONS, UNKNOWN

# Sort order of a product's versions. The surrogate key only breaks ties between duplicate versions.
VERSION_ORDER = ("effective_from", "product_key")
# Maximum Levenshtein distance at which a change counts as a typo.
MAX_TYPO_EDIT_DISTANCE = 2


def _select_descriptions(lines: DataFrame) -> DataFrame:
    return lines.select(
        "stockcode",
        "invoicedate",
        default_if_blank("description", UNKNOWN).alias("description"),
    )


def product_events(lines: DataFrame) -> DataFrame:
    """Return one description per product and sale timestamp, taking the minimum on conflict."""
    valid_lines = _select_descriptions(lines).filter(
        "stockcode is not null and invoicedate is not null"
    )
    return valid_lines.groupBy("invoicedate", "stockcode").agg(
        F.min("description").alias("description")
    )


def derive_versions(lines: DataFrame) -> DataFrame:
    """Build each product's SCD2 versions from all of its sale lines."""
    return build_scd2_history(
        product_events(lines), ["stockcode"], "description", "invoicedate"
    )


def revise_versions(
    versions: DataFrame, events: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Incrementally update ``versions`` with the new events in ``arrivals``.

    History before a product's earliest new event cannot change, so the existing version starts replace
    the events in that range. ``events`` therefore only needs to go back to the earliest new event.
    """
    cutoffs = arrivals.groupBy(F.col("stockcode").alias("_product")).agg(
        F.min("invoicedate").alias("_since")
    )
    affected_events = events.join(
        reset_partitioning(cutoffs, ["_product"]),
        F.expr("stockcode = _product and invoicedate >= _since"),
        "left_semi",
    )
    version_starts = versions.selectExpr(
        "stockcode", "effective_from as invoicedate", "description"
    )
    return derive_versions(
        version_starts.unionByName(affected_events).unionByName(arrivals)
    )


def find_retired_versions(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the stored versions of products missing from ``lines``, without their surrogate keys."""
    sold_products = reset_partitioning(
        lines.select("stockcode").distinct(), ["stockcode"]
    )
    return stored.join(sold_products, "stockcode", "left_anti").select(
        *PRODUCT_VERSIONS.names
    )


def merge_versions(stored: DataFrame, derived: DataFrame, above: int) -> DataFrame:
    """Upsert ``derived`` into the product dimension, preserving surrogate keys and deleting nothing.

    The dimension columns are followed by ``action`` (inserted, updated, unchanged, or untouched if
    the version exists only in ``stored``), ``stored_key``, and ``changed_from``: the timestamp from
    which sales may map to a different version because of this row.
    """
    require_columns(stored.columns, DIM_PRODUCT.names, "The product dimension")
    business_keys = list(BUSINESS_KEYS["dim_product"])
    attributes_expr = "struct(description, effective_to, is_current)"
    joined = stored.selectExpr(
        *business_keys, "product_key", f"{attributes_expr} as _old"
    ).join(
        derived.selectExpr(*business_keys, f"{attributes_expr} as _new"),
        business_keys,
        "full",
    )
    merged = joined.selectExpr(
        "product_key",
        "stockcode",
        "coalesce(_new, _old).description as description",
        "effective_from",
        "coalesce(_new, _old).effective_to as effective_to",
        "coalesce(_new, _old).is_current as is_current",
        """case when _old is null then 'inserted' when _new is null then 'untouched'
                when _old = _new then 'unchanged' else 'updated' end as action""",
        "product_key as stored_key",
        """case when _old is null then effective_from
                when _new is not null and _old.effective_to is distinct from _new.effective_to
                then least(_old.effective_to, _new.effective_to) end as changed_from""",
    )
    return assign_keys(merged, "product_key", above, business_keys)


def find_description_conflicts(lines: DataFrame) -> DataFrame:
    """Find timestamps at which a product has conflicting descriptions, and report which one is kept."""
    description_counts = (
        _select_descriptions(lines)
        .groupBy("invoicedate", "stockcode", "description")
        .count()
    )
    return (
        description_counts.groupBy("invoicedate", "stockcode")
        .agg(
            F.expr("min(struct(description, count)) as _kept"),
            F.expr("count(*) as descriptions"),
            F.expr("sum(count) as line_count"),
        )
        .filter("descriptions > 1")
        .selectExpr(
            "stockcode",
            "invoicedate",
            "_kept.description as kept_description",
            "descriptions",
            "line_count",
            "line_count - _kept.count as overruled_lines",
        )
    )


def _latest_version(condition: Column) -> Column:
    return F.max(F.when(condition, F.struct(*VERSION_ORDER, "description")))


def current_description() -> Column:
    """Return an aggregate expression for a product's latest current description, or null if it has none."""
    return _latest_version(F.col("is_current"))["description"]


def current_products(versions: DataFrame) -> DataFrame:
    """Return one row per product that has a current version, with its ``description``."""
    return (
        versions.filter("is_current")
        .groupBy("stockcode")
        .agg(current_description().alias("description"))
    )


def catalog_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each product's version in effect at ``as_of``, along with its current description."""
    as_of_version = _latest_version(period_contains(time_literal(as_of)))
    return (
        versions.groupBy("stockcode")
        .agg(
            as_of_version.alias("_then"),
            current_description().alias("current_description"),
        )
        .filter("_then is not null")
        .selectExpr(
            "stockcode",
            "_then.product_key",
            "_then.description",
            "_then.effective_from",
            "current_description",
            "_then.description != current_description as renamed",
        )
    )


def get_product_history(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Return all versions of the stockcodes in ``products``, with a 1-based ``version_no``."""
    matched_versions = semi_join(versions, products, ["stockcode"]).withColumn(
        "version_no", F.lit(1)
    )
    return with_running_aggregates(
        matched_versions, ["stockcode"], VERSION_ORDER, {"version_no": F.sum}
    ).select(
        "product_key",
        "stockcode",
        "effective_from",
        "description",
        "effective_to",
        "is_current",
        F.col("version_no").cast(INT),
    )


def get_most_versioned_history(versions: DataFrame) -> DataFrame:
    """Return the history of the product with the most versions (at least two), breaking ties by lowest stockcode."""
    version_counts = versions.groupBy("stockcode").count().filter("count > 1")
    return get_product_history(
        versions, version_counts.orderBy(F.desc("count"), "stockcode").limit(1)
    )


def find_reverted_versions(versions: DataFrame) -> DataFrame:
    """Find versions after which a product reverted to its previous description (``usual_description``).

    ``likely_typo`` flags those within ``MAX_TYPO_EDIT_DISTANCE`` edits of that description.
    """
    window_args = (["stockcode"], VERSION_ORDER, "description")
    return (
        with_next(
            with_previous(versions, *window_args, "usual_description"),
            *window_args,
            "_following",
        )
        .filter("usual_description = _following and description != usual_description")
        .select(
            "product_key",
            "stockcode",
            "effective_from",
            "effective_to",
            "description",
            "usual_description",
            (
                F.levenshtein(
                    "description", "usual_description", MAX_TYPO_EDIT_DISTANCE
                )
                > 0
            ).alias("likely_typo"),
        )
    )
