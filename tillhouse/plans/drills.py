"""Drills that use real data to verify SCD Type 2 history tracking and recovery from failed loads."""

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import DrillRefusedError, TillhouseError, ValidationError
from tillhouse.functions.calendar import time_literal
from tillhouse.functions.text import strip
from tillhouse.operators import changes
from tillhouse.operators.columns import require_columns
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.history import current_products
from tillhouse.plans.loading import load
from tillhouse.schemas import (
    CLEANED_LINES,
    DIM_PRODUCT,
    INT,
    LONG,
    RAW_LINES,
    REQUIRED_COLUMNS,
    TEXT,
    TYPED_LINES,
    schema_of,
)
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.snapshots import SnapshotStore
from tillhouse.sources.tables import save, save_with_metrics
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# For each restart drill attempt, the step before which a failure is injected, or None for no failure.
RESTART_FAILURE_POINTS = ("facts", "export", None, None)
# Tables whose rows are counted after each attempt, keyed by output column name.
_ROW_COUNT_TABLES = {
    "facts": "fact_sales",
    "product_versions": "dim_product",
    "customers": "dim_customer",
    "invoices": "dim_invoice",
}


class InjectedFailure(TillhouseError):
    """Raised by the restart drill to simulate a failed load."""


class DrillSource:
    """Synthetic raw lines that a change drill appends to the source data.

    The lines are stored under ``folder`` and unioned with the source at read time. Source files
    are never copied or modified, so the original can always be restored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = SnapshotStore(spark, folder, {"lines": RAW_LINES})

    def added_to(self, raw_lines: DataFrame) -> DataFrame:
        """Return the ingestion input: ``raw_lines`` unioned with any active drill lines."""
        snapshot = self._store.latest()
        if not snapshot.paths["lines"]:
            return raw_lines
        common_cols = [name for name in RAW_LINES.names if name in raw_lines.columns]
        return raw_lines.unionByName(
            snapshot["lines"].select(*common_cols), allowMissingColumns=True
        )

    def apply(
        self,
        raw_lines: DataFrame,
        versions: DataFrame,
        preferred_products: Sequence[str] = (),
        num_products: int = changes.DRILL_PRODUCTS,
    ) -> DataFrame:
        """Append synthetic sales that rename ``num_products`` current products, and return them as typed lines.

        Raises ``DrillRefusedError`` if the source already has drill invoices or has too few eligible products.
        """
        require_columns(versions.columns, DIM_PRODUCT.names, "The product dimension")
        product_summary = materialize(changes.scan_products(self.added_to(raw_lines)))
        last_sale, has_drill_invoices = product_summary.agg(
            F.max("last_sale"), F.bool_or("drilled")
        ).first()
        if has_drill_invoices:
            raise DrillRefusedError(
                "The source already has drill invoices; restore it first"
            )
        candidates = changes.latest_valid_lines(product_summary, versions).withColumn(
            "description", strip("description")
        )
        rename_rows = changes.build_rename_lines(
            candidates, time_literal(last_sale), preferred_products, num_products
        ).collect()
        if len(rename_rows) < num_products:
            raise DrillRefusedError(
                f"The drill needs {num_products} current products with a usable sale, not {len(rename_rows)}"
            )
        drill_lines = literal_frame(self._store.spark, rename_rows, CLEANED_LINES)
        string_cols = (F.col(name).cast(TEXT) for name in REQUIRED_COLUMNS)
        with self._store.draft() as transaction:
            transaction.append(
                "lines",
                drill_lines.select(
                    F.lit(str(uuid.uuid4())).alias("run_id"), *string_cols
                ),
            )
        return drill_lines

    def restore(self) -> None:
        """Remove the drill lines from the source. Data already loaded into the warehouse is not rolled back."""
        with self._store.draft() as transaction:
            transaction.paths["lines"].clear()


def verify_drill(
    facts: DataFrame,
    versions: DataFrame,
    folder: str,
    expected: int = changes.DRILL_PRODUCTS,
) -> tuple[bool, DataFrame]:
    """Return whether at least ``expected`` products were renamed, all correctly, and the per-product results.

    Writes the results to ``products`` and the version history to ``history``, both under ``folder``.
    """
    results = changes.verify_changes(facts, versions)
    (products, metrics), _ = run_concurrently(
        facts.sparkSession,
        lambda: save_with_metrics(
            results, f"{folder}/products", F.expr("count_if(not passed) as failed")
        ),
        lambda: save(changes.change_set_history(facts, versions), f"{folder}/history"),
    )
    passed = metrics["row_count"] >= expected and not metrics["failed"]
    log.log(
        logging.INFO if passed else logging.ERROR,
        "The change drill %s: %d products renamed, %d expected, %d wrong. Their versions are in %s/history",
        "PASSED" if passed else "FAILED",
        metrics["row_count"],
        expected,
        metrics["failed"],
        folder,
    )
    return passed, products


def run_rename_drill(
    warehouse: Warehouse, staged_lines: DataFrame, folder: str
) -> DataFrame:
    """Run a load, rename two products, run an incremental load and verify the result.

    Returns the versions of those products, with their ``facts`` count and whether the surrogate key is
    unchanged since the first load. Writes the verification results under ``folder`` and raises
    ``ValidationError`` if verification fails.
    """
    lines = staged_lines.filter(~changes.is_drill()).select(*TYPED_LINES.names)
    first_run = load(warehouse, lines)
    initial_versions = warehouse.published()["dim_product"]

    target_products = (
        current_products(initial_versions)
        .orderBy("stockcode")
        .limit(changes.DRILL_PRODUCTS)
    )
    candidates = (
        lines.drop("description")
        .join(F.broadcast(target_products), "stockcode")
        .groupBy("stockcode", "description")
        .agg(
            F.expr("max(struct(invoicedate, unitprice, customerid, country)) as _line")
        )
        .select("stockcode", "description", "_line.*")
    )
    # These lines bypass ingestion, so title-case the suffix as ingestion would.
    suffix = changes.DRILL_SUFFIX.title()
    rename_lines = changes.build_rename_lines(
        candidates, time_literal(first_run.watermark_end), suffix=suffix
    )
    rename_rows = rename_lines.collect()
    drill_lines = literal_frame(warehouse.spark, rename_rows, TYPED_LINES)
    load(warehouse, lines.unionByName(drill_lines), "incremental")

    snapshot = warehouse.published()
    passed, _ = verify_drill(
        snapshot["fact_sales"],
        snapshot["dim_product"],
        folder,
        expected=len(rename_rows),
    )
    if not passed:
        raise ValidationError(f"The change drill failed its verification; see {folder}")
    fact_counts = (
        snapshot["fact_sales"].groupBy("product_key").agg(F.count("*").alias("facts"))
    )
    version_keys = ["product_key", "stockcode", "effective_from"]
    return (
        snapshot["dim_product"]
        .join(drill_lines, "stockcode", "left_semi")
        .join(fact_counts, "product_key", "left")
        .join(
            initial_versions.selectExpr(*version_keys, "true as key_kept"),
            version_keys,
            "left",
        )
        .fillna({"facts": 0, "key_kept": False})
        .select(
            "stockcode",
            "effective_from",
            "description",
            "effective_to",
            "is_current",
            "facts",
            "key_kept",
        )
    )


def _inject_failure(planned: str | None, step: str) -> None:
    if step == planned:
        raise InjectedFailure(
            f"The restart drill stopped this run before its {step} step"
        )


def run_restart_drill(
    warehouse: Warehouse,
    lines: DataFrame,
    export_folder: str,
    failure_points: Sequence[str | None] = RESTART_FAILURE_POINTS,
) -> DataFrame:
    """Run one incremental load per entry in ``failure_points``, each starting from persisted state only.

    Returns one row per ``attempt``, with its run log entry and the published row counts after it.
    """
    attempts = []
    for attempt, failure_point in enumerate(failure_points, 1):
        run_id = str(uuid.uuid4())
        failure_hook = partial(_inject_failure, failure_point)
        try:
            load(
                warehouse,
                lines,
                "incremental",
                run_id=run_id,
                export_folder=export_folder,
                before_step=failure_hook,
            )
        except (InjectedFailure, ValidationError) as error:
            log.warning("Attempt %d failed: %s", attempt, error)
        snapshot = warehouse.store.latest()
        row_counts = run_concurrently(
            warehouse.spark,
            *(snapshot[table].count for table in _ROW_COUNT_TABLES.values()),
        )
        attempts.append((run_id, attempt, *row_counts))
    schema = schema_of(
        run_id=TEXT, attempt=INT, **dict.fromkeys(_ROW_COUNT_TABLES, LONG)
    )
    attempt_log = (
        warehouse.run_log()
        .entries()
        .join(literal_frame(warehouse.spark, attempts, schema), "run_id")
    )
    return attempt_log.select(
        "attempt", "status", "watermark_start", "watermark_end", *_ROW_COUNT_TABLES
    )
