"""Incrementally update product history and the star schema from a stream of out-of-order invoice lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.errors import SettingsError
from tillhouse.operators.facts import find_unloaded_sales
from tillhouse.operators.frames import prefilter_by_keys
from tillhouse.operators.history import product_events, revise_versions
from tillhouse.plans.star import (
    ProductSubset,
    load_facts,
    load_members,
    load_products,
    read_table_since,
)
from tillhouse.schemas import PRODUCT_EVENTS, PRODUCT_VERSIONS
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import SnapshotTransaction, SnapshotStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import publish_batches


@dataclass(frozen=True)
class _ProductChanges:
    """The ``products`` affected by a micro-batch, their revised ``versions``, and the ``months`` of its events."""

    products: ProductSubset
    versions: DataFrame
    months: set[int]


def _apply_product_events(
    txn: SnapshotTransaction, batch_df: DataFrame, versions: DataFrame
) -> _ProductChanges:
    """Append the micro-batch's product events and revise ``versions`` for the affected products only.

    Events are stored alongside versions because a late-arriving line can split a version, in which
    case the previous description resumes at the next sale after that line.
    """
    events_df, metrics = txn.append(
        "product_events",
        product_events(batch_df),
        F.min("invoicedate").alias("first_sale"),
    )
    products = ProductSubset(events_df, metrics["row_count"])
    later_events_df = read_table_since(
        txn.base, "product_events", metrics["first_sale"]
    )
    revised_df = revise_versions(
        products.rows_in(versions),
        prefilter_by_keys(later_events_df, ["stockcode"], events_df, products.count),
        events_df,
    )
    return _ProductChanges(products, revised_df, set(metrics["months"]))


def get_history_store(spark: SparkSession, folder: str) -> SnapshotStore:
    """Return the snapshot store for a stream's ``versions`` table and its source ``product_events``."""
    schemas = {"versions": PRODUCT_VERSIONS, "product_events": PRODUCT_EVENTS}
    return SnapshotStore(spark, folder, schemas, monthly=["product_events"])


def track_product_history(
    lines: DataFrame, store: SnapshotStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain product versions to match a batch run over all lines received so far."""

    def process_batch(txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        changes = _apply_product_events(txn, batch_df, txn["versions"])
        if changes.products.count:
            changes.products.remove_from(txn, "versions")
            txn.append("versions", changes.versions)

    return publish_batches(lines, store, process_batch, every=every)


def load_continuously(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load each micro-batch into the star schema, validating it and publishing it atomically.

    No watermark is used. Late-arriving lines are loaded normally: any versions they make obsolete
    are deleted, and the affected facts are reassigned to the correct versions.
    """

    def process_batch(txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        changes = _apply_product_events(txn, batch_df, txn["dim_product"])
        affected_products = changes.products
        if affected_products.count:
            history, scope = run_concurrently(
                warehouse.spark,
                lambda: load_products(
                    txn, changes.versions, only=affected_products, keep_leftovers=False
                ),
                lambda: load_members(txn, batch_df),
            )
            monthly_facts_df = txn.in_months("fact_sales", changes.months.__contains__)
            existing_facts_df = prefilter_by_keys(
                monthly_facts_df,
                ["stockcode", "invoicedate"],
                affected_products.rows,
                affected_products.count,
            )
            load_facts(
                txn, find_unloaded_sales(batch_df, existing_facts_df), scope, history
            )

    if warehouse.store.latest().paths["dim_product"] and not warehouse.is_streamed():
        raise SettingsError(
            f"The warehouse at {warehouse.folder} was loaded in batches; a stream needs its own"
        )
    return publish_batches(lines, warehouse.store, process_batch, every=every)
