"""Streaming jobs that clean raw sale lines and compute data quality metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import (
    clean_fields,
    get_quarantined_lines,
    filter_valid_lines,
)
from tillhouse.operators.frames import spread
from tillhouse.operators.quality import RULES, QualityRule, compute_quality_metrics
from tillhouse.schemas import CLEANED_LINES, QUALITY_METRICS, QUARANTINED_LINES
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.snapshots import SnapshotTransaction, SnapshotStore
from tillhouse.streaming.batches import append_new_lines, publish_batches


def get_cleaning_store(spark: SparkSession, folder: str) -> SnapshotStore:
    """Return the store for a stream's ``cleaned`` and ``quarantine`` tables."""
    schemas = {"cleaned": CLEANED_LINES, "quarantine": QUARANTINED_LINES}
    return SnapshotStore(spark, folder, schemas, monthly=["cleaned"])


def start_cleaning_stream(
    raw_df: DataFrame,
    country_codes_df: DataFrame | None,
    store: SnapshotStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends deduplicated valid lines to ``cleaned`` and all invalid lines to ``quarantine``."""

    def process_batch(txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        parsed_df = materialize(clean_fields(spread(batch_df), country_codes_df))
        columns = CLEANED_LINES.names
        run_concurrently(
            store.spark,
            lambda: append_new_lines(
                txn, "cleaned", filter_valid_lines(parsed_df).select(*columns), columns
            ),
            lambda: txn.append("quarantine", get_quarantined_lines(parsed_df)),
        )

    return publish_batches(raw_df, store, process_batch, every=every)


def get_metrics_store(spark: SparkSession, folder: str) -> SnapshotStore:
    """Return the store for a stream's ``metrics`` table, which has one row per quality rule."""
    return SnapshotStore(spark, folder, {"metrics": QUALITY_METRICS[1:-2]})


def track_quality(
    raw_df: DataFrame,
    store: SnapshotStore,
    rules: Sequence[QualityRule] = RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains cumulative quality metrics. Its streaming state is a single row of counters."""

    def process_batch(txn: SnapshotTransaction, metrics_df: DataFrame) -> None:
        txn.replace("metrics", metrics_df)

    return publish_batches(
        compute_quality_metrics(raw_df, by=(), rules=rules),
        store,
        process_batch,
        every=every,
        output_mode="complete",
    )
