"""File stream sources and exactly-once micro-batch commits.

Streams deduplicate against the stored tables instead of Spark's state store, so late data is never
dropped and executor state does not grow with the history.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.operators.frames import prefilter_by_keys
from tillhouse.session import materialize, scratch_space
from tillhouse.sources.months import sale_month
from tillhouse.sources.snapshots import SnapshotTransaction, SnapshotStore


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream."""
    # The file source treats a plain path as a directory, but a glob pattern can match a file or a directory.
    parent, _, name = re.sub(r"([\\*?\[\]{},])", r"\\\1", path.rstrip("/")).rpartition(
        "/"
    )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def publish_batches(
    stream_df: DataFrame,
    store: SnapshotStore,
    process_batch: Callable[[SnapshotTransaction, DataFrame], None],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in a store transaction for each micro-batch.

    The batch ID is committed with the data, so a batch replayed after a restart is detected and
    skipped. The query processes all available data and stops, unless ``every`` sets a trigger
    interval such as ``"5 minutes"``. On restart it resumes from the store's ``checkpoint`` directory.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Include the query ID: a new checkpoint restarts batch IDs at 0 under a new query ID.
        batch_key = [
            batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        ]
        if store.latest().state.get("batch") != batch_key:
            with store.draft() as txn, scratch_space(store.spark):
                process_batch(txn, batch_df)
                txn.state["batch"] = batch_key

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.folder.path}/checkpoint"
    ).start()


def append_new_lines(
    txn: SnapshotTransaction, table: str, lines_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, then append and return the lines not already in a month-partitioned table.

    ``keys`` must include ``invoicedate`` and ``invoiceno``. The input is evaluated once and partially
    deduplicated before the shuffle. Only the partitions for the incoming months are read, and existing
    rows are prefiltered by invoice date and number before the anti join.
    """
    ordered_keys = sorted(keys, key=lambda name: name != "invoicedate")
    new_df = lines_df.dropDuplicates(ordered_keys)
    if txn.paths[table]:
        new_df = materialize(new_df)
        row_count, months = new_df.agg(
            F.count("*"), F.collect_set(sale_month())
        ).first()
        existing_df = prefilter_by_keys(
            txn.in_months(table, set(months).__contains__),
            ["invoicedate", "invoiceno"],
            new_df,
            row_count,
        )
        new_df = new_df.join(existing_df, ordered_keys, "left_anti")
    return txn.append(table, new_df.select(*lines_df.columns))[0]
