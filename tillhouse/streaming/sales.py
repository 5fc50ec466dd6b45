"""Streaming jobs that deduplicate staged sale lines and aggregate daily revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tillhouse.functions.sales import line_amount, money_total
from tillhouse.schemas import GRAIN, LONG, MONEY_TOTAL, TEXT, TYPED_LINES, schema_of
from tillhouse.sources.snapshots import SnapshotTransaction, SnapshotStore
from tillhouse.streaming.batches import append_new_lines, publish_batches

DAILY_REVENUE_SCHEMA = schema_of(
    full_date=DateType(), country=TEXT, line_count=LONG, units=LONG, revenue=MONEY_TOTAL
)


def get_sales_store(spark: SparkSession, folder: str) -> SnapshotStore:
    """Return the store for a stream's ``sales`` table, which has one row per ``GRAIN`` key."""
    return SnapshotStore(spark, folder, {"sales": TYPED_LINES}, monthly=["sales"])


def pass_sales_once(
    lines: DataFrame, store: SnapshotStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends lines deduplicated on ``GRAIN``, regardless of how late duplicates arrive."""

    def process_batch(txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        append_new_lines(txn, "sales", batch_df.select(*TYPED_LINES.names), GRAIN)

    return publish_batches(lines, store, process_batch, every=every)


def get_revenue_store(spark: SparkSession, folder: str) -> SnapshotStore:
    """Return the store for a stream's ``daily_revenue`` table and the ``counted`` lines already aggregated into it."""
    return SnapshotStore(
        spark,
        folder,
        {"daily_revenue": DAILY_REVENUE_SCHEMA, "counted": TYPED_LINES},
        monthly=["counted"],
    )


def track_daily_revenue(
    lines: DataFrame, store: SnapshotStore, every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates line count, units and revenue by sale date and country. Duplicates count once."""

    def process_batch(txn: SnapshotTransaction, batch_df: DataFrame) -> None:
        columns = TYPED_LINES.names
        new_df = append_new_lines(txn, "counted", batch_df.select(*columns), columns)
        increments_df = new_df.select(
            F.to_date("invoicedate"), "country", F.lit(1), "quantity", line_amount()
        )
        totals_df = (
            txn["daily_revenue"]
            .unionByName(increments_df.toDF(*DAILY_REVENUE_SCHEMA.names))
            .groupBy("full_date", "country")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("units").alias("units"),
                money_total("revenue").alias("revenue"),
            )
        )
        txn.replace("daily_revenue", totals_df)

    return publish_batches(lines, store, process_batch, every=every)
