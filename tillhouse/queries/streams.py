"""Streaming jobs that each process all available files of a table and then terminate."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.facts import denormalize_facts
from tillhouse.schemas import GRAIN, STORED_TABLES
from tillhouse.session import job_folder
from tillhouse.sources.tables import read_table, table_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingestion, sales, warehouse
from tillhouse.streaming.batches import read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), STORED_TABLES[table])


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of raw lines and return the deduplicated result."""
    store = ingestion.get_cleaning_store(spark, job_folder(spark, "stream"))
    country_codes = read_table(spark, data_dir, "country_codes")
    ingestion.start_cleaning_stream(
        _read_table_stream(spark, data_dir, "raw_lines"), country_codes, store
    ).awaitTermination()
    return store.latest()["cleaned"]


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative data quality metrics over the stream of raw lines."""
    store = ingestion.get_metrics_store(spark, job_folder(spark, "stream"))
    ingestion.track_quality(
        _read_table_stream(spark, data_dir, "raw_lines"), store
    ).awaitTermination()
    return store.latest()["metrics"].drop("threshold_percentage")


def stream_grain_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of staged lines to one row per sale."""
    store = sales.get_sales_store(spark, job_folder(spark, "stream"))
    sales.pass_sales_once(
        _read_table_stream(spark, data_dir, "staged_lines"), store
    ).awaitTermination()
    return store.latest()["sales"].select(
        *GRAIN, "description", "quantity", "unitprice", "country"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per country from the stream of staged lines."""
    store = sales.get_revenue_store(spark, job_folder(spark, "stream"))
    sales.track_daily_revenue(
        _read_table_stream(spark, data_dir, "staged_lines"), store
    ).awaitTermination()
    return store.latest()["daily_revenue"]


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product history from the stream of staged lines."""
    store = warehouse.get_history_store(spark, job_folder(spark, "stream"))
    warehouse.track_product_history(
        _read_table_stream(spark, data_dir, "staged_lines"), store
    ).awaitTermination()
    return store.latest()["versions"].select(
        "stockcode", "effective_from", "description", "effective_to", "is_current"
    )


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the stream of staged lines and return the denormalized facts."""
    target = Warehouse(spark, job_folder(spark, "stream"))
    warehouse.load_continuously(
        _read_table_stream(spark, data_dir, "staged_lines"), target
    ).awaitTermination()
    facts_df = denormalize_facts(target.store.latest())
    return facts_df.select(
        *GRAIN,
        "description",
        "effective_from",
        "quantity",
        "unitprice",
        "country",
        "line_amount"
    )
