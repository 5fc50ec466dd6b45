"""End-to-end warehouse jobs. Each writes to a new directory and treats the stored star schema as read-only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import time_literal
from tillhouse.operators.facts import denormalize_facts
from tillhouse.operators.profiling import column_counts
from tillhouse.plans.backfill import backfill_store, replay_by_quarter
from tillhouse.plans.drills import run_restart_drill
from tillhouse.plans.inventory import output_inventory
from tillhouse.plans.loading import load, try_load
from tillhouse.plans.reporting import saved_report
from tillhouse.plans.stages import Job, run_stages
from tillhouse.schemas import GRAIN, STAR_TABLES
from tillhouse.session import job_folder
from tillhouse.settings import OUTPUTS, Environment
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.exports import export_csv, read_export
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import read_table, table_path
from tillhouse.sources.warehouse import Warehouse, get_max_key

_FACT_DETAILS = (
    "country",
    "description",
    "effective_from",
    "quantity",
    "unitprice",
    "line_amount",
)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_lines")


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, job_folder(spark, "warehouse"))


def _export_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/export"


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the star schema from the staged lines and return the denormalized facts."""
    warehouse = _new_warehouse(spark)
    load(warehouse, _staged(spark, data_dir), export_folder=_export_folder(warehouse))
    star_tables = warehouse.published()
    facts_df = denormalize_facts(star_tables).join(
        star_tables["dim_date"], "date_key", "left"
    )
    return facts_df.select(*GRAIN, "sales_key", "full_date", *_FACT_DETAILS)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales newer than the watermark on top of the stored star schema and return all resulting facts."""
    warehouse = _new_warehouse(spark)
    is_existing = F.col("sales_key") <= get_max_key(
        warehouse.adopt(data_dir, check_columns=False), "fact_sales"
    )
    try_load(
        warehouse,
        _staged(spark, data_dir),
        "incremental",
        export_folder=_export_folder(warehouse),
    )
    stored_key = F.when(is_existing, F.col("sales_key")).alias("stored_sales_key")
    return denormalize_facts(warehouse.published()).select(
        *GRAIN, stored_key, *_FACT_DETAILS
    )


def warehouse_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load on the stored star schema and return new facts, flagged ``late`` if at or before the watermark."""
    warehouse = _new_warehouse(spark)
    is_new = F.col("sales_key") > get_max_key(
        warehouse.adopt(data_dir, check_columns=False), "fact_sales"
    )
    run = try_load(
        warehouse,
        _staged(spark, data_dir),
        "full",
        export_folder=_export_folder(warehouse),
    )
    is_late = (
        F.col("invoicedate") <= time_literal(run and run.watermark_start)
    ).eqNullSafe(True)
    new_facts_df = denormalize_facts(warehouse.published()).filter(is_new)
    return new_facts_df.select(
        *GRAIN, "sales_key", *_FACT_DETAILS, is_late.alias("late")
    )


def warehouse_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four incremental loads on the stored star schema, injecting failures into the first two."""
    warehouse = _new_warehouse(spark)
    warehouse.adopt(data_dir, check_columns=False)
    return run_restart_drill(
        warehouse, _staged(spark, data_dir), _export_folder(warehouse)
    )


def warehouse_quarterly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the facts by arrival quarter and return the load log."""
    store = backfill_store(spark, job_folder(spark, "backfill"))
    return replay_by_quarter(_staged(spark, data_dir), store)


def export_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored star schema to CSV, read it back, and return row, null and distinct counts per column."""
    folder = job_folder(spark, "export")
    star_tables = {table: read_table(spark, data_dir, table) for table in STAR_TABLES}
    export_csv(spark, star_tables, folder)
    counts_df = column_counts(
        {
            table: read_export(spark, folder, table, df.schema)
            for table, df in star_tables.items()
        }
    )
    return counts_df.drop("data_type")


def _build_job(environment: Environment, data_dir: str) -> Job:
    return Job(
        environment,
        Delivery(table_path(data_dir, "raw_lines")),
        table_path(data_dir, "country_codes"),
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every pipeline stage on the raw lines in a new environment and return the report."""
    environment = Environment.select(job_folder(spark, "stages"), "dev")
    run_stages(spark, _build_job(environment, data_dir))
    return saved_report(spark, environment.folder("report")).drop(
        "run_id", "created_at"
    )


def run_configured_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in prod, ingestion and staging in test, and ingestion in dev, then return the output inventory.

    All three read the same raw lines. A generated config file defines every output location and defaults to prod.
    """
    config_folder = Folder(spark, job_folder(spark, "configuration"))
    env_names = ("dev", "test", "prod")
    locations = {
        name: {output: job_folder(spark, f"{name}-{output}") for output in OUTPUTS}
        for name in env_names
    }
    config_folder.create_json(
        "environments.json", {"default_environment": "prod", "environments": locations}
    )

    environments = []
    for name, stages in (
        (None, ["all"]),
        ("test", ["ingestion", "staging"]),
        ("dev", ["ingestion"]),
    ):
        environments.append(
            Environment.configured(
                spark, f"{config_folder.path}/environments.json", name
            )
        )
        for stage in stages:
            run_stages(spark, _build_job(environments[-1], data_dir), stage)
    return output_inventory(spark, environments)
