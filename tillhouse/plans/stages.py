"""Pipeline entry point: run the ingestion, staging, warehouse and report stages for a delivery."""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillhouse.errors import SettingsError
from tillhouse.operators.quality import RULES, QualityRule
from tillhouse.operators.watermarks import validate_load_mode
from tillhouse.plans.drills import DrillSource
from tillhouse.plans.ingestion import ingest, saved_cleaned
from tillhouse.plans.landing import land_delivery
from tillhouse.plans.loading import audit_history, load
from tillhouse.plans.reporting import write_report
from tillhouse.plans.staging import refresh_staging_tables, read_staging
from tillhouse.schemas import COUNTRY_CODES
from tillhouse.session import scratch_space
from tillhouse.settings import Environment
from tillhouse.sources.deliveries import Delivery
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """Configuration shared by all stages of a run.

    Only ingestion needs ``delivery`` and ``country_codes``, the path to a Parquet lookup table. If
    ``strict``, any rejected file or extract fails the run instead of being skipped.
    ``mode`` and ``prune_versions`` are passed to the warehouse ``load``.
    """

    environment: Environment
    delivery: Delivery | None = None
    country_codes: str | None = None
    mode: str = "full"
    rules: Sequence[QualityRule] = RULES
    strict: bool = False
    prune_versions: bool = False
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    def __post_init__(self) -> None:
        validate_load_mode(self.mode)


def _run_ingestion(spark: SparkSession, job: Job) -> None:
    if job.delivery is None:
        raise SettingsError("The ingestion stage needs a delivery")
    folder = job.environment.folder
    landed = land_delivery(spark, job.delivery, folder("landing"), strict=job.strict)
    raw = DrillSource(spark, folder("drill")).added_to(landed)
    countries = (
        spark.read.schema(COUNTRY_CODES).parquet(job.country_codes)
        if job.country_codes
        else None
    )
    ingest(
        raw,
        countries,
        folder("cleaned"),
        run_id=job.run_id,
        rules=job.rules,
        strict=job.strict,
        quarantine_folder=folder("quarantine"),
    )


def _run_staging(spark: SparkSession, job: Job) -> None:
    folder = job.environment.folder
    refresh_staging_tables(
        saved_cleaned(spark, folder("cleaned")), folder("staging"), job.run_id
    )


def _run_warehouse(spark: SparkSession, job: Job) -> None:
    folder = job.environment.folder
    staging = read_staging(spark, folder("staging"))
    warehouse = Warehouse(spark, folder("warehouse"))
    load(
        warehouse,
        staging.sales,
        job.mode,
        run_id=job.run_id,
        days=staging.calendar,
        export_folder=folder("export"),
        prune_versions=job.prune_versions,
    )
    audit_history(warehouse.published()["dim_product"], folder("audit"))


def _run_report(spark: SparkSession, job: Job) -> None:
    folder = job.environment.folder
    write_report(
        Warehouse(spark, folder("warehouse")).published(), folder("report"), job.run_id
    )


STAGES: dict[str, Callable[[SparkSession, Job], None]] = {
    "ingestion": _run_ingestion,
    "staging": _run_staging,
    "warehouse": _run_warehouse,
    "report": _run_report,
}


def run_stages(
    spark: SparkSession, job: Job, stage: str = "all", *, dry_run: bool = False
) -> list[str]:
    """Run one stage or all stages in order, stopping at the first failure, and return their names.

    Each stage reads the previous stage's saved output from the job's environment, so it can run independently.
    A dry run reads and writes nothing.
    """
    if stage != "all" and stage not in STAGES:
        raise SettingsError(
            f"Unknown stage {stage!r}; choose from all, {', '.join(STAGES)}"
        )
    names = list(STAGES) if stage == "all" else [stage]
    for name in names:
        if dry_run:
            log.info(
                "Run %s would execute the %s stage in %s",
                job.run_id,
                name,
                job.environment.name,
            )
            continue
        log.info(
            "Run %s starts the %s stage in %s", job.run_id, name, job.environment.name
        )
        start_time = time.monotonic()
        with scratch_space(spark):
            STAGES[name](spark, job)
        log.info(
            "Run %s finished the %s stage in %.1f s",
            job.run_id,
            name,
            time.monotonic() - start_time,
        )
    return names
