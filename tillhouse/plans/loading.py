"""The warehouse stage: a full or incremental load that is logged, validated and published atomically."""

import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.errors import SettingsError, ValidationError
from tillhouse.operators.dimensions import select_sale_dates
from tillhouse.operators.facts import filter_since, find_unloaded_sales
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.history import (
    derive_versions,
    get_most_versioned_history,
    find_retired_versions,
)
from tillhouse.operators.history_checks import audit
from tillhouse.operators.watermarks import in_scope
from tillhouse.plans.star import (
    load_facts,
    load_members,
    load_products,
    read_table_since,
)
from tillhouse.schemas import STAR_TABLES
from tillhouse.session import run_concurrently, scratch_space
from tillhouse.sources.exports import export_snapshot
from tillhouse.sources.runlog import Run
from tillhouse.sources.tables import save
from tillhouse.sources.warehouse import Warehouse, require_stored_columns

log = logging.getLogger(__name__)


def _log_step(step: str) -> None:
    log.debug("Starting the step: %s", step)


def load(
    warehouse: Warehouse,
    lines: DataFrame,
    mode: str = "full",
    *,
    run_id: str | None = None,
    days: DataFrame | None = None,
    export_folder: str | None = None,
    prune_versions: bool = False,
    before_step: Callable[[str], None] = _log_step,
) -> Run:
    """Load the warehouse from the full history of commercial ``lines`` and return the run log entry.

    Dates and product versions are derived from all lines; ``days`` can supply the ``full_date`` values
    instead. Facts, customers, countries and invoices come from the in-scope lines, which in incremental
    mode are those after the last successful watermark.

    Stored versions no longer present in the source are retained, which usually fails validation. With
    ``prune_versions`` they are removed and their facts rekeyed, unless the product is missing entirely.

    The watermark advances only after the export. If a run fails after publishing its facts, the next
    run reprocesses the same scope and adds nothing. ``before_step`` is called before the
    ``dimensions``, ``facts`` and ``export`` steps, and aborts the run if it raises.
    """
    if warehouse.is_streamed():
        raise SettingsError(
            f"The warehouse at {warehouse.folder} is loaded by a stream; batch loads need their own"
        )
    with warehouse.run_log().run(run_id or str(uuid.uuid4()), mode) as run:
        is_in_scope = in_scope(mode, run.watermark_start)
        scoped_lines = lines.filter(is_in_scope)
        extra_days = (
            select_sale_dates(lines.filter(~is_in_scope)) if days is None else days
        )
        with warehouse.store.draft() as draft, scratch_space(warehouse.spark):
            require_stored_columns(draft)
            before_step("dimensions")
            versions = derive_versions(lines)
            if prune_versions:
                versions = versions.unionByName(
                    find_retired_versions(draft["dim_product"], lines)
                )
                draft.state["validated"] = False
            history, scope = run_concurrently(
                warehouse.spark,
                lambda: load_products(
                    draft, versions, keep_leftovers=not prune_versions
                ),
                lambda: load_members(draft, scoped_lines, extra_days),
            )
            before_step("facts")
            # Filter both sides from the first sale onward, so an empty scope requires no scan.
            existing_facts = read_table_since(draft, "fact_sales", scope.first_sale)
            load_facts(
                draft,
                find_unloaded_sales(
                    filter_since(scoped_lines, scope.first_sale), existing_facts
                ),
                scope,
                history,
            )
        if export_folder:
            before_step("export")
            export_snapshot(draft, STAR_TABLES, export_folder)
        run.watermark_end = scope.last_sale or run.watermark_start
    log.info(
        "Run %s moved the watermark from %s to %s",
        run.run_id,
        run.watermark_start,
        run.watermark_end,
    )
    return run


def try_load(
    warehouse: Warehouse, lines: DataFrame, mode: str = "full", **options: Any
) -> Run | None:
    """Like ``load``, but log validation errors and return None instead of raising."""
    try:
        return load(warehouse, lines, mode, **options)
    except ValidationError as error:
        log.error("Nothing was published. %s", error)
        return None


def audit_history(
    versions: DataFrame, folder: str, *, strict: bool = True
) -> DataFrame:
    """Audit the product history and return the one-row result; if ``strict``, raise on a FAILED status.

    The history of the product with the most versions is saved as ``most_versioned`` under ``folder``.
    """
    spark = versions.sparkSession
    result = audit(versions)
    sample_path = f"{folder}/most_versioned"
    audit_row, _ = run_concurrently(
        spark,
        result.first,
        lambda: save(get_most_versioned_history(versions), sample_path),
    )
    summary = f"Audit of the product history: {audit_row.asDict()}. The longest history is in {sample_path}"
    failed = audit_row.status == "FAILED"
    if failed and strict:
        raise ValidationError(summary)
    log.log(logging.ERROR if failed else logging.INFO, summary)
    return literal_frame(spark, [audit_row], result.schema)
