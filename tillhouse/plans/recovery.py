"""Full reloads from a source that may be missing product versions stored in the warehouse."""

import logging

from pyspark.sql import DataFrame

from tillhouse.errors import HistoryError, ValidationError
from tillhouse.operators.frames import empty_frame
from tillhouse.plans.loading import load, try_load
from tillhouse.schemas import LONG, TEXT, schema_of
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BLOCKERS = schema_of(
    stockcode=TEXT,
    current_versions=LONG,
    leftover_versions=LONG,
    overlapping_pairs=LONG,
    invalid_periods=LONG,
)


def reload_or_get_blockers(
    warehouse: Warehouse, lines: DataFrame, export_folder: str | None = None
) -> DataFrame:
    """Attempt a full load and return any products whose merged history blocks publishing."""
    try:
        load(warehouse, lines, export_folder=export_folder)
    except ValidationError as error:
        log.error("Nothing was published. %s", error)
        if isinstance(error, HistoryError):
            return error.blockers.select(*BLOCKERS.names)
    return empty_frame(warehouse.spark, BLOCKERS)


def reload_and_prune(
    warehouse: Warehouse, lines: DataFrame, export_folder: str | None = None
) -> DataFrame:
    """Reload, pruning versions missing from the source and rekeying their facts. Return the pruned versions."""
    previous_versions = warehouse.published()["dim_product"]
    try_load(warehouse, lines, export_folder=export_folder, prune_versions=True)
    return previous_versions.join(
        warehouse.published()["dim_product"], "product_key", "left_anti"
    )
