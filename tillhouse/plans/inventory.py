"""Inventory of each environment's saved outputs, read from their storage locations."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingDataError
from tillhouse.operators.frames import literal_frame
from tillhouse.plans.ingestion import saved_cleaned, saved_quarantine
from tillhouse.plans.reporting import saved_report
from tillhouse.plans.staging import read_staging
from tillhouse.schemas import BOOLEAN, FACT_SALES, LONG, TEXT, schema_of
from tillhouse.session import run_concurrently
from tillhouse.settings import OUTPUTS, Environment
from tillhouse.sources.exports import read_export
from tillhouse.sources.warehouse import Warehouse

INVENTORY = schema_of(
    environment=TEXT, output_name=TEXT, location=TEXT, written=BOOLEAN, row_count=LONG
)

# Readers for the dataset that provides each output's row count.
_OUTPUT_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "cleaned": saved_cleaned,
    "quarantine": saved_quarantine,
    "staging": lambda spark, folder: read_staging(spark, folder).sales,
    "warehouse": lambda spark, folder: Warehouse(spark, folder).published()[
        "fact_sales"
    ],
    "export": partial(read_export, name="fact_sales", schema=FACT_SALES),
    "report": saved_report,
}


def output_inventory(
    spark: SparkSession, environments: Iterable[Environment]
) -> DataFrame:
    """Return the ``location``, ``written`` flag and ``row_count`` (null if unwritten) per environment and output."""

    def build_inventory_row(environment: Environment, output: str) -> tuple:
        location = environment.folder(output)
        try:
            count = _OUTPUT_READERS[output](spark, location).count()
        except MissingDataError:
            count = None
        return environment.name, output, location, count is not None, count

    jobs = [
        partial(build_inventory_row, environment, output)
        for environment in environments
        for output in OUTPUTS
    ]
    return literal_frame(spark, run_concurrently(spark, *jobs), INVENTORY)
