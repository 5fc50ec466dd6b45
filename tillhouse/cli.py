"""Command-line interface. Each command parses its options, runs one job and prints a summary."""

import argparse
import inspect
import logging
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import __version__
from tillhouse.errors import TillhouseError, ValidationError
from tillhouse.operators.changes import DRILL_PRODUCTS
from tillhouse.operators.integrity import constraint_checks
from tillhouse.operators.quality import with_thresholds
from tillhouse.operators.watermarks import LOAD_MODES
from tillhouse.plans.drills import DrillSource, verify_drill
from tillhouse.plans.exploration import key_findings, write_datasets
from tillhouse.plans.ingestion import saved_cleaned, read_metrics
from tillhouse.plans.inventory import output_inventory
from tillhouse.plans.landing import land_delivery
from tillhouse.plans.loading import audit_history
from tillhouse.plans.reporting import saved_report, write_dashboard
from tillhouse.plans.stages import STAGES, Job, run_stages
from tillhouse.queries import (
    changes,
    dashboard,
    exploration,
    history,
    ingestion,
    loads,
    staging,
    star,
    streams,
)
from tillhouse.schemas import STAGED_LINES, STAR_TABLES
from tillhouse.session import build_session
from tillhouse.settings import ENVIRONMENT_VARIABLE, Environment
from tillhouse.sources.deliveries import FORMATS, Delivery
from tillhouse.sources.exports import export_snapshot
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import read_stream
from tillhouse.streaming.warehouse import load_continuously

log = logging.getLogger("tillhouse")

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingestion,
        staging,
        exploration,
        history,
        star,
        loads,
        changes,
        dashboard,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

Options = argparse.Namespace


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.environment.folder("warehouse"))


def _run(spark: SparkSession, options: Options) -> None:
    """Run the ingestion, staging, warehouse and report stages for a delivery."""
    job = Job(
        options.environment,
        delivery=(
            Delivery(options.delivery, options.format) if options.delivery else None
        ),
        country_codes=options.countries,
        mode=options.mode,
        rules=with_thresholds(dict(options.threshold)),
        strict=options.strict,
        prune_versions=options.prune_versions,
        run_id=options.run_id or str(uuid.uuid4()),
    )
    stages = run_stages(spark, job, options.stage, dry_run=options.dry_run)
    outcome = "would execute" if options.dry_run else "completed"
    print(f"Run {job.run_id} in {job.environment.name} {outcome}: {', '.join(stages)}")
    if "report" in stages and not options.dry_run:
        report = saved_report(spark, job.environment.folder("report"))
        report.drop("run_id", "created_at").orderBy("section", "place").show(
            truncate=60
        )


def _stream(spark: SparkSession, options: Options) -> None:
    """Stream staged lines from a folder into the warehouse, including late-arriving lines."""
    lines = read_stream(spark, options.staged, STAGED_LINES, options.files_per_batch)
    load_continuously(
        lines, _open_warehouse(spark, options), options.every
    ).awaitTermination()


def _status(spark: SparkSession, options: Options) -> None:
    """Show the latest warehouse runs and data quality failures."""
    _open_warehouse(spark, options).run_log().entries().orderBy(
        F.desc("started_at")
    ).show(truncate=60)
    metrics = read_metrics(spark, options.environment.folder("cleaned"))
    metrics.filter("status = 'FAIL'").orderBy(
        F.desc("executed_at"), "run_id", "rule_name"
    ).show(truncate=60)


def _outputs(spark: SparkSession, options: Options) -> None:
    """Show the location and row count of each output in the environment."""
    output_inventory(spark, [options.environment]).show(truncate=False)


def _check(spark: SparkSession, options: Options) -> None:
    """Check every key and constraint of the warehouse, and audit its product history."""
    snapshot = _open_warehouse(spark, options).published()
    if failed_checks := constraint_checks(snapshot).filter("violations > 0").collect():
        details = ", ".join(
            f"{table}.{check}={violations}"
            for table, check, violations in sorted(failed_checks)
        )
        raise ValidationError(f"The warehouse breaks its constraints: {details}")
    audit_history(snapshot["dim_product"], options.environment.folder("audit")).show(
        vertical=True
    )


def _explore(spark: SparkSession, options: Options) -> None:
    """Save the profile, trend, rankings and distribution of the cleaned lines."""
    folder = options.environment.folder
    datasets = write_datasets(
        saved_cleaned(spark, folder("cleaned")), folder("exploration")
    )
    key_findings(datasets).show(truncate=60, vertical=True)


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Save the dashboard's datasets: sales by month, country, product and customer."""
    datasets = write_dashboard(
        _open_warehouse(spark, options).published(),
        options.environment.folder("dashboard"),
    )
    datasets["kpis"].show()


def _export(spark: SparkSession, options: Options) -> None:
    """Refresh the CSV export. Streaming loads do not refresh it automatically."""
    export_snapshot(
        _open_warehouse(spark, options).published(),
        STAR_TABLES,
        options.environment.folder("export"),
    )


def _adopt(spark: SparkSession, options: Options) -> None:
    """Initialize the warehouse from existing Parquet tables without copying them."""
    _open_warehouse(spark, options).adopt(options.data)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact tables fragmented by many small loads."""
    _open_warehouse(spark, options).compact()


def _drill_apply(spark: SparkSession, options: Options) -> None:
    """Add sales with renamed products to the source for the next run to load."""
    folder = options.environment.folder
    dim_product = _open_warehouse(spark, options).published()["dim_product"]
    source_df = land_delivery(
        spark, Delivery(options.delivery, options.format), folder("landing")
    )
    DrillSource(spark, folder("drill")).apply(
        source_df, dim_product, options.prefer, options.products
    ).show(truncate=60)


def _drill_verify(spark: SparkSession, options: Options) -> None:
    """Verify that the renamed products have new versions and retain their history."""
    snapshot = _open_warehouse(spark, options).published()
    folder = options.environment.folder("verification")
    passed, products = verify_drill(
        snapshot["fact_sales"], snapshot["dim_product"], folder, options.products
    )
    products.show(truncate=False)
    if not passed:
        raise ValidationError(f"The change drill failed; see {folder}")


def _drill_restore(spark: SparkSession, options: Options) -> None:
    """Remove the sales added by the change drill from the source."""
    DrillSource(spark, options.environment.folder("drill")).restore()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query over a folder of Parquet tables."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _threshold(text: str) -> tuple[str, float]:
    rule, _, percent = text.partition("=")
    return rule, float(percent)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="A retail sales warehouse on Spark.",
        epilog="Options can be kept in a file, one per line, and given as @FILE.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *, requires_environment: bool = True
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action, root=None, config=None)
        if requires_environment:
            group = command_parser.add_mutually_exclusive_group(required=True)
            group.add_argument("--root", help="the folder that holds all environments")
            group.add_argument(
                "--config",
                help="a JSON file with the location of each output in each environment",
            )
            env_help = f"dev, test or prod (default: ${ENVIRONMENT_VARIABLE}, else the configured one, else dev)"
            command_parser.add_argument(
                "--env", default=os.environ.get(ENVIRONMENT_VARIABLE), help=env_help
            )
        command_parser.add_argument(
            "--log-file", help="also append the log to this file"
        )
        return command_parser

    run = add_command("run", _run)
    drill_apply = add_command("drill-apply", _drill_apply)
    for subparser in (run, drill_apply):
        subparser.add_argument(
            "--delivery",
            required=subparser is drill_apply,
            help="the file or folder of sale lines",
        )
        subparser.add_argument("--format", choices=FORMATS, default="parquet")
    run.add_argument("--countries", help="a Parquet list of country codes and names")
    run.add_argument("--stage", choices=["all", *STAGES], default="all")
    run.add_argument("--mode", choices=LOAD_MODES, default="full")
    run.add_argument("--dry-run", action="store_true", help="only list the stages")
    run.add_argument("--run-id", help="default: a new one")
    run.add_argument(
        "--threshold",
        type=_threshold,
        action="append",
        default=[],
        metavar="RULE=PERCENT",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on any refused file or stopped extract",
    )
    run.add_argument(
        "--prune-versions",
        action="store_true",
        help="remove product versions that the source has lost",
    )

    drill_apply.add_argument(
        "--prefer",
        action="append",
        default=[],
        metavar="STOCKCODE",
        help="rename this first",
    )
    for drill in (drill_apply, add_command("drill-verify", _drill_verify)):
        drill.add_argument(
            "--products", type=int, default=DRILL_PRODUCTS, help="how many are renamed"
        )
    add_command("drill-restore", _drill_restore)

    stream = add_command("stream", _stream)
    stream.add_argument(
        "--staged",
        required=True,
        help="the folder where Parquet files of staged lines arrive",
    )
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes' (default: load what is there and end)",
    )
    stream.add_argument("--files-per-batch", type=int)

    add_command("export", _export)
    add_command("status", _status)
    add_command("outputs", _outputs)
    add_command("check", _check)
    add_command("explore", _explore)
    add_command("dashboard", _dashboard)
    add_command("compact", _compact)

    query = add_command("query", _query, requires_environment=False)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output",
        help="a new folder for the whole result (default: print the first rows)",
    )
    for subparser in (query, add_command("adopt", _adopt)):
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds one <table>.parquet per table",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 after logging a ``TillhouseError``."""
    options = build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(options.log_file)] if options.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    try:
        spark = SparkSession.getActiveSession() or build_session()
        if options.config is not None:
            options.environment = Environment.configured(
                spark, options.config, options.env
            )
        elif options.root is not None:
            options.environment = Environment.select(options.root, options.env)
        if "environment" in options:
            log.setLevel(options.environment.log_level)
        options.action(spark, options)
    except TillhouseError as error:
        log.error(error)
        return 1
    return 0
