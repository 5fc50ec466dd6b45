"""Warehouse storage: the six star schema tables and the run log."""

from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MissingDataError, SettingsError
from tillhouse.operators.columns import require_columns
from tillhouse.operators.dimensions import key_lookup
from tillhouse.schemas import (
    BUSINESS_KEYS,
    DIMENSION_KEYS,
    LOAD_RUNS,
    MEMBER_DIMENSIONS,
    UNVERSIONED_DIMENSIONS,
    PRODUCT_EVENTS,
    STAR_TABLES,
    STORED_TABLES,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.runlog import RunLog
from tillhouse.sources.snapshots import SnapshotTransaction, Snapshot, SnapshotStore
from tillhouse.sources.tables import read_table, table_path

# The star schema, plus the run history imported by ``adopt`` and the product events recorded by streaming loads.
_TABLES = {**STAR_TABLES, "load_runs": LOAD_RUNS, "product_events": PRODUCT_EVENTS}


def _compute_table_stats(
    spark: SparkSession, data_dir: str, table: str
) -> dict[str, Any]:
    df = read_table(spark, data_dir, table)
    agg_exprs = ["count(*) as row_count", f"max({df.columns[0]}) as highest_key"]
    if table in UNVERSIONED_DIMENSIONS:
        agg_exprs.append(
            f"count(distinct {df.columns[1]}) < count(*) as repeats_members"
        )
    if table == "fact_sales":
        agg_exprs += [f"max({key}) as {key}" for key in DIMENSION_KEYS.values()]
    return df.selectExpr(*agg_exprs).first().asDict()


def _collect_warehouse_stats(
    spark: SparkSession, data_dir: str
) -> dict[str, dict[str, Any]]:
    """Collect the statistics that loads need for externally written tables."""
    results = run_concurrently(
        spark,
        *(
            partial(_compute_table_stats, spark, data_dir, table)
            for table in STAR_TABLES
        ),
    )
    stats = dict(zip(STAR_TABLES, results, strict=True))
    # Facts may have orphaned foreign keys, which must not be assigned to new dimension members.
    for table, key in DIMENSION_KEYS.items():
        stats[table]["highest_key"] = max(
            stats[table]["highest_key"] or 0, stats["fact_sales"].pop(key) or 0
        )
    return stats


class Warehouse:
    """A star schema stored under ``folder``.

    Each snapshot's state holds per-table statistics (``row_count`` and ``highest_key``) under ``tables``,
    and a ``validated`` flag that is set once a load has checked all facts against the product history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = SnapshotStore(
            spark, folder, _TABLES, monthly=("fact_sales", "product_events")
        )
        self.folder = self.store.folder.path

    def published(self) -> Snapshot:
        """Return the latest committed snapshot, or raise ``MissingDataError`` if there is none."""
        snapshot = self.store.latest()
        if not snapshot.version:
            raise MissingDataError(f"No warehouse has been published at {self.folder}")
        return snapshot

    def is_streamed(self) -> bool:
        """Return whether a streaming job has loaded sale lines.

        Streaming loads update the product history from events that batch loads do not record.
        """
        return bool(self.store.latest().paths["product_events"])

    def run_log(self) -> RunLog:
        """Return the run log for this warehouse."""
        snapshot = self.store.latest()
        return RunLog(
            self.spark,
            f"{self.folder}/runs",
            snapshot["load_runs"] if snapshot.paths["load_runs"] else None,
        )

    def adopt(self, data_dir: str, *, check_columns: bool = True) -> Snapshot:
        """Initialize the warehouse from the existing star schema and optional run log in ``data_dir``.

        The files are referenced in place, never copied or modified, and must not be moved. If
        ``check_columns`` is False, missing columns are detected and logged by the next load instead.
        """
        with self.store.draft() as txn:
            if txn.base.version:
                raise SettingsError(f"{self.folder} already holds a warehouse")
            for name in STAR_TABLES:
                txn.link(name, table_path(data_dir, name))
            if Folder(self.spark, table_path(data_dir, "load_runs")).exists():
                txn.link("load_runs", table_path(data_dir, "load_runs"))
            if check_columns:
                require_stored_columns(txn)
            txn.state["tables"] = _collect_warehouse_stats(self.spark, data_dir)
        return self.published()

    def compact(self) -> None:
        """Compact the tables that loads append to. This also partitions facts imported by ``adopt`` by month."""
        self.published()
        for name in ("fact_sales", "product_events"):
            self.store.compact(name, "invoicedate", "stockcode")
        for name in MEMBER_DIMENSIONS:
            self.store.compact(name, *BUSINESS_KEYS[name])


def require_stored_columns(snapshot: Snapshot) -> None:
    """Raise if the stored files are missing a declared column, which would otherwise be read as null.

    The product dimension is always checked; other tables are checked only until a load has validated them.
    """

    def validate_columns(table: str) -> None:
        actual_columns = snapshot.store.spark.read.parquet(
            *snapshot.paths[table]
        ).columns
        require_columns(
            actual_columns, STORED_TABLES[table].names, f"The table {table}"
        )

    tables = ["dim_product"] if snapshot.state.get("validated") else STAR_TABLES
    run_concurrently(
        snapshot.store.spark,
        *(
            partial(validate_columns, table)
            for table in tables
            if snapshot.paths[table]
        ),
    )


def _get_table_stats(snapshot: Snapshot, table: str) -> dict[str, Any]:
    return snapshot.state.setdefault("tables", {}).setdefault(table, {})


def row_count(snapshot: Snapshot, table: str) -> int:
    """Return a star schema table's row count from the snapshot statistics."""
    return _get_table_stats(snapshot, table).get("row_count", 0)


def get_max_key(snapshot: Snapshot, table: str) -> int:
    """Return the maximum surrogate key ever used for a star schema table, floored at 0."""
    return max(_get_table_stats(snapshot, table).get("highest_key") or 0, 0)


def get_dimension_keys(snapshot: Snapshot, table: str) -> DataFrame:
    """Return one surrogate key per business key of an unversioned dimension.

    Only dimensions imported by ``Warehouse.adopt`` can contain duplicate business keys.
    """
    keys_df = snapshot[table].select(*STAR_TABLES[table].names[:2])
    return (
        key_lookup(keys_df)
        if _get_table_stats(snapshot, table).get("repeats_members")
        else keys_df
    )


def write_table(
    draft: SnapshotTransaction,
    table: str,
    rows: DataFrame,
    *measures: Column,
    whole: bool = False,
    replacing: int = 0,
) -> tuple[DataFrame, dict[str, Any]]:
    """Append to a star schema table, or overwrite it if ``whole`` is True, and update its statistics.

    ``replacing`` is the number of existing rows that the caller has already removed and that ``rows`` replaces.
    """
    write = draft.replace if whole else draft.append
    written_df, metrics = write(
        table, rows, F.max(STAR_TABLES[table].names[0]).alias("highest_key"), *measures
    )
    _get_table_stats(draft, table).update(
        row_count=metrics["row_count"]
        + (0 if whole else row_count(draft, table) - replacing),
        highest_key=max(metrics["highest_key"] or 0, get_max_key(draft, table)),
    )
    return written_df, metrics
