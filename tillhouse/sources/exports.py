"""CSV exports for BI tools: one directory per table, with a header in every file.

Tables partitioned by sale month in their store are exported with the same partitioning.
"""

import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder, Journal
from tillhouse.sources.months import MONTH_COLUMN, parse_partition_month, sale_month
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.tables import require_dataset

# Quotes are doubled per RFC 4180, whitespace is preserved, null is an empty field and an empty string is "".
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _write(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    rows.write.mode(mode).options(**CSV_FORMAT).csv(path)


def _write_by_month(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    *,
    keep_other_months: bool = False,
) -> None:
    writer = (
        rows.withColumn(MONTH_COLUMN, sale_month())
        .write.mode(mode)
        .partitionBy(MONTH_COLUMN)
    )
    writer.options(
        **CSV_FORMAT,
        partitionOverwriteMode="dynamic" if keep_other_months else "static",
    ).csv(path)


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table to ``folder/<name>``, overwriting any previous export."""
    run_concurrently(
        spark, *(partial(_write, df, f"{folder}/{name}") for name, df in tables.items())
    )


def _sync_table_export(snapshot: Snapshot, name: str, path: str) -> None:
    # The journal tracks which Parquet paths have been exported. Overwriting the export clears it.
    # Partitioned and unpartitioned exports use separate journals, so a layout change forces a full overwrite.
    is_partitioned = name in snapshot.store.monthly
    write, journal_dir = (
        (_write_by_month, "_exported_months")
        if is_partitioned
        else (_write, "_exported")
    )
    journal = Journal(Folder(snapshot.store.spark, f"{path}/{journal_dir}"))
    last_seq = journal.last_number()
    exported_paths = set(journal.read(last_seq) if last_seq else ())
    snapshot_paths = set(snapshot.paths[name])
    stale_months = {
        parse_partition_month(removed_path)
        for removed_path in exported_paths - snapshot_paths
    }
    if not exported_paths or None in stale_months:
        write(snapshot[name], path)
        journal.write(1, sorted(snapshot_paths))
    elif exported_paths != snapshot_paths:
        # If the job fails before the next entry is written, this empty entry forces a full re-export.
        journal.write(last_seq + 1, [])
        if added_paths := [
            p
            for p in snapshot_paths - exported_paths
            if parse_partition_month(p) not in stale_months
        ]:
            write(snapshot.read(name, added_paths), path, "append")
        if stale_months:
            current_df = snapshot.in_months(name, stale_months.__contains__).filter(
                sale_month().isin(*stale_months)
            )
            _write_by_month(current_df, path, keep_other_months=True)
        journal.write(last_seq + 2, sorted(snapshot_paths))


def export_snapshot(snapshot: Snapshot, names: Iterable[str], folder: str) -> None:
    """Export incrementally: append new rows and overwrite only the partitions or tables with changed rows."""
    run_concurrently(
        snapshot.store.spark,
        *(
            partial(_sync_table_export, snapshot, name, f"{folder}/{name}")
            for name in names
        ),
    )


def read_export(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read an exported table back exactly as it was written."""
    require_dataset(spark, f"{folder}/{name}", f"The export of {name}")
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    reader = spark.read.options(
        **CSV_FORMAT, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.schema(schema).csv(f"{folder}/{name}", recursiveFileLookup=True)
