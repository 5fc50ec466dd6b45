"""Atomic commits across multiple Parquet tables.

Data files are immutable. A job writes new files and then commits a versioned manifest that lists
the paths of every table; readers use the latest manifest. Unchanged data is referenced rather than
copied, so a commit costs only the data it writes, and readers get snapshot isolation for as long
as they need it. A store assumes a single writer at a time.
"""

import copy
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import PublishConflictError
from tillhouse.operators.frames import empty_frame
from tillhouse.sources.files import Folder, Journal, StagingFolder, plain_path
from tillhouse.sources.months import parse_partition_month, save_by_month
from tillhouse.sources.tables import save_with_metrics


class Snapshot(Mapping[str, DataFrame]):
    """A store's tables at one ``version``, keyed by name, with the ``state`` metadata committed alongside them."""

    def __init__(
        self,
        store: "SnapshotStore",
        version: int,
        paths: dict[str, list[str]],
        state: dict[str, Any],
    ):
        self.store = store
        self.version = version
        self.paths = {name: list(paths.get(name, ())) for name in store.schemas}
        self.state = copy.deepcopy(state)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name, self.paths[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self.paths)

    def __len__(self) -> int:
        return len(self.paths)

    def read(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read the given files or directories with the table's schema."""
        spark = self.store.spark
        schema = self.store.schemas[name]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(spark, schema)
        )

    def in_months(self, name: str, month_filter: Callable[[int], bool]) -> DataFrame:
        """Read a table, pruning partitions that fail ``month_filter``. Unpartitioned paths are read in full."""
        month_by_path = {path: parse_partition_month(path) for path in self.paths[name]}
        return self.read(
            name,
            [
                path
                for path, month in month_by_path.items()
                if month is None or month_filter(month)
            ],
        )


def find_matching_files(
    table_df: DataFrame, filter_rows: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Return the distinct paths of a snapshot table's files that contain rows selected by ``filter_rows``."""
    if not table_df.inputFiles():
        return []
    matched_df = filter_rows(table_df.withColumn("_file", F.col("_metadata.file_path")))
    return [
        plain_path(uri) for (uri,) in matched_df.select("_file").distinct().collect()
    ]


class SnapshotTransaction(Snapshot):
    """An uncommitted snapshot, visible only to its writer. Different tables may be written concurrently."""

    def __init__(self, base: Snapshot):
        super().__init__(base.store, base.version + 1, base.paths, base.state)
        self.base = base
        self.folder = StagingFolder(base.store.spark, f"{base.store.folder.path}/data")

    def append(
        self, name: str, df: DataFrame, *metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append ``df`` to a table. Return the written rows and their metrics (``row_count`` and ``metric_exprs``)."""
        path = f"{self.folder.path}/{name}-{uuid.uuid4().hex[:8]}"
        if name in self.store.monthly:
            partition_paths, metrics = save_by_month(df, path, *metric_exprs)
            self.paths[name].extend(partition_paths)
            return self.read(name, partition_paths), metrics
        written_df, metrics = save_with_metrics(df, path, *metric_exprs)
        if metrics["row_count"]:
            self.paths[name].append(path)
        return written_df, metrics

    def replace(
        self, name: str, df: DataFrame, *metric_exprs: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Overwrite a table with ``df``. Return the same values as ``append``."""
        self.paths[name].clear()
        return self.append(name, df, *metric_exprs)

    def link(self, name: str, path: str) -> None:
        """Replace a table's contents with a reference to external Parquet data, without copying it."""
        self.paths[name] = [Folder(self.store.spark, path).path]

    def leave_out(self, name: str, files: Collection[str]) -> None:
        """Remove files from a table's path list. They remain on disk for earlier snapshots."""
        candidate_paths = {
            *files,
            *(file[:i] for file in files for i, char in enumerate(file) if char == "/"),
        }
        affected_paths = candidate_paths.intersection(self.paths[name])
        input_files = set(map(plain_path, self.read(name, affected_paths).inputFiles()))
        if unknown_files := set(files) - input_files:
            raise ValueError(f"{min(unknown_files)} is not part of the table {name}")
        self.paths[name] = [
            path for path in self.paths[name] if path not in affected_paths
        ] + sorted(input_files - set(files))


class SnapshotStore:
    """Versioned storage under ``folder`` for the tables in ``schemas``.

    Tables listed in ``monthly`` are partitioned by sale month.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType],
        monthly: Collection[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schemas = schemas
        self.monthly = monthly
        self._manifests = Journal(Folder(spark, f"{folder}/manifests"))

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or version 0 with empty tables if nothing has been committed."""
        version = self._manifests.last_number()
        if not version:
            return Snapshot(self, 0, {}, {})
        manifest = self._manifests.read(version)
        paths = {
            name: [
                path if ":" in path else f"{self.folder.path}/{path}"
                for path in table_paths
            ]
            for name, table_paths in manifest["paths"].items()
        }
        return Snapshot(self, version, paths, manifest["state"])

    @contextmanager
    def draft(self) -> Iterator[SnapshotTransaction]:
        """Open a transaction that commits when the block exits, or rolls back if the block raises."""
        txn = SnapshotTransaction(self.latest())
        try:
            yield txn
        except Exception:
            txn.folder.discard()
            raise
        # Paths inside the store are saved as relative paths so that its directory can be moved or restored.
        store_prefix = f"{self.folder.path}/"
        paths = {
            name: [path.removeprefix(store_prefix) for path in table_paths]
            for name, table_paths in txn.paths.items()
        }
        if not self._manifests.write(txn.version, {"paths": paths, "state": txn.state}):
            txn.folder.discard()
            raise PublishConflictError(
                f"Another writer published snapshot {txn.version} of {self.folder.path}"
            )

    def compact(self, name: str, *sort_columns: str) -> None:
        """Compact a table fragmented by appends, so that each file covers a narrow range of ``sort_columns``."""
        with self.draft() as txn:
            txn.replace(name, txn[name].orderBy(*sort_columns))
