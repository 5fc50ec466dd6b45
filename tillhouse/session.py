"""Spark session setup, shared cluster storage and concurrent job execution."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import SettingsError
from tillhouse.sources.files import Folder, StagingFolder

SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default cache size of 100, so streams would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Tables partitioned by month soon exceed the default of 32 directories, above which each read starts a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Thread-local Spark property, inherited by the worker threads of ``run_concurrently``.
_SCRATCH_PROPERTY = "tillhouse.scratch"
_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def job_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path under the shared directory for one run of ``job_name``."""
    return f"{shared_folder(spark)}/tillhouse/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store this context's intermediate tables in a temporary directory that is deleted on exit.

    Data needed afterwards must be saved elsewhere before the context exits.
    """
    sc = spark.sparkContext
    folder = StagingFolder(spark, f"{shared_folder(spark)}/tillhouse")
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)
        folder.discard()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique shared path for an intermediate table. Outside a ``scratch_space`` it is never cleaned up."""
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    return (
        f"{scratch_dir}/{name}-{uuid.uuid4().hex}"
        if scratch_dir
        else job_folder(spark, name)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it even if it is only installed on the driver."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    archive_name = f"{package_dir.name}.zip"
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(f"/{archive_name}") for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, job_folder(spark, "package"))
        folder.create(archive_name, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{archive_name}")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first error is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
