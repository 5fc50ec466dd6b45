"""Read and write Parquet datasets."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import MissingDataError
from tillhouse.operators.columns import require_columns
from tillhouse.schemas import STORED_TABLES
from tillhouse.session import run_concurrently, scratch_folder
from tillhouse.sources.files import Folder

# Parquet options for tables at sale line grain. High-cardinality invoice and description columns overflow their
# dictionaries and fall back to plain encoding; Zstandard level 1 alone is faster and produces smaller files.
LINE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def require_dataset(spark: SparkSession, path: str, label: str) -> None:
    """Raise ``MissingDataError`` if ``path`` does not exist. ``label`` identifies the dataset in the message."""
    if not Folder(spark, path).exists():
        raise MissingDataError(f"{label} does not exist at {path}")


def read_dataset(
    spark: SparkSession, path: str, schema: StructType, label: str
) -> DataFrame:
    """Read a dataset written by ``save`` using ``schema``. Without a ``_SUCCESS`` marker it is treated as missing."""
    if not Folder(spark, path).exists("_SUCCESS"):
        raise MissingDataError(f"{label} has not been saved at {path}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    require_dataset(spark, path, f"The table {name}")
    return spark.read.schema(STORED_TABLES[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, but raise on a missing declared column instead of reading it as null."""
    df = read_table(spark, data_dir, name)
    require_columns(
        spark.read.parquet(table_path(data_dir, name)).columns,
        df.columns,
        f"The table {name}",
    )
    return df


def save(
    df: DataFrame, path: str, *, storage: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df`` and return a DataFrame backed by the written files.

    ``storage`` holds Parquet options that override the session defaults.
    """
    writer = df.write.mode("overwrite").options(**(storage or {}))
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(
    df: DataFrame, name: str, *, storage: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so later reads can use column pruning."""
    return save(df, scratch_folder(df.sparkSession, name), storage=storage)


def save_all(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and ``save`` independent datasets concurrently, each to ``folder/<name>``."""

    def build_and_save(name: str) -> tuple[str, DataFrame]:
        return name, save(builders[name](), f"{folder}/{name}")

    return dict(
        run_concurrently(spark, *(partial(build_and_save, name) for name in builders))
    )


def save_with_metrics(
    df: DataFrame,
    path: str,
    *metric_exprs: Column,
    without: Sequence[str] = (),
    storage: Mapping[str, str] | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` like ``save``, also returning the ``row_count`` and ``metric_exprs`` observed during the write.

    Columns in ``without`` are used only to compute metrics and are dropped before writing.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, F.expr("count(*) as row_count"), *metric_exprs
    )
    return save(observed_df.drop(*without), path, storage=storage), observation.get
