"""Helpers for reading corpus tables and joining results back to their source documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import reset_partitioning
from tillhouse.sources.tables import require_dataset, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(_require_table_path(spark, data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Return a checksum of a table's file paths, sizes and modification times without reading file contents."""
    files = spark.read.format("binaryFile").load(
        _require_table_path(spark, data_dir, name), recursiveFileLookup=True
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    require_dataset(spark, path, f"The table {name}")
    return path


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def select_encodable_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` for tokenization: null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return select_texts(docs).withColumn(
        "text", F.make_valid_utf8(F.coalesce("text", F.lit("")))
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return true where the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key(*content_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, to distinguish rows with null or duplicate ids."""
    content_hash = F.xxhash64(*(F.col(name).cast("string") for name in content_cols))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("row_key")


def join_results(docs: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left-join ``docs`` to ``results``, which must have at most one row per ``row_key``.

    Result columns replace any columns of the same name in ``docs``.
    """
    result_cols = [name for name in results.columns if name != "row_key"]
    doc_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key)
    return keyed_docs.join(
        reset_partitioning(results, ["row_key"]), "row_key", "left"
    ).select(*doc_cols, *result_cols)
