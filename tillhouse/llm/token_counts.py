"""Compute document lengths in unindexed flat token files by scanning for the end-of-document id.

Files are split into blocks that are scanned in parallel. A block alone does not determine where its first
document starts or how many documents precede it. A prefix scan over one summary row per block supplies both.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.llm.batches import Columns, map_partitions
from tillhouse.llm.flat_files import read_numbers
from tillhouse.llm.grouping import sum_before
from tillhouse.session import shuffle_partitions
from tillhouse.sources.tables import require_dataset, set_aside


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_bytes: int = 2,
    pattern: str = "*.tokens",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the files under ``path`` whose names match ``pattern``.

    The files contain little-endian unsigned ids of ``id_bytes`` bytes each, and ``end_id`` terminates a document.
    The output columns are the file's ``path``, the zero-based ``doc_no`` and ``start`` within it, ``n_tokens``
    excluding the end id, and ``terminated``. The result does not depend on ``block_tokens``.

    - Two consecutive end ids delimit an empty document, which is how null and empty texts are stored.
      A long document may span any number of blocks, and duplicate documents are counted separately.
    - Ids after a file's last end id form a document with ``terminated`` false. Documents never span files.
    - Empty files and an empty directory produce no rows. A file truncated in the middle of an id raises an error.
    """
    if (
        id_bytes not in (1, 2, 4, 8)
        or block_tokens < 1
        or not 0 <= end_id < 256**id_bytes
    ):
        raise SettingsError(
            "Ids take 1, 2, 4 or 8 bytes, the end id must fit in them, and blocks cannot be empty"
        )

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["first"]
            file_tokens = block["file_tokens"]
            ids = read_numbers(
                block["path"],
                f"<u{id_bytes}",
                start,
                min(block_tokens, file_tokens - start),
            )
            ends = start + np.flatnonzero(ids == end_id)
            if start + len(ids) == file_tokens and ids[-1] != end_id:
                ends = np.append(ends, file_tokens)
            if len(ends):
                summary = {
                    **block,
                    "n_ends": len(ends),
                    "last_end": ends[-1],
                    "ends": ends,
                }
                yield {name: [value] for name, value in summary.items()}

    schema = "path string, file_tokens long, first long, n_ends long, last_end long, ends array<long>"
    scanned_df = set_aside(
        map_partitions(
            _plan_blocks(spark, path, pattern, id_bytes, block_tokens),
            scan_blocks,
            schema,
        ),
        "ends",
    )
    file_window = Window.partitionBy("path").orderBy("first")
    prefix_df = scanned_df.select(
        "path",
        "first",
        sum_before("n_ends", file_window).alias("docs_before"),
        F.lag("last_end", 1, -1).over(file_window).alias("end_before"),
    )
    previous_ends = F.slice(F.concat(F.array("end_before"), "ends"), 1, F.size("ends"))
    bounds = F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("own"))
    docs_df = scanned_df.join(prefix_df, ["path", "first"]).select(
        "*", F.posexplode(bounds).alias("place", "end")
    )
    return docs_df.selectExpr(
        "path",
        "docs_before + place as doc_no",
        "end.previous + 1 as start",
        "end.own - end.previous - 1 as n_tokens",
        "end.own < file_tokens as terminated",
    )


def _plan_blocks(
    spark: SparkSession, path: str, pattern: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return the start offset of each block, reading only file names and lengths."""
    require_dataset(spark, path, "The folder of token files")
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(path)
        .filter("length > 0")
    )
    truncation_error = F.raise_error(
        F.concat("path", F.lit(" ends in the middle of a token id"))
    )
    file_tokens = F.when(
        F.col("length") % id_bytes == 0, F.expr(f"length div {id_bytes}")
    ).otherwise(truncation_error)
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks_df = files_df.select("path", file_tokens.alias("file_tokens")).withColumn(
        "first", F.explode(block_starts)
    )
    return blocks_df.repartition(shuffle_partitions(spark), "path", "first")
