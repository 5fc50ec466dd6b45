"""Store token ids in flat binary files that a trainer can memory-map.

A store is a directory of shards. The binary files are little-endian and have no header:

- ``shard-N.tokens``: each document's token ids followed by the end id, as uint16,
  or uint32 if the vocabulary requires it.
- ``shard-N.offsets``: uint64 offsets, in tokens, of each document's start and the last document's end.
- ``shard-N.docs``: each document's int64 ``doc_id``.
- ``index``: a Parquet table of the shards, written last. ``base`` is the token count of all preceding shards.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import SettingsError
from tillhouse.llm.batches import CHUNK_SIZE, Columns, split_batches, map_partitions
from tillhouse.llm.documents import select_encodable_texts
from tillhouse.llm.flat_files import new_file, read_numbers
from tillhouse.llm.grouping import range_index, compute_range_bounds, sum_before
from tillhouse.llm.ragged import to_binaries, to_lists
from tillhouse.llm.tokenizer import Encoder, encoder_for, broadcast_vocabulary
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import read_dataset, save

_SHARD_SCHEMA = "shard int, id_type string, n_docs long, n_tokens long"
_NULL_ID = np.iinfo(np.int64).min


def write_token_store(
    docs_df: DataFrame,
    path: str,
    vocab_path: str,
    end_id: int,
    by_doc_id: bool = True,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize ``docs_df`` into a new store using the ``tokenizers`` file at ``vocab_path``, and return its index.

    ``path`` must not exist and must be accessible to executors: a shared mount, or a URI that pyarrow can open.
    Documents are sorted by ascending ``doc_id``, one range per shuffle partition. If ``by_doc_id`` is false,
    there is no shuffle and documents keep Spark's read order. If ``specials_as_text`` is true,
    special token strings in the input are encoded as ordinary text.

    - A null or empty text is stored as just the end id. Long texts are not truncated.
    - Duplicate rows are kept. Ties on ``doc_id`` are ordered by text. Null ids sort first and are
      stored as the minimum int64 value, a sentinel that is read back as null.
    - Other columns are ignored. An empty input produces a store with no shards.
    """
    spark = docs_df.sparkSession
    store = Folder(spark, path)
    if store.exists():
        raise SettingsError(f"A token store needs a new folder, but {path} exists")
    if not 0 <= end_id < 2**31:
        raise SettingsError(f"The end id {end_id} is not a token id")
    vocab_broadcast = broadcast_vocabulary(spark, vocab_path)
    store_dir = store.path

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = split_batches(batches)
        if (first_chunk := next(chunks, None)) is not None:
            encoder = encoder_for(vocab_broadcast.value, specials_as_text)
            yield _write_shard(
                chain([first_chunk], chunks),
                store_dir,
                TaskContext.get().partitionId(),
                encoder,
                end_id,
            )

    texts_df = select_encodable_texts(docs_df)
    shards_df = map_partitions(
        _sort_by_doc_id(texts_df) if by_doc_id else texts_df,
        write_partition,
        _SHARD_SCHEMA,
    )
    # The shuffle keeps shard writes parallel; only one summary row per shard reaches the single-partition window.
    index_df = shards_df.repartition(1).withColumn(
        "base", sum_before("n_tokens", Window.orderBy("shard"))
    )
    return save(index_df, f"{store_dir}/index")


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``, including the end id.

    ``ids`` is an array or, if ``packed`` is true, a binary column of little-endian uint32 values.
    """

    def read_shard(stem: str, shard: dict) -> Iterator[Columns]:
        doc_ids = _read_doc_ids(stem, shard["n_docs"])
        offsets = read_numbers(f"{stem}.offsets", "<u8", 0, shard["n_docs"] + 1).view(
            np.int64
        )
        chunk_starts = np.unique(offsets[:-1] // CHUNK_SIZE, return_index=True)[
            1
        ].tolist()
        for start_doc, end_doc in zip(
            chunk_starts, [*chunk_starts[1:], shard["n_docs"]]
        ):
            start_token = int(offsets[start_doc])
            chunk_offsets = offsets[start_doc : end_doc + 1] - offsets[start_doc]
            ids = read_numbers(
                f"{stem}.tokens", shard["id_type"], start_token, int(chunk_offsets[-1])
            ).astype("<i4")
            yield {
                "doc_id": doc_ids[start_doc:end_doc],
                "start": shard["base"] + offsets[start_doc:end_doc],
                "n_tokens": np.diff(chunk_offsets),
                "ids": (
                    to_binaries(ids, chunk_offsets)
                    if packed
                    else to_lists(ids, chunk_offsets)
                ),
            }

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return _read_shards(spark, path, read_shard, schema)


def stored_doc_ids(spark: SparkSession, path: str) -> DataFrame:
    """Map each token file ``path`` and zero-based ``doc_no`` to its ``doc_id``, without reading tokens or offsets."""

    def read_shard(stem: str, shard: dict) -> Iterator[Columns]:
        n_docs = shard["n_docs"]
        yield {
            "path": pa.repeat(f"{stem}.tokens", n_docs),
            "doc_no": np.arange(n_docs),
            "doc_id": _read_doc_ids(stem, n_docs),
        }

    return _read_shards(
        spark, path, read_shard, "path string, doc_no long, doc_id long"
    )


def _sort_by_doc_id(texts_df: DataFrame) -> DataFrame:
    """Sort globally, computing range bounds from ``doc_id`` alone so that the texts are read only once."""
    range_bounds = compute_range_bounds(
        texts_df, F.col("doc_id"), shuffle_partitions(texts_df.sparkSession)
    )
    partitioned_df = texts_df.repartitionById(
        max(len(range_bounds), 1), range_index(F.col("doc_id"), range_bounds)
    )
    return partitioned_df.sortWithinPartitions("doc_id", "text")


def _write_shard(
    chunks: Iterable[pa.RecordBatch],
    store_dir: str,
    shard_id: int,
    encoder: Encoder,
    end_id: int,
) -> Columns:
    stem = _shard_stem(store_dir, shard_id)
    n_docs = 0
    n_tokens = 0
    id_type = "<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4"
    with new_file(f"{stem}.tokens") as tokens_file, new_file(
        f"{stem}.offsets"
    ) as offsets_file, new_file(f"{stem}.docs") as docs_file:
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            ids, offsets = encoder.encode(chunk["text"])
            ends = n_tokens + offsets[1:] + np.arange(1, len(chunk) + 1)
            tokens_file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
            offsets_file.write(ends.astype("<u8"))
            docs_file.write(
                chunk["doc_id"].fill_null(_NULL_ID).to_numpy().astype("<i8")
            )
            n_docs, n_tokens = n_docs + len(chunk), int(ends[-1])
    return {
        "shard": [shard_id],
        "id_type": [id_type],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }


def _shard_stem(store_dir: str, shard_id: int) -> str:
    return f"{store_dir}/shard-{shard_id:07d}"


def _read_shards(
    spark: SparkSession,
    path: str,
    read_shard: Callable[[str, dict], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``read_shard`` to each shard's file stem and index row, and return the output as a DataFrame."""
    store_dir = Folder(spark, path).path
    index_df = read_dataset(
        spark,
        f"{store_dir}/index",
        StructType.fromDDL(f"{_SHARD_SCHEMA}, base long"),
        "The token store",
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            yield from read_shard(_shard_stem(store_dir, shard["shard"]), shard)

    # Hint a sort-merge join: Spark estimates the result's size from the small index and would otherwise broadcast it.
    return map_partitions(
        index_df.repartitionById(shuffle_partitions(spark), "shard"),
        read_partition,
        schema,
    ).hint("merge")


def _read_doc_ids(stem: str, n_docs: int) -> pa.Array:
    ids = np.asarray(read_numbers(f"{stem}.docs", "<i8", 0, n_docs))
    return pa.array(ids, mask=ids == _NULL_ID)
