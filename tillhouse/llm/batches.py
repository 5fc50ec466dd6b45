"""Helpers for running NumPy code on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import ship_package

Columns = Mapping[str, Any]

CHUNK_SIZE = 2_000_000


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_func(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.unique(cumulative_sizes // size, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield mappings of column names to values."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(dict(cols), arrow_schema) for cols in func(batches)
        ),
        schema,
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    result_schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to ``column`` in bounded chunks, replacing it with the columns in ``result_schema``."""
    passthrough_fields = [field for field in docs.schema if field.name != column]

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(batches, column):
            yield {
                **{field.name: chunk[field.name] for field in passthrough_fields},
                **func(chunk[column]),
            }

    passthrough_ddl = [
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_fields
    ]
    return map_partitions(
        docs, process_chunks, ", ".join([*passthrough_ddl, result_schema])
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must ensure group sizes are bounded."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(dict(func(group)), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)
