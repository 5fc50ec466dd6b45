"""Column profiling and summary statistics for any dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.frames import column, literal_frame, union_all
from tillhouse.schemas import INT, TEXT, schema_of

_COLUMN_METADATA_SCHEMA = schema_of(
    _column=INT, table_name=TEXT, column_name=TEXT, data_type=TEXT
)


def _unpivot_columns(
    rows: DataFrame, start_index: int, data_types: Sequence[DataType]
) -> DataFrame:
    """Unpivot to one row per value, with its ``_column`` index. Only the slot for its data type is populated."""
    stack_args = []
    typed_nulls = {data_type: F.lit(None).cast(data_type) for data_type in data_types}
    for index, field in enumerate(rows.schema, start_index):
        value = column(field.name)
        stack_args += [
            F.lit(index),
            value.isNull(),
            *(typed_nulls | {field.dataType: value}).values(),
        ]
    output_cols = [
        "_column",
        "_is_null",
        *(f"_slot_{index}" for index in range(len(data_types))),
    ]
    return rows.select(
        F.stack(F.lit(len(rows.columns)), *stack_args).alias(*output_cols)
    )


def column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``data_type`` and exact row, null and distinct non-null counts per table and column.

    All values are unpivoted and counted in one shuffle, which is keyed by value to avoid skew.
    """
    data_types = list(
        dict.fromkeys(
            field.dataType for rows in tables.values() for field in rows.schema
        )
    )
    metadata, unpivoted_dfs = [], []
    for table, rows in tables.items():
        unpivoted_dfs.append(_unpivot_columns(rows, len(metadata), data_types))
        metadata += [
            (index, table, *name_and_type)
            for index, name_and_type in enumerate(rows.dtypes, len(metadata))
        ]
    values = union_all(unpivoted_dfs)
    counts = (
        values.groupBy(*values.columns)
        .count()
        .groupBy("_column")
        .agg(
            F.expr("sum(count) as row_count"),
            F.expr("sum(if(_is_null, count, 0)) as null_count"),
            F.expr("count_if(not _is_null) as distinct_count"),
        )
    )
    metadata_df = literal_frame(counts.sparkSession, metadata, _COLUMN_METADATA_SCHEMA)
    # Safe to broadcast: the counts have at most one row per column.
    return (
        metadata_df.join(F.broadcast(counts), "_column", "left")
        .drop("_column")
        .fillna(0)
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's null statistics, exact distinct count (counting null as a value) and data type."""
    return column_counts({"profiled": rows}).selectExpr(
        "column_name",
        "null_count as missing_values",
        "cast(try_divide(100.0 * null_count, row_count) as decimal(5, 2)) as missing_percentage",
        "distinct_count + least(null_count, 1) as unique_values",
        "data_type",
    )


def approximate_column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts and approximate distinct count, without shuffling values."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("missing_values"),
            F.hll_sketch_estimate(distinct_sketch(column(name))).alias("approx_unique"),
        )
        for name in rows.columns
    ]
    return rows.agg(F.inline(F.array(*profiles)))


def duplicate_count(rows: DataFrame) -> DataFrame:
    """Return a one-row count of exact duplicates, excluding first occurrences and treating nulls as equal."""
    occurrence_counts = rows.groupBy(*map(column, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    return occurrence_counts.selectExpr(
        "coalesce(sum(_copies - 1), 0) as duplicate_rows"
    )


def sign_counts() -> list[Column]:
    """Return aggregate expressions that count negative and zero quantities and prices."""
    return [
        F.expr(f"count_if({name} {condition}) as {sign}_{name}")
        for name in ("quantity", "unitprice")
        for sign, condition in (("negative", "< 0"), ("zero", "= 0"))
    ]


def summary_measures() -> list[Column]:
    """Return aggregate expressions for the row count, sign counts, country count and date range of parsed lines."""
    return [
        F.count("*").alias("row_count"),
        *sign_counts(),
        F.count_distinct("country").alias("countries"),
        F.min("invoicedate").alias("first_sale"),
        F.max("invoicedate").alias("last_sale"),
    ]


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Aggregate ``lines`` into a single row of ``summary_measures``."""
    return lines.agg(*summary_measures())
