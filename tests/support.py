"""Helpers for building small test inputs and comparing results. All sales lines in the tests are synthetic."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import RAW_LINES, STAGED_LINES, STORED_TABLES, TEXT, schema_of


def parse_datetime(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def raw_line(**overrides) -> dict:
    """Build a raw line that passes every validation rule, then apply ``overrides``."""
    return {
        "run_id": "run-1",
        "invoiceno": "1001",
        "stockcode": "0042",
        "description": "BLUE MUG",
        "quantity": "2",
        "invoicedate": "2022-03-05 09:07:00",
        "unitprice": "1.50",
        "customerid": "77",
        "country": "Veskar",
        **overrides,
    }


def sale(
    timestamp: str = "2022-03-05 09:07", description: str = "Blue Mug", **overrides
) -> dict:
    """Build a typed sales line invoiced at ``timestamp``, then apply ``overrides``."""
    return {
        "invoiceno": "1001",
        "stockcode": "0042",
        "description": description,
        "quantity": 2,
        "unitprice": Decimal("1.50"),
        "invoicedate": parse_datetime(timestamp),
        "customerid": "77",
        "country": "Veskar",
        "arrived_at": parse_datetime(timestamp),
        **overrides,
    }


def version(
    product_key: int,
    start: str,
    end: str | None = None,
    description: str = "Blue Mug",
    **overrides,
) -> dict:
    """Build an SCD Type 2 product version, marked as current if ``end`` is None."""
    validity = {
        "effective_from": parse_datetime(start),
        "effective_to": parse_datetime(end),
        "is_current": end is None,
    }
    return {
        "product_key": product_key,
        "stockcode": "0042",
        "description": description,
        **validity,
        **overrides,
    }


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``rows``, ignoring fields not in ``schema`` and filling missing ones with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_raw_df(spark: SparkSession, *lines: Mapping) -> DataFrame:
    return create_df(spark, lines, RAW_LINES)


def create_sales_df(spark: SparkSession, *lines: Mapping) -> DataFrame:
    return create_df(spark, lines, STAGED_LINES)


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column expression to each string and return a mapping from input to result."""
    df = create_df(spark, [{"text": text} for text in texts], schema_of(text=TEXT))
    return dict(df.select("text", expression(df.text)).collect())


def write_rows(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every stored table to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name, schema in STORED_TABLES.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return tuple(map(repr, non_float_keys)), repr(row)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples with nulls first, selecting only ``columns`` if given."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that columns, types and rows match the DuckDB result, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
