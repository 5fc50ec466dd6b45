"""Enforce the schema contract for source datasets."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.errors import MissingColumnsError
from tillhouse.operators.frames import column
from tillhouse.schemas import REQUIRED_COLUMNS, TEXT

log = logging.getLogger(__name__)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing inner whitespace with ``_``.

    If several columns normalize to the same name, the first is kept.
    """
    positions: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        positions.setdefault("_".join(name.lower().split()), position)
    if list(positions) == df.columns:
        return df
    indexed = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    return indexed.select(*(f"_{position}" for position in positions.values())).toDF(
        *positions
    )


def require_columns(
    present: Iterable[str], required: Iterable[str], dataset: str
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing them in sorted order."""
    missing = sorted(set(required).difference(present))
    if missing:
        raise MissingColumnsError(
            f"{dataset} lacks required columns: {', '.join(missing)}"
        )


def reorder_columns(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Move any ``leading_cols`` that exist to the front, followed by the remaining columns."""
    names = [name for name in leading_cols if name in df.columns]
    names += [name for name in df.columns if name not in leading_cols]
    return df.select(*map(column, names))


def conform_raw_schema(df: DataFrame) -> DataFrame:
    """Normalize raw column names and cast the required columns to strings.

    Missing columns raise an error. Unexpected columns are logged and kept.
    """
    df = normalize_headers(df)
    require_columns(df.columns, REQUIRED_COLUMNS, "The delivery")
    expected = ("run_id", *REQUIRED_COLUMNS)
    unexpected = sorted(set(df.columns).difference(expected))
    if unexpected:
        log.warning(
            "The delivery has unexpected columns, which are kept: %s",
            ", ".join(unexpected),
        )
    cols_to_cast = [
        field.name
        for field in df.schema
        if field.name in expected and field.dataType != TEXT
    ]
    return df.withColumns({name: df[name].cast(TEXT) for name in cols_to_cast})
