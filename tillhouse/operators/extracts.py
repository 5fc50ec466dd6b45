"""Parse source CSV files, given as rows of ``file_name`` and ``content``, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv import first_line, split_fields, split_lines, unquote
from tillhouse.functions.text import header_name
from tillhouse.operators.frames import spread, with_columns_evaluated_once
from tillhouse.schemas import INT, REQUIRED_COLUMNS


def _with_header(extracts: DataFrame) -> DataFrame:
    """Add header ``_names`` (empty if absent or malformed) and the ``_missing`` and ``_unexpected`` column lists."""
    names = F.transform(
        split_fields(F.col("_header")), lambda field: header_name(unquote(field))
    )
    parsed = with_columns_evaluated_once(
        extracts.withColumn("_header", first_line("content")),
        {"_names": F.coalesce(names, F.array())},
    )
    required = F.lit(list(REQUIRED_COLUMNS))
    return parsed.withColumns(
        {
            "_missing": F.sort_array(F.array_except(required, "_names")),
            "_unexpected": F.sort_array(F.array_except("_names", required)),
        }
    )


def check_headers(extracts: DataFrame) -> DataFrame:
    """Report each file's ``accepted`` flag, ``missing`` and ``unexpected`` columns and ``data_lines`` count."""
    return _with_header(extracts).select(
        "file_name",
        F.expr("size(_missing) = 0 as accepted"),
        F.array_join("_missing", ", ").alias("missing"),
        F.array_join("_unexpected", ", ").alias("unexpected"),
        F.greatest(F.size(split_lines("content")) - 1, F.lit(0)).alias("data_lines"),
    )


def _column_index(name: Column | str) -> Column:
    return (F.array_position("_names", name) - 1).cast(INT)


def _value_at(position: Column) -> Column:
    field = F.get("_fields", position)
    return F.when(~field.isin("", '""'), unquote(field))


def parse_extracts(extracts: DataFrame) -> DataFrame:
    """Parse the data lines of accepted files into string columns, with a ``line_no`` (the header is line 1).

    ``extra`` maps unexpected columns to their values. Lines with malformed quoting or the wrong
    number of fields are dropped, because their values may be in the wrong columns.
    """
    layout = F.struct(
        *(_column_index(name).alias(name) for name in REQUIRED_COLUMNS),
        F.map_from_arrays(
            "_unexpected", F.transform("_unexpected", _column_index)
        ).alias("extra"),
        F.size("_names").alias("width"),
    )
    lines = (
        _with_header(extracts)
        .filter("size(_missing) = 0")
        .withColumn("_layout", layout)
        .select(
            "file_name",
            "_layout",
            F.posexplode(split_lines("content")).alias("_index", "_line"),
        )
        .filter("_index > 0")
    )
    return (
        with_columns_evaluated_once(
            spread(lines), {"_fields": split_fields(F.col("_line"))}
        )
        .filter("array_size(_fields) = _layout.width")
        .select(
            "file_name",
            F.expr("_index + 1 as line_no"),
            *(
                _value_at(F.col("_layout")[name]).alias(name)
                for name in REQUIRED_COLUMNS
            ),
            F.transform_values(
                "_layout.extra", lambda _, position: _value_at(position)
            ).alias("extra"),
        )
    )
