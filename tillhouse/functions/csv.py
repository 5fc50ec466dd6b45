"""Strict CSV line parsing.

Spark's CSV reader repairs malformed quoting on a best-effort basis. Such deliveries must be rejected
instead, because a repaired line may have values in the wrong columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field with inner quotes doubled, or an unquoted field without quotes or commas.
# Possessive quantifiers keep the regex engine from recursing on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(content: Column | str) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def first_line(content: Column | str) -> Column:
    """Return the first non-empty line, or null, without splitting the rest of the text."""
    return F.nullif(
        F.regexp_extract(content, r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1),
        F.lit(""),
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and unescape inner quotes in a field from ``split_fields``."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
