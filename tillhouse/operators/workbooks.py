"""Parse flattened workbook records into sales lines, using each sheet's own header row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import header_name
from tillhouse.schemas import REQUIRED_COLUMNS

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = (*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59))
# Matches the literal and layout tokens of a format code: quoted text, colours, conditions, escapes and padding.
_FORMAT_LITERAL_PATTERN = r'"[^"]*"|\[(?![hHmMsS]+\])[^\]]*\]|[\\_*].|(?i:general)'
_SHEET_KEYS = ["file_name", "sheet_no"]


def _collect_by_kind(kind: str, value: Column | str) -> Column:
    return F.collect_list(
        F.when(F.col("kind") == kind, F.col(value) if isinstance(value, str) else value)
    )


def extract_workbook_metadata(records: DataFrame) -> DataFrame:
    """Return each file's ``sheets``, ``date_styles`` and date system, plus an ``error`` if the file is unreadable."""
    is_date_format = F.regexp_replace("text", _FORMAT_LITERAL_PATTERN, "").rlike(
        "(?i)[ymdhs]"
    )
    date_formats = F.concat(
        _collect_by_kind("format", F.when(is_date_format, F.col("ref"))),
        F.lit([*map(str, _DATE_FORMAT_IDS)]),
    )
    target_part = F.expr(
        "if(startswith(text, '/'), substring(text, 2), concat('xl/', text)) as part"
    )
    workbooks = records.groupBy("file_name").agg(
        _collect_by_kind("sheet", F.struct("place", "ref")).alias("tabs"),
        _collect_by_kind("link", F.struct("ref", target_part)).alias("links"),
        _collect_by_kind("part", "part").alias("parts"),
        _collect_by_kind("style", F.struct("place", "ref")).alias("styles"),
        date_formats.alias("dated"),
        F.expr(
            "count_if(kind = 'calendar' and text in ('1', 'true')) > 0 as from_1904"
        ),
        F.expr("max(if(kind = 'error', text, null)) as damage"),
        F.expr(
            "count_if(type = 's' and not coalesce(try_cast(text as int) >= 0, false)) as bad_pointers"
        ),
        F.expr(
            "max(if(type = 's', try_cast(text as int), null)) >= count_if(kind = 'string') as lacks_strings"
        ),
    )
    linked_part_sql = "get(filter(links, link -> link.ref = tab.ref), 0).part"
    sheets_sql = f"transform(tabs, tab -> named_struct('sheet_no', tab.place, 'part', {linked_part_sql}))"
    return workbooks.withColumn("sheets", F.expr(sheets_sql)).selectExpr(
        "file_name",
        "sheets",
        "filter(styles, style -> array_contains(dated, style.ref)).place as date_styles",
        "from_1904",
        """case when damage is not null then damage
                when size(sheets) = 0 then 'The archive holds no workbook'
                when size(array_except(sheets.part, parts)) > 0 then 'A sheet is missing from the archive'
                when bad_pointers > 0 or lacks_strings then 'A shared string is missing' end as error""",
    )


def _explode_sheets(workbooks: DataFrame) -> DataFrame:
    return workbooks.filter("error is null").select(
        "file_name", "date_styles", "from_1904", F.inline("sheets")
    )


def _serial_date_to_text() -> Column:
    """Convert an Excel serial date to a timestamp string, to the nearest second; null outside years 1 to 9999."""
    days = F.col("text").try_cast("double")
    # The 1900 date system includes the nonexistent 29 February 1900, so earlier dates need a one-day offset.
    epoch_offset = (
        F.when(F.col("from_1904"), 1462).when((days >= 1) & (days < 60), 1).otherwise(0)
    )
    seconds = F.floor(days * 86400 + 0.5) + epoch_offset * 86400
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.expr("timestamp_ntz'1899-12-30 00:00:00'")
    )
    return F.when(
        (days + epoch_offset).between(-693_593, 2_958_465.99999),
        timestamp.cast("string"),
    )


def build_sheet_rows(records: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the non-empty rows of readable files, with ``cells`` mapping column number to cell text."""
    shared_strings = records.filter("kind = 'string'").selectExpr(
        "file_name", "place as string_no", "text as shared"
    )
    cells = (
        records.filter("kind = 'cell'")
        .join(_explode_sheets(workbooks), ["file_name", "part"])
        .withColumn(
            "string_no", F.expr("if(type = 's', try_cast(text as int), -line_no)")
        )
        .join(shared_strings, ["file_name", "string_no"], "left")
    )
    cell_type, text = F.col("type"), F.col("text")
    iso_date_text = F.expr(
        "left(string(try_cast(text as timestamp_ntz) + interval 0.5 seconds), 19)"
    )
    is_serial_date = (cell_type == "n") & F.array_contains(
        "date_styles", F.col("ref").try_cast("int")
    )
    value = (
        F.when(cell_type == "s", F.col("shared"))
        .when(
            cell_type == "b", F.when(text.isin("1", "true"), "True").otherwise("False")
        )
        .when(cell_type == "d", F.coalesce(iso_date_text, text))
        .when(is_serial_date, F.coalesce(_serial_date_to_text(), text))
        .when(cell_type != "e", text)
    )
    non_empty_cells = cells.select(
        *_SHEET_KEYS, "line_no", "place", value.alias("value")
    ).filter("value != ''")
    rows = non_empty_cells.groupBy(*_SHEET_KEYS, "line_no").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("all")
    )
    # Deduplicate by column number, since a faulty writer may emit the same cell twice.
    deduplicated_cells_sql = "filter(all, (cell, index) -> cell.place is distinct from get(all, index - 1).place)"
    return rows.selectExpr(
        *_SHEET_KEYS, "line_no", f"map_from_entries({deduplicated_cells_sql}) as cells"
    )


def check_sheets(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Validate each sheet's header and return it with ``accepted`` and the ``missing`` and ``unexpected`` columns."""
    header_aggs = (
        F.min("line_no").alias("header_no"),
        F.min_by("cells", "line_no").alias("header"),
    )
    headers = rows.groupBy(*_SHEET_KEYS).agg(*header_aggs)
    column_names = F.coalesce(
        F.transform(F.map_values("header"), lambda name: header_name(name)), F.array()
    )
    required = F.lit(list(REQUIRED_COLUMNS))
    missing = F.array_except(required, "names")
    unexpected = F.array_remove(F.array_except("names", required), "")
    sheet_headers = (
        _explode_sheets(workbooks)
        .join(headers, _SHEET_KEYS, "left")
        .withColumn("names", column_names)
    )
    return sheet_headers.select(
        *_SHEET_KEYS,
        (F.size(missing) == 0).alias("accepted"),
        F.array_join(F.sort_array(missing), ", ").alias("missing"),
        F.array_join(F.sort_array(unexpected), ", ").alias("unexpected"),
        "header_no",
        "names",
        F.map_keys("header").alias("places"),
    )


def parse_sheet_lines(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the data rows of the accepted sheets, with the required columns as strings.

    ``extra`` holds all other values, keyed by header, or by ``#N`` for column N if its header is missing or duplicated.
    """

    def find_column_number(name: Column | str) -> Column:
        return F.get("places", (F.array_position("names", name) - 1).cast("int"))

    def get_extra_key(column_no: Column, _: Column) -> Column:
        name = F.get("names", (F.array_position("places", column_no) - 1).cast("int"))
        is_usable = (
            (name != "")
            & ~name.startswith("#")
            & (find_column_number(name) == column_no)
        )
        return F.when(is_usable, name).otherwise(F.concat(F.lit("#"), column_no))

    accepted_sheets = sheets.filter("accepted").withColumn(
        "required", F.array(*map(find_column_number, REQUIRED_COLUMNS))
    )
    extra_cells = F.map_filter(
        "cells", lambda column_no, _: ~F.array_contains("required", column_no)
    )
    fields = (
        F.try_element_at("cells", F.col("required")[i]).alias(name)
        for i, name in enumerate(REQUIRED_COLUMNS)
    )
    data_rows = rows.join(accepted_sheets, _SHEET_KEYS).filter("line_no > header_no")
    return data_rows.select(
        *_SHEET_KEYS,
        "line_no",
        *fields,
        F.transform_keys(extra_cells, get_extra_key).alias("extra"),
    )
