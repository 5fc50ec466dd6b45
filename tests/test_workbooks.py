"""Tests for landing Excel workbooks. The files are synthetic, and some are deliberately corrupt."""

from tests.support import create_df, collect_sorted_rows
from tests.workbooks import cell, inline, build_workbook
from tillhouse.plans.landing import land_workbooks
from tillhouse.schemas import REQUIRED_COLUMNS, STORED_TABLES

HEADER = "".join(inline(f"\xa0{name.upper()} ") for name in REQUIRED_COLUMNS)


def land_files(spark, tmp_path, **files: bytes):
    rows = [{"file_name": name, "content": content} for name, content in files.items()]
    return land_workbooks(
        create_df(spark, rows, STORED_TABLES["workbook_extracts"]), str(tmp_path)
    )


def test_converts_all_cell_types_to_strings(spark, tmp_path):
    expected_by_cell = {
        cell("0.84999999999999998"): "0.85",
        cell("1E2", 's="3"'): "100",
        cell("2e23"): "2" + "0" * 23,
        cell("-1.5e-7"): "-0.00000015",
        cell("44625.379861111112", 's="1"'): "2022-03-05 09:07:00",
        cell("44633.104166", 's="2"'): "2022-03-13 02:30:00",
        cell("44625.9999999", 's="2"'): "2022-03-06 00:00:00",
        cell(59, 's="2"'): "1900-02-28 00:00:00",
        cell("1e12", 's="2"'): "1000000000000",
        cell("2022-03-05T09:07:00.6", 't="d"'): "2022-03-05 09:07:01",
        cell(1, 't="b"'): "True",
        cell(1, 't="s" s="1"'): 'TIN, 7" TALL',
        cell(2, 't="s"'): None,
        cell("#N/A", 't="e"'): None,
        '<c t="str"><f>A1&amp;"x"</f><v> a &amp; b</v></c>': " a & b",
        "<c/>": None,
    }
    rows = [HEADER, *(cell_xml + cell(0) for cell_xml in expected_by_cell)]
    workbook_1904 = build_workbook(
        [HEADER, cell(1.5, 's="1"')], properties='date1904="1"'
    )
    lines = collect_sorted_rows(
        land_files(spark, tmp_path, a=build_workbook(rows), b=workbook_1904).lines,
        "file_name",
        "line_no",
        "invoiceno",
    )
    assert [text for *_, text in lines] == [
        *expected_by_cell.values(),
        "1904-01-02 12:00:00",
    ]


def test_parses_each_sheet_with_its_own_header(spark, tmp_path, caplog):
    extended_header = inline("Country") + inline("Till") + HEADER
    sales_sheet = [
        "",
        "<c/>",
        extended_header,
        inline("Veskar") + cell(3) + cell(7) + inline("second", "J4"),
        "",
        inline("note", "M6"),
    ]
    result = land_files(
        spark,
        tmp_path,
        book=build_workbook(
            [inline("Country")], sales_sheet, [], [HEADER, cell(8), cell(8)]
        ),
    )
    assert collect_sorted_rows(
        result.lines, "sheet_no", "line_no", "invoiceno", "country", "extra"
    ) == [
        (2, 4, "7", "Veskar", {"till": "3", "#10": "second"}),
        (2, 6, None, None, {"#13": "note"}),
        (4, 2, "8", None, {}),
        (4, 3, "8", None, {}),
    ]
    all_columns = ", ".join(sorted(REQUIRED_COLUMNS))
    rejected_sheets = [(1, all_columns.removeprefix("country, ")), (3, all_columns)]
    assert (
        collect_sorted_rows(result.files.filter("not accepted"), "sheet_no", "missing")
        == rejected_sheets
    )
    assert "unexpected columns, which are kept" in caplog.text


def test_rejects_entire_corrupt_file_without_affecting_others(spark, tmp_path):
    valid_sheet = [HEADER, cell(1)]
    corrupt_files = {
        "empty": b"",
        "text": b"locked for editing",
        "cut": build_workbook(valid_sheet)[:-40],
        "archive": build_workbook(valid_sheet, without="xl/workbook.xml"),
        "tab": build_workbook(
            valid_sheet, valid_sheet, without="xl/worksheets/sheet1.xml"
        ),
        "xml": build_workbook(valid_sheet, ["<c>"]),
        "string": build_workbook([*valid_sheet, cell(3, 't="s"')]),
    }
    result = land_files(
        spark, tmp_path, sound=build_workbook(valid_sheet), **corrupt_files
    )
    assert collect_sorted_rows(result.lines, "file_name") == [("sound",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unreadable"), "file_name"
    ) == [(name,) for name in sorted(corrupt_files)]
    assert result.refusal.startswith("7 files are unreadable")
    assert land_files(spark, tmp_path).lines.isEmpty()
