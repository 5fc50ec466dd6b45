"""Helpers for building small ``.xlsx`` test files and reading the sample workbooks without Spark."""

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree.ElementTree import fromstring

import numpy as np

from tillhouse.schemas import REQUIRED_COLUMNS

_MAIN_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def build_workbook(
    *sheets: list[str], properties: str = "", without: str = ""
) -> bytes:
    """Build a workbook from sheets, each given as a list of rows of cell XML.

    Style 1 is a built-in datetime format, 2 is a custom date format and 3 is a currency format.
    """
    sheet_ids = range(len(sheets), 0, -1)
    sheets_xml = "".join(
        f'<sheet r:id="id{sheet_id}" state="hidden"/>' for sheet_id in sheet_ids
    )
    rels_xml = "".join(
        f'<Relationship Id="id{n}" Target="{"/xl/" * (n % 2)}worksheets/sheet{n}.xml"/>'
        for n in sheet_ids
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_NAMESPACE} xmlns:r="r"><workbookPr {properties}/>'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_NAMESPACE}><si><t>0042</t></si>"
        '<si><r><t>TIN, </t></r><r><t>7" TALL</t></r><rPh><t>ignored</t></rPh></si><si><t/></si></sst>',
        "xl/styles.xml": f'<styleSheet {_MAIN_NAMESPACE}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; a day&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    }
    for sheet_id, rows in zip(sheet_ids, sheets):
        rows_xml = "".join(
            f'<row r="{line_no}">{row}</row>'
            for line_no, row in enumerate(rows, 1)
            if row
        )
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = (
            f"<worksheet {_MAIN_NAMESPACE}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    parts.pop(without, None)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def inline(text: str, address: str = "") -> str:
    return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'


def cell(value: object, attributes: str = "") -> str:
    return f"<c {attributes}><v>{value}</v></c>"


def read_workbook_rows(content: bytes) -> Iterator[tuple]:
    """Yield the sheet number, row number and required fields for each data row in a sample workbook."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name[3:]: fromstring(archive.read(name))
        for name in archive.namelist()
        if name.startswith("xl/")
    }
    if "workbook.xml" not in parts:
        return
    format_codes = {
        num_fmt.get("numFmtId"): num_fmt.get("formatCode")
        for num_fmt in parts["styles.xml"].iterfind(".//{*}numFmt")
    }
    format_ids = [
        style.get("numFmtId") for style in parts["styles.xml"].find("{*}cellXfs")
    ]
    uses_1904_epoch = parts["workbook.xml"].find("{*}workbookPr").get("date1904") == "1"

    def parse_cell(element) -> str | None:
        cell_type = element.get("t", "n")
        raw_value = element.findtext("{*}v")
        format_id = format_ids[int(element.get("s", 0))]
        if cell_type in ("s", "inlineStr"):
            return "".join(
                (
                    parts["sharedStrings.xml"][int(raw_value)]
                    if cell_type == "s"
                    else element
                ).itertext()
            )
        if cell_type != "n" or not raw_value:
            return {"b": str(raw_value == "1"), "str": raw_value}.get(cell_type)
        if format_id == "22" or "yy" in format_codes.get(format_id, ""):
            return str(
                datetime(1899, 12, 30)
                + timedelta(1462 * uses_1904_epoch, round(float(raw_value) * 86400))
            )
        return np.format_float_positional(float(raw_value), trim="-")

    targets = {
        rel.get("Id"): rel.get("Target").removeprefix("/xl/")
        for rel in parts["_rels/workbook.xml.rels"]
    }
    for sheet_no, sheet in enumerate(parts["workbook.xml"].find("{*}sheets"), 1):
        (rel_id,), header = (
            attr_value for name, attr_value in sheet.items() if name.endswith("}id")
        ), {}
        for row in parts[targets[rel_id]].iterfind(".//{*}row"):
            cell_values = {
                re.sub(r"\d", "", element.get("r")): parse_cell(element)
                for element in row
                if parse_cell(element)
            }
            if not header:
                header = {
                    name.strip().lower(): column
                    for column, name in reversed(cell_values.items())
                }
            elif cell_values and header.keys() >= set(REQUIRED_COLUMNS):
                yield sheet_no, int(row.get("r")), *(
                    cell_values.get(header[name]) for name in REQUIRED_COLUMNS
                )
