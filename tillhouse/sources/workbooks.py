"""Parse ``.xlsx`` archives into flat records, the only step in reading them that Spark has no built-in for.

The records are not interpreted here. Each cell's sheet, shared string and date format are resolved
later by joining these records; see ``operators.workbooks``.
"""

import io
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import reduce
from itertools import batched
from xml.etree.ElementTree import Element, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import INT, TEXT, schema_of
from tillhouse.session import ship_package

RECORD_SCHEMA = schema_of(
    file_name=TEXT,
    part=TEXT,
    kind=TEXT,
    line_no=INT,
    place=INT,
    type=TEXT,
    ref=TEXT,
    text=TEXT,
)

_RECORDS_PER_BATCH = 20_000
# Maximum number of rows and columns in an XLSX worksheet.
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse rows of ``file_name`` and binary ``content`` into records. A corrupt file ends with an ``error`` record."""
    ship_package(files_df.sparkSession)
    return files_df.select("file_name", "content").mapInArrow(
        _parse_workbook_batches, RECORD_SCHEMA
    )


def _parse_workbook_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for file in batch.to_pylist()
        for record in _parse_workbook_file(**file)
    )
    for chunk in batched(records, _RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(to_arrow_schema(RECORD_SCHEMA)))
        )


def _parse_workbook_file(file_name: str, content: bytes | None) -> Iterator[dict]:
    yield {"file_name": file_name, "kind": "file"}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for part in dict.fromkeys(archive.namelist()):
            if part.startswith("xl/") and part.endswith((".xml", "/workbook.xml.rels")):
                for record in _parse_xml_part(archive.open(part)):
                    yield {"file_name": file_name, "part": part, **record}
    except MemoryError:
        raise
    # A corrupt file can raise many exception types from zip, zlib and XML parsing, and must not fail other files.
    except Exception as error:
        yield {
            "file_name": file_name,
            "kind": "error",
            "text": f"{type(error).__name__}: {error}",
        }


def _parse_xml_part(xml: io.IOBase) -> Iterator[dict]:
    yield {"kind": "part"}
    tag_counts, line_no = Counter(), 0
    for _, element in iterparse(xml):
        tag = element.tag.rpartition("}")[2]
        get_attr = element.get
        match tag:
            case "row":
                line_no = int(get_attr("r", line_no + 1))
                yield from _parse_cells(element, line_no)
            case "si":
                yield {
                    "kind": "string",
                    "place": tag_counts[tag],
                    "text": _extract_text(element),
                }
            case "sheet":
                relationship_id = next(
                    (value for name, value in element.items() if name.endswith("}id")),
                    None,
                )
                yield {
                    "kind": "sheet",
                    "place": tag_counts[tag] + 1,
                    "ref": relationship_id,
                }
            case "Relationship":
                yield {
                    "kind": "link",
                    "ref": get_attr("Id"),
                    "text": get_attr("Target"),
                }
            case "workbookPr":
                yield {"kind": "calendar", "text": get_attr("date1904")}
            case "numFmts":
                yield from (
                    {
                        "kind": "format",
                        "ref": e.get("numFmtId"),
                        "text": e.get("formatCode"),
                    }
                    for e in element
                )
            case "cellXfs":
                yield from (
                    {"kind": "style", "place": i, "ref": e.get("numFmtId")}
                    for i, e in enumerate(element)
                )
            case _:
                continue
        tag_counts[tag] += 1
        element.clear()


def _parse_cells(row: Element, line_no: int) -> Iterator[dict]:
    column_no = 0
    namespace = row.tag.removesuffix("row")
    for cell in row.findall(f"{namespace}c"):
        column_letters = cell.get("r", "").rstrip("0123456789")
        column_no = (
            reduce(
                lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1,
                column_letters,
                0,
            )
            or column_no + 1
        )
        if not (0 < line_no <= _LAST_ROW and 0 < column_no <= _LAST_COLUMN):
            raise ValueError(
                f"row {line_no}, column {column_no} lies outside the sheet"
            )
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        elif cell_type == "n" and text:
            # Format in Python because Java 17 does not always produce the shortest representation of a double.
            text = format(Decimal(repr(float(text))).normalize(), "f")
        if text:
            style = cell.get("s", "0")
            yield {
                "kind": "cell",
                "line_no": line_no,
                "place": column_no,
                "type": cell_type,
                "ref": style,
                "text": text,
            }


def _extract_text(item: Element) -> str:
    return "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )
