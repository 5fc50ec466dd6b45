"""Tests for reading sales sources in each format, using synthetic and deliberately malformed files."""

import json

import pytest

from tests.support import create_raw_df, raw_line, collect_sorted_rows
from tests.workbooks import inline, build_workbook
from tillhouse.errors import MissingColumnsError, MissingDataError, SettingsError
from tillhouse.plans.ingestion import ingest
from tillhouse.plans.landing import land_delivery, land_extracts
from tillhouse.schemas import REQUIRED_COLUMNS
from tillhouse.sources.deliveries import Delivery, read_extracts

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
LINE = '1001,0042,"TIN, 7"" TALL",2,2022-03-05 09:07:00,1.50,,Veskar'
FIELDS = (
    "1001",
    "0042",
    'TIN, 7" TALL',
    "2",
    "2022-03-05 09:07:00",
    "1.50",
    None,
    "Veskar",
)


@pytest.mark.parametrize(
    "file_format", ["parquet", "orc", "csv", "json", "csv-extracts", "xlsx"]
)
def test_all_formats_produce_same_raw_line(spark, tmp_path, file_format):
    source_dir = tmp_path / "delivered"
    record = dict(zip(HEADER.split(","), FIELDS))
    source_dir.mkdir()
    if file_format == "xlsx":
        cells = '<c><v>1001</v></c><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>2</v></c>'
        cells += f'<c s="1"><v>44625.379861111112</v></c>{inline("1.50")}{inline("Veskar", "H3")}'
        (source_dir / "sales.xlsx").write_bytes(
            build_workbook(["".join(map(inline, record)), '<c s="1"/>', cells])
        )
    elif file_format == "json":
        (source_dir / "sales.json").write_text(json.dumps(record | {"Quantity": 2}))
    elif file_format.startswith("csv"):
        (source_dir / "sales.csv").write_text(
            f"{HEADER}\r\n{LINE}\r\n", encoding="utf-8-sig"
        )
    else:
        raw_df = create_raw_df(
            spark, raw_line(**dict(zip(REQUIRED_COLUMNS, FIELDS)))
        ).drop("run_id")
        raw_df.toDF(*record).write.save(str(source_dir), file_format, "append")
    landed_df = land_delivery(
        spark, Delivery(str(source_dir), file_format), f"{tmp_path}/landing"
    )
    assert collect_sorted_rows(landed_df, *REQUIRED_COLUMNS) == [FIELDS]


def test_csv_lines_with_wrong_field_count_are_quarantined_and_counted(
    spark, tmp_path, caplog
):
    malformed = [
        "1,A,MUG,2",
        "1,A,MUG,2,2022-03-05 09:07:00,1,250.00,77,France",
        f"{LINE}, Republic of",
    ]
    (tmp_path / "sales.csv").write_text("\n".join([HEADER, *malformed, LINE]))
    landed_df = land_delivery(
        spark, Delivery(f"{tmp_path}/sales.csv", "csv"), f"{tmp_path}/landing"
    )
    assert collect_sorted_rows(landed_df) == [FIELDS]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/landing/malformed")) == [
        (line,) for line in malformed
    ]
    assert "Skipped 3 lines" in caplog.text


@pytest.fixture
def extracts(tmp_path):
    files = {
        "plain.csv": f'{HEADER}\n{LINE}\n\n1002,7" tin\n{LINE},surplus\n{LINE}\n',
        "shop/extended.csv": f"Till No,{HEADER}\n3,{LINE}",
        "short.csv": "InvoiceNo,StockCode,Description,Quantity,UnitPrice,CustomerID\n1,2,3,4,5,6",
        "notes.txt": "not an extract",
    }
    (tmp_path / "delivered/shop").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "delivered" / name).write_text(content)
    return Delivery(f"{tmp_path}/delivered", "csv-extracts")


def test_landing_reports_skipped_lines_and_rejected_files(
    spark, tmp_path, extracts, caplog
):
    result = land_extracts(read_extracts(spark, extracts), f"{tmp_path}/landing")
    assert (result.landed_lines, result.skipped_lines, result.files.count()) == (
        3,
        2,
        3,
    )
    assert result.refusal.endswith("short.csv (country, invoicedate)")
    assert "extended.csv (till_no)" in caplog.text
    assert collect_sorted_rows(result.lines, "line_no", "extra.till_no") == [
        (2, None),
        (2, "3"),
        (5, None),
    ]


def test_each_landed_file_is_ingested_as_one_extract(spark, tmp_path, extracts):
    result = ingest(
        land_delivery(spark, extracts, f"{tmp_path}/landing"),
        None,
        f"{tmp_path}/ingestion",
    )
    extract_names = [
        run_id.rpartition("/")[2]
        for (run_id,) in collect_sorted_rows(result.decisions, "run_id")
    ]
    assert extract_names == ["plain.csv", "extended.csv"]
    assert collect_sorted_rows(result.cleaned, "extra.till_no") == [(None,), ("3",)]


def test_invalid_sources_raise_specific_errors(spark, tmp_path, extracts):
    missing_columns_path = f"{extracts.path}/short.csv"
    landing_dir = f"{tmp_path}/landing"
    strict_by_source = {
        extracts: True,
        Delivery(missing_columns_path, "csv-extracts"): False,
        Delivery(missing_columns_path, "csv"): False,
    }
    for source, strict in strict_by_source.items():
        with pytest.raises(MissingColumnsError, match="country, invoicedate"):
            land_delivery(spark, source, landing_dir, strict=strict)
    with pytest.raises(MissingDataError):
        land_delivery(spark, Delivery(f"{tmp_path}/nowhere"), landing_dir)
    with pytest.raises(SettingsError):
        Delivery(missing_columns_path, "fax")
