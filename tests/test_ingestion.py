"""Tests for cleaning, quarantine and staging, using synthetic lines that include deliberately malformed ones."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_datetime,
    create_df,
    create_raw_df,
    raw_line,
    collect_sorted_rows,
    sale,
)
from tillhouse.errors import MissingColumnsError, MissingDataError
from tillhouse.operators import cleaning
from tillhouse.operators.columns import conform_raw_schema
from tillhouse.plans.ingestion import ingest, read_metrics
from tillhouse.plans.staging import refresh_staging_tables, read_staging
from tillhouse.schemas import CLEANED_LINES, COUNTRY_CODES


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="country, invoicedate$"):
        conform_raw_schema(create_raw_df(spark).drop("invoicedate", "country"))


def test_normalizes_column_names_and_keeps_first_duplicate(spark):
    raw_df = (
        create_raw_df(spark, raw_line())
        .withColumnRenamed("country", " Country\t")
        .withColumn("COUNTRY", F.lit("second"))
    )
    conformed_df = conform_raw_schema(
        raw_df.withColumn("quantity", F.lit(6)).withColumn("Till  No.", F.lit(1))
    )
    assert conformed_df.columns[-2:] == ["country", "till_no."]
    assert collect_sorted_rows(conformed_df, "country", "quantity") == [("Veskar", "6")]


def test_deduplicates_after_normalization_and_preserves_extra_columns(
    spark, tmp_path, caplog
):
    country_codes_df = create_df(
        spark,
        [{"alpha2": "XB", "alpha3": "XXB", "country_name": "Isle of Veskar"}],
        COUNTRY_CODES,
    )
    format_variants = {
        "description": "blue \t mug",
        "quantity": "2.0",
        "invoicedate": "3/5/2022 9:07",
        "customerid": "077",
    }
    raw_df = create_raw_df(
        spark, raw_line(country="xb"), raw_line(country=" XXB", **format_variants)
    )
    result = ingest(
        raw_df.select(F.lit(" 3 ").alias("Till.No"), "*").drop("run_id"),
        country_codes_df,
        str(tmp_path),
        run_id="job",
    )
    assert result.cleaned.columns == [*CLEANED_LINES.names, "till.no"]
    expected_row = (
        "1001",
        "0042",
        "Blue Mug",
        2,
        Decimal("1.5"),
        parse_datetime("2022-03-05 09:07"),
        "77",
        "Isle Of Veskar",
        "3",
    )
    assert collect_sorted_rows(result.cleaned) == [expected_row]
    assert "unexpected columns, which are kept: till.no" in caplog.text
    assert set(
        collect_sorted_rows(read_metrics(spark, str(tmp_path)), "run_id", "status")
    ) == {("job", "PASS")}


def test_quarantine_preserves_raw_values_and_is_overwritten_each_run(spark, tmp_path):
    malformed_line = raw_line(quantity="six", unitprice=None)
    raw_df = create_raw_df(
        spark,
        raw_line(quantity="-1"),
        malformed_line,
        malformed_line,
        malformed_line | {"country": "UNSPECIFIED"},
    )
    result = ingest(raw_df, None, str(tmp_path))
    assert collect_sorted_rows(result.cleaned, "quantity") == [(-1,)]
    rejected = collect_sorted_rows(
        result.quarantined, "quantity", "delivered.quantity", "reasons"
    )
    assert rejected == [(None, "six", "quantity,unitprice")] * 2

    ingest(create_raw_df(spark, raw_line()), None, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/quarantine").isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/cleaned"), "quantity"
    ) == [(2,)]


def test_duplicate_detection_compares_all_business_columns(spark):
    swapped_value_lines = [
        raw_line(customerid="7", country=None),
        raw_line(customerid=None, country="7"),
    ]
    raw_df = create_raw_df(
        spark, *swapped_value_lines, raw_line(), raw_line(), raw_line(run_id="run-2")
    )
    assert collect_sorted_rows(
        cleaning.find_duplicate_lines(raw_df), "customerid", "copies", "extracts"
    ) == [("77", 3, 2)]


def test_staging_keeps_only_valid_product_sales(spark, tmp_path):
    lines = [
        sale(
            invoiceno="half to even",
            quantity=Decimal("2.5"),
            unitprice=Decimal("1.005"),
            country=" ",
        ),
        sale(invoiceno="not described", description="N/A", quantity=Decimal("3.5")),
        sale(invoiceno="rounds to none", quantity=Decimal("0.5")),
        sale(invoiceno="free", unitprice=Decimal("0.004")),
        sale(invoiceno="bar code", quantity=Decimal(5012345678900)),
        sale(invoiceno="service", description="Postage"),
        sale(invoiceno="blank", description=""),
        sale("2022-01-01 23:59", invoiceno="C1001"),
    ]
    staging = refresh_staging_tables(
        create_df(spark, lines, CLEANED_LINES), str(tmp_path)
    )
    assert collect_sorted_rows(
        staging.sales, "invoiceno", "quantity", "line_amount", "country"
    ) == [
        ("half to even", 2, Decimal("2.02"), "Unknown"),
        ("not described", 4, Decimal("6.00"), "Veskar"),
    ]
    assert staging.typed.count() == len(lines)
    assert collect_sorted_rows(staging.calendar)[0] == (
        date(2022, 1, 1),
        23,
        2022,
        1,
        1,
        "January",
        52,
        1,
        "Saturday",
    )

    refresh_staging_tables(create_df(spark, [], CLEANED_LINES), str(tmp_path))
    assert all(
        table.isEmpty() for table in vars(read_staging(spark, str(tmp_path))).values()
    )


def test_read_staging_raises_after_interrupted_refresh(spark, tmp_path):
    cleaned_df = create_df(spark, [sale()], CLEANED_LINES)
    refresh_staging_tables(cleaned_df, str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        refresh_staging_tables(
            cleaned_df.repartition(2).withColumn(
                "stockcode", F.raise_error("disk full").cast("string")
            ),
            str(tmp_path),
        )
    with pytest.raises(MissingDataError):
        read_staging(spark, str(tmp_path))
