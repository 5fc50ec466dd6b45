"""Tests for successive warehouse loads: reruns, late-arriving data, failures and restarts."""

import re
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    parse_datetime,
    collect_sorted_rows,
    sale,
    create_sales_df,
    version,
    write_data_folder,
    write_rows,
)
from tillhouse.errors import (
    HistoryError,
    MissingColumnsError,
    MissingDataError,
    ValidationError,
)
from tillhouse.operators.facts import denormalize_facts
from tillhouse.operators.integrity import constraint_checks
from tillhouse.plans import backfill, drills, recovery, star
from tillhouse.plans.loading import load
from tillhouse.queries import loads
from tillhouse.schemas import DIM_PRODUCT, DIMENSION_KEYS, STAR_TABLES
from tillhouse.sources.exports import read_export
from tillhouse.sources.warehouse import Warehouse, row_count

JANUARY = sale("2022-01-10", "Mug", invoiceno="january")
MARCH = sale("2022-03-10", "Mug", invoiceno="march")
MAY = sale("2022-05-10", "Cup", invoiceno="may", customerid="N/A", country="Quenmark")


@pytest.fixture
def warehouse(spark, tmp_path):
    # Spark returns this path URL-encoded, which must not break the warehouse's file listing.
    return Warehouse(spark, f"{tmp_path}/ware house 100%")


def run(warehouse, *lines, mode="full", **options):
    return load(warehouse, create_sales_df(warehouse.spark, *lines), mode, **options)


def collect_star_tables(warehouse):
    snapshot = warehouse.published()
    return {table: collect_sorted_rows(snapshot[table]) for table in STAR_TABLES}


def collect_fact_descriptions(warehouse):
    return collect_sorted_rows(
        denormalize_facts(warehouse.published()), "invoiceno", "description"
    )


def test_loads_insert_only_new_rows_and_preserve_surrogate_keys(
    spark, warehouse, tmp_path
):
    export_dir = f"{tmp_path}/export"
    first_run = run(
        warehouse,
        JANUARY,
        JANUARY | {"quantity": 9},
        MARCH,
        mode="incremental",
        export_folder=export_dir,
    )
    assert (first_run.watermark_start, first_run.watermark_end) == (
        None,
        parse_datetime("2022-03-10"),
    )
    before = collect_star_tables(warehouse)
    assert collect_sorted_rows(
        warehouse.published()["fact_sales"], "quantity", "line_amount"
    ) == [(2, 3), (9, Decimal("13.5"))]

    run(warehouse, JANUARY, MARCH, export_folder=export_dir)
    assert collect_star_tables(warehouse) == before

    run(warehouse, JANUARY, MARCH, MAY, mode="incremental", export_folder=export_dir)
    after = collect_star_tables(warehouse)
    snapshot = warehouse.published()
    assert collect_fact_descriptions(warehouse) == [
        ("january", "Mug"),
        ("march", "Mug"),
        ("may", "Cup"),
    ]
    assert constraint_checks(snapshot).filter("violations > 0").isEmpty()
    for table, schema in STAR_TABLES.items():
        assert [row[:3] for row in after[table][:-1]] == [
            row[:3] for row in before[table]
        ]
        assert row_count(snapshot, table) == len(after[table])
        assert (
            collect_sorted_rows(read_export(spark, export_dir, table, schema))
            == after[table]
        )


def test_sales_at_or_before_watermark_are_skipped_until_full_load(warehouse):
    with_late_sales = [
        JANUARY,
        MARCH,
        MARCH | {"invoiceno": "same minute"},
        sale("2022-02-10", "Mug", invoiceno="february"),
    ]
    run(warehouse, JANUARY, MARCH)
    assert run(
        warehouse, *with_late_sales, mode="incremental"
    ).watermark_end == parse_datetime("2022-03-10")
    snapshot = warehouse.published()
    assert [
        row_count(snapshot, table)
        for table in ("fact_sales", "dim_invoice", "dim_date")
    ] == [2, 2, 3]
    run(warehouse, *with_late_sales)
    assert len(collect_fact_descriptions(warehouse)) == 4


def test_late_product_rename_rewrites_only_affected_fact_files(warehouse):
    run(warehouse, JANUARY)
    (january_file,) = warehouse.published()["fact_sales"].inputFiles()
    run(warehouse, JANUARY, MARCH, mode="incremental")
    run(
        warehouse,
        JANUARY,
        MARCH,
        sale("2022-02-10", "Typo", invoiceno="late"),
        mode="incremental",
    )
    snapshot = warehouse.published()
    fact_versions = collect_sorted_rows(
        denormalize_facts(snapshot), "sales_key", "description", "effective_from"
    )
    assert [row[1:] for row in fact_versions] == [
        ("Mug", parse_datetime("2022-01-10")),
        ("Mug", parse_datetime("2022-03-10")),
    ]
    assert january_file in snapshot["fact_sales"].inputFiles()


def test_late_product_rename_preserves_earlier_fact_and_export_partitions(
    spark, warehouse, tmp_path
):
    days = [
        f"{year}-{month:02}-{day}"
        for year in (2022, 2023)
        for month in range(1, 13)
        for day in (10, 20)
    ]
    lines = [
        sale(day, "Mug", invoiceno=day, stockcode=code)
        for day in days
        for code in ("0042", "0043")
    ]
    export_dir = tmp_path / "export"

    def list_fact_files():
        return {
            *warehouse.published()["fact_sales"].inputFiles(),
            *map(str, export_dir.glob("fact_sales/*/*.csv")),
        }

    run(warehouse, *lines, export_folder=str(export_dir))
    files_before = list_fact_files()
    run(
        warehouse,
        *lines,
        sale("2023-12-15", "Typo"),
        sale("2024-01-05", "Mug"),
        export_folder=str(export_dir),
    )
    assert len(files_before) == 2 * 24
    assert [
        re.findall(r"sale_month=(\d+)", file)
        for file in files_before - list_fact_files()
    ] == [["202312"]] * 2
    snapshot = warehouse.published()
    assert (
        denormalize_facts(snapshot)
        .filter("effective_from = timestamp_ntz'2023-12-20 00:00:00'")
        .count()
        == 2
    )
    for table, schema in STAR_TABLES.items():
        assert collect_sorted_rows(
            read_export(spark, str(export_dir), table, schema)
        ) == collect_sorted_rows(snapshot[table])


def test_rewrite_that_duplicates_facts_is_not_published(warehouse, monkeypatch):
    run(warehouse, JANUARY, MARCH)
    before = collect_star_tables(warehouse)
    original_repoint = star.repoint
    monkeypatch.setattr(
        star,
        "repoint",
        lambda facts, **kwargs: original_repoint(facts.union(facts), **kwargs),
    )
    with pytest.raises(ValidationError, match="wrote 2 facts in place of 1"):
        run(warehouse, JANUARY, MARCH, sale("2022-02-10", "Typo"))
    assert collect_star_tables(warehouse) == before


def test_failed_load_saves_all_blocking_products(spark, warehouse):
    products = [{"stockcode": f"{number:04}"} for number in range(25)]
    run(warehouse, *(line | product for line in (JANUARY, MAY) for product in products))
    with pytest.raises(HistoryError) as exc_info:
        run(warehouse, *(JANUARY | product for product in products))
    (path,) = re.findall(
        r"All 25 products at fault are listed in (.*) \(", str(exc_info.value)
    )
    assert path.startswith(warehouse.folder) and spark.read.parquet(path).count() == 25


def test_rename_drill_raises_when_verification_fails(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_verification(*tables, verify=drills.changes.verify_changes):
        return verify(*tables).withColumn("passed", F.lit(False))

    monkeypatch.setattr(drills.changes, "verify_changes", fail_verification)
    with pytest.raises(ValidationError, match="failed its verification"):
        drills.run_rename_drill(
            warehouse, create_sales_df(spark, JANUARY), f"{tmp_path}/drill"
        )


def test_source_missing_a_product_version_is_rejected(warehouse):
    run(warehouse, JANUARY, MAY)
    before = collect_star_tables(warehouse)
    with pytest.raises(
        HistoryError, match="many_current=1, not_one_current=1, overlap=1.*: 0042"
    ) as exc_info:
        run(warehouse, JANUARY, MARCH, run_id="restored")
    assert collect_sorted_rows(
        exc_info.value.blockers, "stockcode", "leftover_versions"
    ) == [("0042", 1)]
    assert collect_star_tables(warehouse) == before
    run_log_df = warehouse.run_log().entries().filter("run_id = 'restored'")
    assert collect_sorted_rows(
        run_log_df, "status", "watermark_end", "error_message"
    ) == [("FAILED", None, str(exc_info.value))]


def test_pruning_removes_stale_versions_without_orphaning_facts(warehouse):
    run(
        warehouse,
        JANUARY,
        MAY,
        sale("2022-02-01", "Jug", invoiceno="retired", stockcode="0007"),
    )
    with pytest.raises(ValidationError, match="orphan_product=1"):
        run(warehouse, MAY, prune_versions=True)
    restored_df = create_sales_df(warehouse.spark, JANUARY)
    assert collect_sorted_rows(
        recovery.reload_or_get_blockers(warehouse, restored_df)
    ) == [("0042", 2, 1, 1, 0)]
    assert collect_sorted_rows(
        recovery.reload_and_prune(warehouse, restored_df), "description"
    ) == [("Cup",)]
    assert collect_fact_descriptions(warehouse) == [
        ("january", "Mug"),
        ("may", "Mug"),
        ("retired", "Jug"),
    ]
    assert row_count(warehouse.published(), "dim_product") == 2


def test_load_succeeds_when_read_tasks_are_retried(spark, warehouse):
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")
        return True

    sales_df = create_sales_df(spark, JANUARY, MARCH, MARCH, MAY).coalesce(2)
    load(warehouse, sales_df.filter(F.udf(fail_first_attempt, "boolean")("invoiceno")))
    assert collect_fact_descriptions(warehouse) == [
        ("january", "Mug"),
        ("march", "Mug"),
        ("may", "Cup"),
    ]
    assert row_count(warehouse.published(), "fact_sales") == 3


def write_star_schema(folder, **fact_overrides):
    keys = dict.fromkeys(DIMENSION_KEYS.values(), 40)
    return write_data_folder(
        folder,
        fact_sales=[JANUARY | keys | {"sales_key": 90} | fact_overrides],
        dim_product=[version(40, "2022-01-10", description="Outdated")],
        dim_date=[keys | {"full_date": parse_datetime("2022-01-10").date()}],
        load_runs=[
            {
                "run_id": "old",
                "status": "SUCCESS",
                "watermark_end": parse_datetime("2032-01-01"),
            }
        ],
        dim_customer=[JANUARY | keys],
        dim_invoice=[JANUARY | keys],
        dim_country=[JANUARY | keys, *(MAY | {"country_key": key} for key in (41, 42))],
    )


def test_load_repairs_and_extends_adopted_star_schema_without_modifying_original_files(
    warehouse, tmp_path
):
    warehouse.adopt(write_star_schema(tmp_path / "stored", product_key=999))
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "stored").iterdir()
    }
    result = run(warehouse, JANUARY, MAY)
    assert (result.watermark_start, result.watermark_end) == (
        parse_datetime("2032-01-01"),
        parse_datetime("2022-05-10"),
    )
    existing_fact, new_fact = collect_sorted_rows(
        denormalize_facts(warehouse.published()),
        "sales_key",
        "product_key",
        "description",
    )
    assert existing_fact == (90, 40, "Mug")
    assert new_fact[1] > 40
    assert {
        path: path.read_bytes() for path in (tmp_path / "stored").iterdir()
    } == original_files


def test_fact_without_product_version_fails_load(warehouse, tmp_path):
    adopted = warehouse.adopt(
        write_star_schema(tmp_path / "stored", stockcode="retired", product_key=7)
    )
    with pytest.raises(
        ValidationError, match="null_keys=0, orphan_product=1, wrong_version=0"
    ):
        run(warehouse, JANUARY)
    assert warehouse.published().version == adopted.version


def test_fact_outside_version_effective_range_fails_load(warehouse, tmp_path):
    retired_product_keys = dict.fromkeys(DIMENSION_KEYS.values(), 1) | {
        "stockcode": "retired"
    }
    facts = [line | retired_product_keys for line in (JANUARY, MARCH, MAY)]
    existing_tables = {
        "dim_product": [version(1, "2022-02-01", stockcode="retired")],
        "fact_sales": facts,
    }
    warehouse.adopt(write_data_folder(tmp_path / "stored", **existing_tables))
    with pytest.raises(
        ValidationError, match="null_keys=0, orphan_product=0, wrong_version=1"
    ):
        run(warehouse)


def test_null_customer_fails_load_instead_of_dropping_sale(warehouse):
    with pytest.raises(ValidationError, match="null_keys=1"):
        run(
            warehouse,
            JANUARY,
            MARCH | {"customerid": None},
            MAY | {"description": "Mug"},
        )


def test_adopt_rejects_star_schema_missing_history_columns(warehouse, tmp_path):
    folder = write_star_schema(tmp_path / "stored")
    write_rows(tmp_path / "stored/dim_product.parquet", [], DIM_PRODUCT[:-1])
    with pytest.raises(MissingColumnsError, match="is_current"):
        warehouse.adopt(folder)
    with pytest.raises(MissingDataError):
        warehouse.published()


def test_missing_history_column_is_logged_as_failed_run(
    spark, warehouse, tmp_path, monkeypatch
):
    folder = write_star_schema(tmp_path / "stored")
    write_rows(tmp_path / "stored/dim_product.parquet", [], DIM_PRODUCT[:-1])
    monkeypatch.setattr(loads, "_new_warehouse", lambda _: warehouse)
    with pytest.raises(MissingColumnsError, match="is_current") as exc_info:
        loads.warehouse_incremental_load(spark, folder)
    run_log_df = warehouse.run_log().entries().filter("run_id != 'old'")
    assert collect_sorted_rows(run_log_df, "status", "error_message") == [
        ("FAILED", str(exc_info.value))
    ]


def test_interrupted_backfill_resumes_after_last_committed_quarter(
    spark, tmp_path, monkeypatch
):
    sales_df = create_sales_df(
        spark,
        MARCH,
        MARCH,
        MAY,
        JANUARY | {"arrived_at": parse_datetime("2022-12-31 23:59")},
    )
    store = backfill.backfill_store(spark, str(tmp_path))

    def fail_in_second_quarter(
        draft, lines, quarter, sales_seen, load_quarter=backfill._load_quarter
    ):
        load_quarter(draft, lines, quarter, sales_seen)
        if quarter.month == 4:
            raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(backfill, "_load_quarter", fail_in_second_quarter)
        backfill.replay_by_quarter(sales_df, store)
    assert collect_sorted_rows(backfill.replay_by_quarter(sales_df, store)) == [
        ("2022-Q1", None, parse_datetime("2022-03-10"), 2, 1, 1, 0),
        (
            "2022-Q2",
            parse_datetime("2022-03-10"),
            parse_datetime("2022-05-10"),
            1,
            1,
            2,
            0,
        ),
        (
            "2022-Q4",
            parse_datetime("2022-05-10"),
            parse_datetime("2022-05-10"),
            0,
            0,
            2,
            1,
        ),
    ]
    assert collect_sorted_rows(store.latest()["facts"], "invoiceno") == [
        ("march",),
        ("may",),
    ]
