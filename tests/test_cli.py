"""End-to-end tests for the CLI and the pipeline stages it runs."""

import logging
from decimal import Decimal

import pytest

from tests.support import (
    raw_line,
    collect_sorted_rows,
    sale,
    write_data_folder,
    write_rows,
)
from tillhouse.cli import main
from tillhouse.errors import SettingsError
from tillhouse.plans.ingestion import read_metrics
from tillhouse.plans.reporting import saved_report
from tillhouse.schemas import RAW_LINES, STAGED_LINES
from tillhouse.settings import ENVIRONMENT_VARIABLE, Environment
from tillhouse.sources.warehouse import Warehouse

LINES = [
    raw_line(),
    raw_line(),
    raw_line(stockcode="0043", description="TEA TOWEL", quantity="1"),
    raw_line(stockcode="POST", description="POSTAGE"),
    raw_line(invoiceno="C1002", quantity="-1", invoicedate="3/6/2022 9:07"),
    raw_line(invoiceno="1003", unitprice="free"),
]


@pytest.fixture
def root(tmp_path):
    return tmp_path / "root"


@pytest.fixture
def delivery(tmp_path):
    write_rows(tmp_path / "delivered/march.parquet", LINES, RAW_LINES)
    return f"--delivery={tmp_path}/delivered"


@pytest.fixture
def tillhouse(spark, root, monkeypatch):
    monkeypatch.delenv(ENVIRONMENT_VARIABLE, raising=False)
    yield lambda command, *options: main([command, f"--root={root}", *options])
    logging.getLogger("tillhouse").setLevel(logging.NOTSET)


def read_report_metrics(spark, root):
    report_df = saved_report(spark, f"{root}/dev/report")
    return dict(
        collect_sorted_rows(report_df.filter("section = 'general'"), "label", "figure")
    )


def test_run_id_propagates_through_all_stages(spark, tillhouse, root, delivery, capsys):
    assert tillhouse("run", delivery, "--run-id=night-1") == 0
    assert "Tea Towel" in capsys.readouterr().out
    outputs = {"audit", "export", "ingestion", "report", "staging", "warehouse"}
    assert {str(path.relative_to(root)) for path in root.glob("*/*")} == {
        f"dev/{output}" for output in outputs
    }
    warehouse = Warehouse(spark, f"{root}/dev/warehouse")
    assert collect_sorted_rows(warehouse.run_log().entries(), "run_id", "status") == [
        ("night-1", "SUCCESS")
    ]
    assert set(
        collect_sorted_rows(read_metrics(spark, f"{root}/dev/ingestion"), "job_run_id")
    ) == {("night-1",)}
    assert set(
        collect_sorted_rows(saved_report(spark, f"{root}/dev/report"), "run_id")
    ) == {("night-1",)}
    assert collect_sorted_rows(
        warehouse.published()["dim_date"], "day_name", "is_weekend"
    ) == [("Saturday", 1), ("Sunday", 1)]
    initial_metrics = read_report_metrics(spark, root)
    assert initial_metrics["total_revenue"] == Decimal("4.50")

    assert tillhouse("run", "--stage=warehouse", "--run-id=night-1") == 1
    assert tillhouse("compact") == 0
    assert tillhouse("run", "--stage=warehouse", "--mode=incremental") == 0
    assert tillhouse("run", "--stage=report") == 0
    assert read_report_metrics(spark, root) == initial_metrics
    assert [
        tillhouse(command) for command in ("check", "status", "explore", "dashboard")
    ] == [0, 0, 0, 0]
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("PASSED", "night-1", "top_country", "avg_order_value")
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{root}/dev/dashboard/customers"), "revenue"
    ) == [(initial_metrics["total_revenue"],)]


def test_change_drill_apply_verify_and_restore(
    spark, tillhouse, root, delivery, caplog
):
    assert tillhouse("run", delivery) == 0
    assert tillhouse("drill-verify") == 1
    assert tillhouse("drill-apply", delivery) == 0
    assert tillhouse("drill-apply", delivery) == 1
    assert "already has drill invoices" in caplog.text
    assert tillhouse("run", delivery, "--mode=incremental") == 0
    assert tillhouse("drill-verify") == 0
    assert read_report_metrics(spark, root)["historical_versions"] == 2

    assert tillhouse("drill-restore") == 0
    assert tillhouse("run", delivery) == 1
    (rejections_path,) = root.glob("dev/warehouse/refusals/*")
    assert (
        f"All 2 products at fault are listed in file:{rejections_path}" in caplog.text
    )
    assert sorted(
        row.stockcode for row in spark.read.parquet(str(rejections_path)).collect()
    ) == ["0042", "0043"]
    assert tillhouse("run", "--stage=warehouse", "--prune-versions") == 0


def test_dry_run_lists_stages_without_writing_output(tillhouse, root, tmp_path, capsys):
    (tmp_path / "prod.args").write_text("--env=prod\n--delivery=/nowhere\n")
    assert tillhouse("run", f"@{tmp_path}/prod.args", "--dry-run") == 0
    assert (
        "in prod would execute: ingestion, staging, warehouse, report"
        in capsys.readouterr().out
    )
    assert not root.exists()


def test_stage_failure_aborts_run(tillhouse, root, delivery, tmp_path):
    write_rows(
        tmp_path / "delivered/april.parquet",
        [raw_line(run_id="april", stockcode=None)],
        RAW_LINES,
    )
    assert tillhouse("run", delivery, "--env=test", "--strict") == 1
    output_paths = sorted(str(path.relative_to(root)) for path in root.glob("*/*/*"))
    assert output_paths == ["test/ingestion/gate", "test/ingestion/quality"]
    relaxed_threshold = "--threshold=stockcode_not_null=100"
    assert (
        tillhouse(
            "run",
            delivery,
            "--env=test",
            "--strict",
            "--stage=ingestion",
            relaxed_threshold,
        )
        == 0
    )
    assert tillhouse("run", "--env=prod", "--stage=staging") == 1


@pytest.mark.parametrize("stage", ["ingestion", "staging", "warehouse", "report"])
def test_stage_fails_when_input_is_missing(tillhouse, root, stage):
    assert tillhouse("run", f"--stage={stage}") == 1
    assert not root.exists()


def test_environment_selection(monkeypatch):
    monkeypatch.delenv(ENVIRONMENT_VARIABLE, raising=False)
    assert Environment.select("/lake/").folder("staging") == "/lake/dev/staging"
    monkeypatch.setenv(ENVIRONMENT_VARIABLE, "prod")
    assert Environment.select("/lake").log_level == logging.WARNING
    assert Environment.select("/lake", "test").name == "test"
    for root, name in (("/lake", "../prod"), ("", "dev")):
        with pytest.raises(SettingsError):
            Environment.select(root, name)


def test_stream_loads_sales_into_environment(spark, tillhouse, root, tmp_path):
    write_rows(tmp_path / "arrivals/0.parquet", [sale()], STAGED_LINES)
    assert tillhouse("stream", f"--staged={tmp_path}/arrivals") == 0
    assert tillhouse("export") == 0
    assert collect_sorted_rows(
        spark.read.csv(f"{root}/dev/export/fact_sales", header=True), "stockcode"
    ) == [("0042",)]


def test_check_reports_constraint_violations_in_imported_star_schema(
    tillhouse, tmp_path, caplog
):
    duplicate_countries = [{"country_key": key, "country": "Veskar"} for key in (1, 2)]
    data_dir = write_data_folder(tmp_path / "stored", dim_country=duplicate_countries)
    assert [tillhouse("adopt", f"--data={data_dir}") for _ in range(2)] == [0, 1]
    assert tillhouse("check") == 1
    assert "dim_country.business_key=2" in caplog.text


def test_runs_query_by_name(spark, sample_data, tmp_path):
    assert (
        main(
            [
                "query",
                "dashboard_kpis",
                f"--data={sample_data}/sf0.001",
                f"--output={tmp_path}/kpis",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/kpis").first().orders > 0
