"""Tests for environments whose output locations are defined in a config file."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import raw_line, collect_sorted_rows, write_data_folder
from tillhouse.cli import main
from tillhouse.errors import SettingsError
from tillhouse.plans import loading
from tillhouse.plans.inventory import output_inventory
from tillhouse.queries.loads import run_configured_environments
from tillhouse.settings import OUTPUTS, Environment

LINES = [
    raw_line(),
    raw_line(),
    raw_line(quantity="3"),
    raw_line(invoiceno="C7"),
    *[raw_line(quantity="six")] * 4,
]


def write_config(tmp_path, **overrides: str | None) -> str:
    environments = {
        name: {output: f"{tmp_path}/{output}/{name}" for output in OUTPUTS}
        for name in ("dev", "test")
    }
    environments["test"].update(overrides)
    config_path = tmp_path / "environments.json"
    config_path.write_text(
        json.dumps({"default_environment": "test", "environments": environments})
    )
    return str(config_path)


def test_each_environment_contains_only_its_own_stage_outputs(spark, tmp_path):
    inventory_df = run_configured_environments(
        spark, write_data_folder(tmp_path, raw_lines=LINES)
    )
    row_counts = (3, 4, 2, 1, 1, 9)
    expected = [
        (
            name,
            output,
            index < num_written,
            row_counts[index] if index < num_written else None,
        )
        for name, num_written in (("dev", 2), ("test", 3), ("prod", 6))
        for index, output in enumerate(OUTPUTS)
    ]
    assert collect_sorted_rows(inventory_df.drop("location")) == sorted(expected)
    assert inventory_df.select("location").distinct().count() == 18


def test_default_environment_can_be_overridden(spark, tmp_path):
    config_path = write_config(tmp_path, export=f"{tmp_path}/bi/")
    assert (
        Environment.configured(spark, config_path).folder("export")
        == f"file:{tmp_path}/bi"
    )
    assert (
        Environment.configured(spark, config_path, "dev").folder("export")
        == f"file:{tmp_path}/export/dev"
    )


def test_invalid_config_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(SettingsError, match="nowhere.json does not exist"):
        Environment.configured(spark, f"{tmp_path}/nowhere.json")
    with pytest.raises(SettingsError, match="Unknown environment 'prod'"):
        Environment.configured(spark, write_config(tmp_path), "prod")
    with pytest.raises(SettingsError, match="no location for: staging, report"):
        Environment.configured(spark, write_config(tmp_path, staging=None, report=" "))
    with pytest.raises(SettingsError, match="test.report lies within dev.warehouse"):
        Environment.configured(
            spark, write_config(tmp_path, report=f"{tmp_path}/warehouse/dev/report")
        )


def test_failed_audit_aborts_configured_run_before_report_stage(
    spark, tmp_path, monkeypatch
):
    config_path = write_config(tmp_path)
    original_audit = loading.audit
    input_path = (
        f"{write_data_folder(tmp_path / 'source', raw_lines=LINES)}/raw_lines.parquet"
    )
    monkeypatch.setattr(
        loading,
        "audit",
        lambda versions: original_audit(versions).withColumn("status", F.lit("FAILED")),
    )
    assert (
        main(["run", "--config", config_path, "--env", "dev", "--delivery", input_path])
        == 1
    )
    inventory_df = output_inventory(
        spark, [Environment.configured(spark, config_path, "dev")]
    )
    assert collect_sorted_rows(inventory_df.filter("not written"), "output_name") == [
        ("report",)
    ]
