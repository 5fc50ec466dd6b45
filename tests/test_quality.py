"""Tests for data quality rules, the quality gate, metrics persistence and learned thresholds."""

import random
from datetime import date, timedelta

import pytest

from tests.support import create_df, create_raw_df, raw_line, collect_sorted_rows
from tillhouse.errors import QualityGateError, SettingsError
from tillhouse.operators.quality import (
    RULES,
    filter_accepted_lines,
    evaluate_quality_gate,
    apply_thresholds,
    compute_quality_metrics,
    with_thresholds,
)
from tillhouse.operators.thresholds import dated_metrics, fit_thresholds
from tillhouse.plans import ingestion
from tillhouse.schemas import LONG, TEXT, schema_of


def test_lines_violate_expected_rules(spark):
    cases = {
        "clean": ({}, None),
        "half a unit": ({"quantity": "0.5"}, "quantity_positive"),
        "cancelled": ({"invoiceno": " C7", "quantity": "-1"}, None),
        "not cancelled": ({"invoiceno": "c7", "quantity": "-1"}, "quantity_positive"),
        "cancelled, unreadable": (
            {"invoiceno": "C7", "quantity": "six"},
            "quantity_positive",
        ),
        "cancelled, free": (
            {"invoiceno": "C7", "unitprice": "0"},
            "unitprice_positive",
        ),
        "undated": ({"invoicedate": "soon"}, "invoicedate_not_null"),
        "no invoice": ({"invoiceno": None}, "invoiceno_not_null"),
        "blank product": ({"stockcode": "\xa0"}, "stockcode_not_null"),
        "no country": ({"country": ""}, "country_not_null"),
        "anonymous": ({"customerid": None}, "customerid_not_null"),
        "named guest": ({"customerid": "guest"}, None),
    }
    metrics_df = compute_quality_metrics(
        create_raw_df(
            spark,
            *(raw_line(run_id=case, **fields) for case, (fields, _) in cases.items()),
        )
    )
    violations = collect_sorted_rows(
        metrics_df.filter("failed_rows > 0"), "run_id", "rule_name"
    )
    assert violations == sorted(
        (case, rule) for case, (_, rule) in cases.items() if rule
    )
    assert metrics_df.count() == len(cases) * len(RULES)


def test_thresholds_are_inclusive_and_exact(spark):
    cases = [
        ("customerid_not_null", 300, 1000, "PASS"),
        ("customerid_not_null", 301, 1000, "FAIL"),
        ("invoiceno_not_null", 0, 0, "PASS"),
        ("invoiceno_not_null", 1, 10**13, "FAIL"),
        ("quantity_positive", 3, 1000, "PASS"),
        ("quantity_positive", 3 * 10**10 + 1, 10**13, "FAIL"),
    ]
    schema = schema_of(rule_name=TEXT, failed_rows=LONG, total_rows=LONG)
    counts_df = create_df(
        spark, [dict(zip(schema.names, case)) for case in cases], schema
    )
    assert (
        collect_sorted_rows(apply_thresholds(counts_df), *schema.names, "status")
        == cases
    )


def test_thresholds_can_be_overridden(spark):
    raw_df = create_raw_df(spark, raw_line(), raw_line(invoiceno=None))
    assert evaluate_quality_gate(compute_quality_metrics(raw_df)).first().stopped
    assert (
        not evaluate_quality_gate(
            compute_quality_metrics(
                raw_df, rules=with_thresholds({"invoiceno_not_null": 50})
            )
        )
        .first()
        .stopped
    )
    with pytest.raises(SettingsError, match="no_such_rule"):
        with_thresholds({"no_such_rule": 1})
    with pytest.raises(SettingsError, match="percentage"):
        with_thresholds({"invoiceno_not_null": -1})


def test_only_critical_failures_reject_an_extract(spark, caplog, tmp_path):
    raw_df = create_raw_df(
        spark,
        raw_line(run_id="warned", customerid=None),
        raw_line(run_id="stopped", invoiceno=None, invoicedate=None),
        raw_line(run_id="stopped"),
        raw_line(run_id=None, stockcode=None),
    )
    rejected_df = ingestion.enforce_quality_gate(
        evaluate_quality_gate(compute_quality_metrics(raw_df)), str(tmp_path)
    ).filter("stopped")
    assert collect_sorted_rows(
        filter_accepted_lines(raw_df, rejected_df), "run_id"
    ) == [("warned",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/gate"), "run_id", "error"
    ) == [
        (None, "Extract null is stopped by critical quality rules: stockcode_not_null"),
        (
            "stopped",
            "Extract stopped is stopped by critical quality rules: invoicedate_not_null,invoiceno_not_null",
        ),
        ("warned", None),
    ]
    assert f"2 extracts are stopped, all listed in {tmp_path}/gate" in caplog.text
    assert "warned fails non-critical quality rules: customerid_not_null" in caplog.text


def test_metrics_are_saved_before_strict_quality_gate_fails_job(spark, tmp_path):
    with pytest.raises(QualityGateError, match="invoicedate_not_null"):
        ingestion.ingest(
            create_raw_df(spark, raw_line(invoicedate="soon")),
            None,
            str(tmp_path),
            run_id="job",
            strict=True,
        )
    failed_df = ingestion.read_metrics(spark, str(tmp_path)).filter(
        "status = 'FAIL' and executed_at is not null"
    )
    assert collect_sorted_rows(failed_df, "run_id", "job_run_id", "rule_name") == [
        ("run-1", "job", "invoicedate_not_null")
    ]
    assert not (tmp_path / "cleaned").exists()


def test_rejecting_single_extract_source_fails_job(spark, tmp_path):
    with pytest.raises(QualityGateError, match="Extract job"):
        ingestion.ingest(
            create_raw_df(spark, raw_line(stockcode="")).drop("run_id"),
            None,
            str(tmp_path),
            run_id="job",
        )


def test_save_metrics_overwrites_only_matching_run(spark, tmp_path):
    folder = str(tmp_path)
    ingestion.save_metrics(
        compute_quality_metrics(
            create_raw_df(spark, raw_line(run_id="a"), raw_line(run_id="b/../c"))
        ),
        folder,
    )
    ingestion.save_metrics(
        compute_quality_metrics(create_raw_df(spark, *[raw_line(run_id="a")] * 3)),
        folder,
    )
    counts_df = (
        ingestion.read_metrics(spark, folder).groupBy("run_id", "total_rows").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("a", 3, len(RULES)),
        ("b/../c", 1, len(RULES)),
    ]


def test_metrics_without_run_id_are_not_saved(spark, tmp_path, caplog):
    raw_df = create_raw_df(spark, raw_line(run_id=None))
    for metrics_df in (
        compute_quality_metrics(raw_df),
        compute_quality_metrics(raw_df, by=()),
    ):
        caplog.clear()
        assert ingestion.save_metrics(metrics_df, str(tmp_path)).count() == len(RULES)
        assert "not saved" in caplog.text
    assert ingestion.read_metrics(spark, str(tmp_path)).isEmpty()


def test_learned_thresholds_flag_only_held_out_incidents(spark):
    """The baseline null rate for customer IDs is 40%, so the configured 30% threshold would flag every week."""
    rng = random.Random(5)
    incident_weeks = {3, 13, 15}
    lines = [
        raw_line(
            run_id=f"week {week}",
            invoicedate=f"{date(2022, 1, 3) + timedelta(weeks=week)} 09:00:00",
            customerid=(
                None
                if rng.random() < (0.75 if week in incident_weeks else 0.4)
                else "77"
            ),
        )
        for week in range(16)
        for _ in range(300)
    ]
    rejected_lines = [
        raw_line(run_id="bad", invoiceno=None, customerid=None),
        raw_line(run_id="undated", invoicedate=None),
    ]
    fits_by_rule = {
        row.rule_name: row
        for row in fit_thresholds(
            dated_metrics(create_raw_df(spark, *lines, *rejected_lines))
        ).collect()
    }

    assert set(fits_by_rule) == {rule.name for rule in RULES if not rule.critical}
    customer_fit = fits_by_rule.pop("customerid_not_null")
    assert (customer_fit.fitted_extracts, customer_fit.held_out_extracts) == (
        12 + len(rejected_lines),
        4,
    )
    assert 43 < customer_fit.learned_threshold < 60
    assert (customer_fit.learned_alarms, customer_fit.configured_alarms) == (2, 4)
    for zero_failure_fit in fits_by_rule.values():
        assert 0 < zero_failure_fit.learned_threshold < 2
        assert zero_failure_fit.learned_alarms == 0


def test_fit_thresholds_returns_no_rows_for_empty_input(spark):
    assert fit_thresholds(dated_metrics(create_raw_df(spark))).isEmpty()
