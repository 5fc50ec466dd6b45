"""Tests comparing each built-in query with reference SQL on sample, edge-case and empty tables."""

import inspect
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.awkward import edge_case_tables, repairable_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)
from tests.workbooks import read_workbook_rows
from tillhouse.cli import QUERIES
from tillhouse.operators.quality import RULES
from tillhouse.queries import (
    changes,
    changes_sql,
    dashboard,
    dashboard_sql,
    exploration,
    exploration_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    loads,
    loads_sql,
    staging,
    staging_sql,
    star,
    star_sql,
    streams,
    streams_sql,
)
from tillhouse.schemas import GRAIN
from tillhouse.sources.tables import read_table

MODULES = {
    ingestion: ingestion_sql,
    staging: staging_sql,
    exploration: exploration_sql,
    history: history_sql,
    star: star_sql,
    loads: loads_sql,
    changes: changes_sql,
    dashboard: dashboard_sql,
    streams: streams_sql,
}
# Each reference SQL constant is the query name in uppercase, unless the query reuses another query's SQL.
EXACT = {
    query: getattr(sql_module, name.upper())
    for module, sql_module in MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and hasattr(sql_module, name.upper())
} | {
    streams.stream_ingest_lines: ingestion_sql.UNGATED_CLEANED_LINES,
    streams.stream_product_history: history_sql.PRODUCT_VERSION_HISTORY,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    tables = edge_case_tables() if request.param == "awkward" else {}
    return write_data_folder(tmp_path_factory.mktemp(request.param), **tables)


def scalar(data_dir, sql):
    return run_sql(data_dir, sql)[0][0].as_py()


def assert_surrogate_keys(rows, key, max_existing_key):
    """Assert that keys are unique, existing rows keep their ``stored_key`` and new keys exceed ``max_existing_key``."""
    rows = [row.asDict() for row in rows.collect()]
    assert len({row[key] for row in rows}) == len(rows)
    for row in rows:
        assert (
            row[key] > (max_existing_key or 0)
            if row.get("stored_key") is None
            else row[key] == row["stored_key"]
        )


def assert_estimate(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("query", EXACT, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXACT[query])


def test_queries_without_reference_sql_have_dedicated_tests():
    assert not [
        name
        for name, query in QUERIES.items()
        if query not in EXACT and f"test_{name}" not in globals()
    ]


def test_quality_threshold_fit(spark, data_dir):
    percentages = defaultdict(list)
    for metric in run_sql(data_dir, ingestion_sql.QUALITY_RULE_METRICS).to_pylist():
        percentages[metric["rule_name"]].append(metric["failure_percentage"])
    thresholds = ingestion.quality_threshold_fit(spark, data_dir).collect()
    assert {row.rule_name for row in thresholds} == percentages.keys() - {
        rule.name for rule in RULES if rule.critical
    }
    for row in thresholds:
        assert row.fitted_extracts + row.held_out_extracts == len(
            percentages[row.rule_name]
        )
        assert row.typical_percentage in percentages[row.rule_name]
        assert row.typical_percentage < row.learned_threshold <= 100


def test_product_dimension_merge(spark, data_dir):
    merged_df = history.product_dimension_merge(spark, data_dir)
    assert_matches_sql(
        merged_df.drop("product_key"), data_dir, history_sql.MERGED_VERSIONS
    )
    assert_surrogate_keys(
        merged_df,
        "product_key",
        scalar(data_dir, "select max(product_key) from dim_product"),
    )


def test_reverted_product_versions(spark, data_dir):
    reverted_df = history.reverted_product_versions(spark, data_dir)
    assert_matches_sql(
        reverted_df.drop("likely_typo"), data_dir, history_sql.REVERTED_VERSIONS
    )


def test_date_dimension_load(spark, data_dir):
    dates_df = star.date_dimension_load(spark, data_dir)
    assert_matches_sql(dates_df.drop("date_key"), data_dir, star_sql.EXTENDED_DATES)
    assert_surrogate_keys(
        dates_df, "date_key", scalar(data_dir, "select max(date_key) from dim_date")
    )


def test_member_dimension_load(spark, data_dir):
    members_df = star.member_dimension_load(spark, data_dir)
    assert_matches_sql(
        members_df.drop("member_key"), data_dir, star_sql.EXTENDED_MEMBERS
    )
    for name in ("customer", "country", "invoice"):
        max_existing_key = scalar(data_dir, f"select max({name}_key) from dim_{name}")
        assert_surrogate_keys(
            members_df.filter(F.col("dimension") == name),
            "member_key",
            max_existing_key,
        )


def test_warehouse_first_load(spark, data_dir):
    facts_df = loads.warehouse_first_load(spark, data_dir)
    assert_matches_sql(facts_df.drop("sales_key"), data_dir, loads_sql.FIRST_LOAD_FACTS)
    assert_surrogate_keys(facts_df, "sales_key", 0)


def test_warehouse_full_reload(spark, data_dir):
    inserted_df = loads.warehouse_full_reload(spark, data_dir)
    assert_matches_sql(
        inserted_df.drop("sales_key"), data_dir, loads_sql.FULL_RELOAD_FACTS
    )
    assert_surrogate_keys(
        inserted_df,
        "sales_key",
        scalar(data_dir, "select max(sales_key) from fact_sales"),
    )


def test_loads_repair_inconsistent_star_schema(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, **repairable_tables())
    facts_df = loads.warehouse_incremental_load(spark, data_dir)
    assert_matches_sql(facts_df, data_dir, loads_sql.WAREHOUSE_INCREMENTAL_LOAD)
    inserted_df = loads.warehouse_full_reload(spark, data_dir).drop("sales_key")
    assert_matches_sql(inserted_df, data_dir, loads_sql.FULL_RELOAD_FACTS)
    assert not inserted_df.isEmpty()


def assert_from_staged_lines(spark, data_dir, rows, *names):
    assert rows.join(
        read_table(spark, data_dir, "staged_lines"), [*GRAIN, *names], "left_anti"
    ).isEmpty()


def test_stream_grain_dedup(spark, data_dir):
    sales_df = streams.stream_grain_dedup(spark, data_dir)
    assert_matches_sql(
        sales_df.select(*GRAIN),
        data_dir,
        f"select distinct {star_sql.SALE} from staged_lines",
    )
    assert_from_staged_lines(
        spark, data_dir, sales_df, "description", "quantity", "unitprice", "country"
    )


def test_stream_warehouse_load(spark, data_dir):
    facts_df = streams.stream_warehouse_load(spark, data_dir)
    expected_sql = f"select {star_sql.SALE}, description, effective_from from ({loads_sql.FIRST_LOAD_FACTS})"
    assert_matches_sql(
        facts_df.select(*GRAIN, "description", "effective_from"), data_dir, expected_sql
    )
    assert_from_staged_lines(
        spark, data_dir, facts_df, "quantity", "unitprice", "country"
    )
    assert facts_df.filter(
        "line_amount is distinct from quantity * unitprice"
    ).isEmpty()


def test_stream_quality_metrics(spark, data_dir):
    metrics_df = streams.stream_quality_metrics(spark, data_dir)
    assert metrics_df.count() == 7
    assert_matches_sql(
        metrics_df.filter("total_rows > 0"),
        data_dir,
        ingestion_sql.OVERALL_QUALITY_METRICS,
    )
    assert metrics_df.filter(
        "total_rows = 0 and (failure_percentage != 0 or status != 'PASS')"
    ).isEmpty()


def test_approx_column_profile(spark, data_dir):
    exact = {
        row["column_name"]: row
        for row in run_sql(data_dir, ingestion_sql.COLUMN_PROFILE).to_pylist()
    }
    profile = ingestion.approx_column_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(exact)
    for row in profile:
        assert row.row_count == scalar(data_dir, "select count(*) from raw_lines")
        assert row.missing_values == exact[row.column_name]["missing_values"]
        assert_estimate(row.approx_unique, exact[row.column_name]["unique_values"])


def test_approx_dashboard_distincts(spark, data_dir):
    exact = {
        row["period"]: row
        for row in run_sql(data_dir, dashboard_sql.DISTINCTS_BY_PERIOD).to_pylist()
    }
    periods = dashboard.approx_dashboard_distincts(spark, data_dir).collect()
    assert sorted(row.period for row in periods) == sorted(exact)
    for row in periods:
        assert row.revenue == exact[row.period]["revenue"]
        assert_estimate(row.approx_orders, exact[row.period]["orders"])
        assert_estimate(row.approx_customers, exact[row.period]["customers"])


def test_approx_amount_quartiles(spark, data_dir):
    amounts = defaultdict(list)
    for line in run_sql(
        data_dir, f"{exploration_sql.LINE_AMOUNTS} order by amount"
    ).to_pylist():
        amounts[line["year_month"]].append(line["amount"])
        amounts["all"].append(line["amount"])
    periods = exploration.approx_amount_quartiles(spark, data_dir).collect()
    assert sorted(row.period for row in periods) == sorted(amounts)
    for row in periods:
        values = amounts[row.period]
        assert (row.line_count, row.min_amount, row.max_amount) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.min_amount <= row.q1 <= row.median_amount <= row.q3 <= row.max_amount
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row.median_amount),
            (0.75, row.q3),
        ):
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def test_land_workbook_extracts(spark, data_dir):
    files = read_table(spark, data_dir, "workbook_extracts").collect()
    expected = sorted(
        (name, *line) for name, content in files for line in read_workbook_rows(content)
    )
    assert (
        collect_sorted_rows(ingestion.land_workbook_extracts(spark, data_dir))
        == expected
    )


def test_run_configured_environments(spark, data_dir):
    outputs_df = loads.run_configured_environments(spark, data_dir).filter("written")
    counts = dict(collect_sorted_rows(outputs_df, "output_name", "row_count"))
    assert (
        outputs_df.count(),
        outputs_df.select("output_name", "row_count").distinct().count(),
    ) == (11, 6)
    assert counts["cleaned"] == len(run_sql(data_dir, ingestion_sql.INGEST_EXTRACTS))
    assert counts["report"] == len(run_sql(data_dir, loads_sql.RUN_ALL_STAGES))
    assert (
        counts["export"]
        == counts["warehouse"]
        <= counts["staging"]
        <= counts["cleaned"]
    )
