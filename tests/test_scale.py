"""Scalability tests: query plan shape, and distribution of skewed keys across tasks."""

import re
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    create_raw_df,
    raw_line,
    collect_sorted_rows,
    sale,
    create_sales_df,
    session_settings,
)
from tillhouse.operators import (
    cleaning,
    dimensions,
    facts,
    history,
    integrity,
    reporting,
    validity,
)
from tillhouse.operators.watermarks import in_scope
from tillhouse.plans import star as star_plan
from tillhouse.plans.exploration import write_datasets
from tillhouse.plans.ingestion import ingest
from tillhouse.plans.loading import load
from tillhouse.queries import dashboard, exploration, ingestion, staging, star
from tillhouse.queries import history as history_queries
from tillhouse.sources.tables import read_table, save
from tillhouse.sources.warehouse import Warehouse

LINE_COUNT = 60_000
# Simulate a cluster on small data: disable auto-broadcast and lower the AQE size thresholds to a few kilobytes.
MINI_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        ingestion.extract_schema_check,
        ingestion.ingestion_row_accounting,
        staging.staging_exclusion_bridge,
        exploration.line_amount_outliers,
        history_queries.product_version_history,
        history_queries.overlapping_product_versions,
        star.product_version_at_sale,
        star.resolve_dimension_keys,
        star.run_watermark_history,
        star.warehouse_constraint_checks,
        dashboard.dashboard_kpi_slices,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, data_dir, plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow",
        plan_of(query(spark, data_dir)),
    )


def test_watermark_filter_is_pushed_down(spark, data_dir, plan_of):
    incremental_df = read_table(spark, data_dir, "staged_lines").where(
        in_scope("incremental", datetime(2023, 6, 1))
    )
    assert "GreaterThan(invoicedate,2023-06-01T00:00)" in plan_of(
        facts.deduplicate_to_grain(incremental_df)
    )


def test_history_uses_one_scan_pruned_to_three_columns(spark, data_dir, plan_of):
    scans = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_of(history_queries.product_version_history(spark, data_dir)),
    )
    assert scans == ["stockcode:string,description:string,invoicedate:timestamp_ntz"]


def test_filter_does_not_recompute_keyword_search(spark, data_dir, plan_of):
    conditions = re.findall(
        "Condition : (.*)", plan_of(exploration.special_records(spark, data_dir))
    )
    assert conditions and not any("upper" in condition for condition in conditions)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Yield skewed sales lines and their product versions.

    One product, renamed every twenty sales, and one customer each account for a third of the lines.
    """
    lines_df = spark.range(LINE_COUNT, numPartitions=8).selectExpr(
        "string(xxhash64(id)) as invoiceno",
        "if(id % 3 = 0, 'hot', string(id % 5000)) as stockcode",
        "if(id % 3 = 0, string(id div 60), 'Mug') as description",
        "if(id % 3 = 1, 'N/A', string(id % 7000)) as customerid",
        "timestamp_ntz'2022-01-01 00:00:00' + id * interval 17 minutes as invoicedate",
    )
    output_dir = tmp_path_factory.mktemp("skewed")
    lines_df = save(lines_df, f"{output_dir}/lines")
    versions_df = dimensions.assign_keys(
        history.derive_versions(lines_df),
        "product_key",
        0,
        ["stockcode", "effective_from"],
    )
    with session_settings(spark, MINI_CLUSTER_CONF):
        yield lines_df, save(versions_df, f"{output_dir}/versions")


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


def test_version_derivation_and_numbering_handle_product_skew(skewed):
    lines_df, versions_df = skewed
    assert (
        max_partition_share(
            history.derive_versions(lines_df.where("stockcode = 'hot'"))
        )
        < 0.25
    )
    assert max_partition_share(history.get_most_versioned_history(versions_df)) < 0.25


@pytest.mark.parametrize(
    "page_size", [validity.PAGE_SIZE, LINE_COUNT], ids=["by pages", "directly"]
)
def test_version_lookup_handles_product_skew(skewed, monkeypatch, page_size):
    monkeypatch.setattr(validity, "PAGE_SIZE", page_size)
    assert (
        max_partition_share(
            validity.with_valid_version(*skewed).select(
                "invoiceno", "version.product_key"
            )
        )
        < 0.12
    )


def count_column_shuffles(name: str, plan: str) -> int:
    """Count the shuffles in a formatted plan whose input includes the column ``name``."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{name}#", plan))


@pytest.mark.parametrize(
    "page_size", [validity.PAGE_SIZE, 16], ids=["one level", "two levels"]
)
def test_paged_version_lookup_shuffles_sales_once(
    skewed, plan_of, monkeypatch, page_size
):
    monkeypatch.setattr(validity, "PAGE_SIZE", page_size)
    assert (
        count_column_shuffles(
            "invoiceno", plan_of(validity.with_valid_version(*skewed))
        )
        == 1
    )


def test_paged_version_lookup_gives_same_result_without_broadcast(
    skewed, plan_of, monkeypatch
):
    expected = collect_sorted_rows(
        validity.with_valid_version(*skewed), "invoiceno", "version.product_key"
    )
    monkeypatch.setattr(validity, "BROADCAST_PAGES", 0)
    shuffled_df = validity.with_valid_version(*skewed)
    assert "Broadcast" not in plan_of(shuffled_df)
    assert (
        collect_sorted_rows(shuffled_df, "invoiceno", "version.product_key") == expected
    )


def test_new_facts_are_shuffled_once_for_version_and_once_for_other_keys(
    spark, tmp_path, plan_of, monkeypatch
):
    captured_plans = []

    def assign_keys_spy(df, *args):
        captured_plans.append(plan_of(df))
        return dimensions.assign_keys(df, *args)

    monkeypatch.setattr(star_plan, "assign_keys", assign_keys_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load(
            Warehouse(spark, str(tmp_path)),
            create_sales_df(spark, sale(), sale(invoiceno="1002")),
        )
    assert [
        (
            count_column_shuffles("unitprice", plan),
            count_column_shuffles("line_amount", plan),
        )
        for plan in captured_plans
    ] == [(2, 0)]


def test_dimension_key_lookup_handles_invoice_skew(skewed):
    lines_df, _ = skewed
    join_key_exprs = (
        "customerid as invoiceno",
        "customerid",
        "'Veskar' as country",
        "timestamp_ntz'2022-01-01' as invoicedate",
    )
    keys_df = lines_df.selectExpr(
        *join_key_exprs, "xxhash64(customerid) as invoice_key"
    ).distinct()
    assert (
        max_partition_share(
            facts.with_dimension_keys(
                lines_df.selectExpr(*join_key_exprs, "invoiceno as stockcode"), keys_df
            )
        )
        < 0.12
    )


def test_key_resolution_handles_customer_skew(skewed):
    lines_df, _ = skewed
    customers_df = lines_df.select(
        F.xxhash64("customerid").alias("customer_key"), "customerid"
    )
    assert (
        max_partition_share(
            facts.resolve_keys(lines_df, [dimensions.key_lookup(customers_df)])
        )
        < 0.12
    )


def test_product_key_changes_handle_version_skew(skewed):
    lines_df, versions_df = skewed
    hot_key = "if(stockcode = 'hot', 1, xxhash64(invoiceno)) as old_product_key"
    rekeyed_df = lines_df.selectExpr(
        "xxhash64(invoiceno) as sales_key", hot_key, "2 as product_key"
    )
    assert (
        max_partition_share(facts.get_product_key_changes(rekeyed_df, versions_df))
        < 0.12
    )


@pytest.mark.parametrize("summarize", [integrity.fact_checks, reporting.product_sales])
def test_summaries_use_skew_join_on_product_key(skewed, summarize):
    lines_df, versions_df = skewed
    hot_key = "if(stockcode = 'hot', 1, pmod(xxhash64(invoiceno), 4000)) as product_key"
    constant_exprs = (
        f"1 as {name}"
        for name in (
            "date_key",
            "customer_key",
            "country_key",
            "invoice_key",
            "quantity",
        )
    )
    summary_df = summarize(
        lines_df.selectExpr(
            "invoiceno", "invoicedate", hot_key, "1.50 as line_amount", *constant_exprs
        ),
        versions_df,
    )
    summary_df.collect()
    assert (
        "Join(skew=true) [product_key#"
        in summary_df._jdf.queryExecution().executedPlan().toString()
    )


def test_anonymous_customer_is_filtered_before_any_shuffle(spark, data_dir):
    facts_df, customers_df = (
        read_table(spark, data_dir, name) for name in ("fact_sales", "dim_customer")
    )
    plan = (
        reporting.customer_analysis(facts_df, customers_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert re.search(r"Filter .*NOT \(customer_key#\d+L <=> scalar-subquery", plan)


def count_rows_read(spark, df: DataFrame, job) -> int:
    """Count the rows that ``job`` reads from ``df``, including repeated scans."""
    rows_read = spark.sparkContext.accumulator(0)
    counting_rdd = spark.sparkContext.parallelize(df.collect()).map(
        lambda row: rows_read.add(1) or row
    )
    job(spark.createDataFrame(counting_rdd, df.schema))
    return rows_read.value


def test_jobs_have_expected_scan_counts(spark, data_dir, tmp_path):
    raw_df = create_raw_df(spark, raw_line())
    staged_df = create_sales_df(spark, sale())
    cleaned_df = read_table(spark, data_dir, "cleaned_lines").limit(1)
    assert (
        count_rows_read(
            spark, raw_df, lambda df: ingest(df, None, f"{tmp_path}/ingestion")
        )
        == 1
    )
    assert (
        count_rows_read(
            spark, raw_df, lambda df: cleaning.find_duplicate_lines(df).collect()
        )
        == 1
    )
    assert (
        count_rows_read(
            spark,
            staged_df,
            lambda df: load(Warehouse(spark, f"{tmp_path}/warehouse"), df),
        )
        == 3
    )
    assert (
        count_rows_read(
            spark, cleaned_df, lambda df: write_datasets(df, f"{tmp_path}/exploration")
        )
        == 7
    )


def count_cleaned_files(spark, lines, output_dir) -> DataFrame:
    """Ingest the raw lines and return the count of cleaned ``lines`` and output ``files`` per invoice."""
    with session_settings(
        spark, MINI_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "4"}
    ):
        cleaned_df = ingest(create_raw_df(spark, *lines), None, str(output_dir)).cleaned
    by_invoice = cleaned_df.select("invoiceno", "_metadata.file_path").groupBy(
        "invoiceno"
    )
    return by_invoice.agg(
        F.count("*").alias("lines"), F.count_distinct("file_path").alias("files")
    )


def test_cleaning_writes_each_small_invoice_to_one_file(spark, tmp_path):
    lines = [raw_line(invoiceno=str(n // 5), stockcode=str(n)) for n in range(1000)]
    assert (
        collect_sorted_rows(
            count_cleaned_files(spark, lines * 2, tmp_path), "lines", "files"
        )
        == [(5, 1)] * 200
    )


def test_cleaning_spreads_skewed_invoice_across_all_partitions(spark, tmp_path):
    lines = [raw_line(stockcode=str(n)) for n in range(1000)]
    assert collect_sorted_rows(
        count_cleaned_files(spark, lines * 2, tmp_path), "lines", "files"
    ) == [(1000, 4)]


def test_small_incremental_load_prunes_dimensions_before_joining(
    spark, tmp_path, monkeypatch
):
    old_sales = [
        sale("2022-01-10", invoiceno=f"old {n}", customerid=str(n)) for n in range(500)
    ]
    new_sales = [
        sale("2022-02-10", invoiceno=f"new {n}", customerid=str(n)) for n in range(10)
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    join_input_counts = []
    load(warehouse, create_sales_df(spark, *old_sales))

    def build_new_members_spy(lines, dimension, above):
        join_input_counts.append(dimension.count())
        return dimensions.new_members(lines, dimension, above)

    def resolve_keys_spy(lines, lookups, how):
        join_input_counts.extend(lookup.count() for lookup in lookups)
        assert not any(
            "hashpartitioning" in str(lookup._jdf.queryExecution().executedPlan())
            for lookup in lookups
        )
        return facts.resolve_keys(lines, lookups, how)

    monkeypatch.setattr(star_plan, "new_members", build_new_members_spy)
    monkeypatch.setattr(star_plan, "resolve_keys", resolve_keys_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load(warehouse, create_sales_df(spark, *old_sales, *new_sales), "incremental")
    assert len(join_input_counts) == 8 and max(join_input_counts) == 10


def test_surrogate_keys_are_consecutive_despite_task_retries(spark):
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")
        return True

    df = spark.range(1250, numPartitions=64).where(
        F.udf(fail_first_attempt, "boolean")("id")
    )
    keyed_df = dimensions.assign_keys(
        df.selectExpr("id", "if(id % 5 = 0, -id, null) as key"), "key", 70, ["id"]
    )
    assert [key for key, _ in collect_sorted_rows(keyed_df)] == [
        *range(-1245, 1, 5),
        *range(71, 1071),
    ]
