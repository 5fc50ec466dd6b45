"""Tests for the streaming jobs on out-of-order edge-case data, including a restart and a replayed micro-batch."""

import random
from functools import partial

import pytest

from tests.awkward import edge_case_tables, staged_lines
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    sale,
    create_sales_df,
    write_data_folder,
    write_rows,
)
from tillhouse.errors import SettingsError
from tillhouse.operators import frames
from tillhouse.operators.facts import denormalize_facts
from tillhouse.operators.integrity import constraint_checks
from tillhouse.plans.loading import load
from tillhouse.queries import history_sql, ingestion_sql, loads_sql, streams_sql
from tillhouse.queries.star_sql import SALE
from tillhouse.schemas import GRAIN, STAGED_LINES, STORED_TABLES
from tillhouse.sources.files import Journal
from tillhouse.sources.snapshots import find_matching_files
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse, row_count
from tillhouse.streaming import ingestion, sales, warehouse
from tillhouse.streaming.batches import read_stream

TABLES = edge_case_tables() | {"staged_lines": staged_lines(random.Random(8), 200)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("streamed"), **TABLES)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that streams a table in three micro-batches.

    The job fails after publishing the second batch but before Spark commits it to the checkpoint, forcing a replay.
    """

    def publish_then_fail(*args, write=Journal.write):
        write(*args)
        raise OSError("lost the connection")

    def stream_table(table, start_query):
        rows = random.Random(9).sample(TABLES[table], len(TABLES[table]))
        schema = STORED_TABLES[table]

        def run_batch(batch_index):
            write_rows(
                tmp_path / f"arrivals/{batch_index}.parquet",
                rows[batch_index::3],
                schema,
            )
            start_query(
                read_stream(spark, f"{tmp_path}/arrivals", schema, files_per_batch=1)
            ).awaitTermination()

        run_batch(0)
        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="lost the connection"
        ):
            patched.setattr(Journal, "write", publish_then_fail)
            run_batch(1)
        # Treat the last batch as too large for the broadcast optimizations.
        monkeypatch.setattr(frames, "BROADCAST_FINGERPRINTS", 0)
        run_batch(2)

    return stream_table


def test_cleaning(spark, tmp_path, data_dir, feed):
    store = ingestion.get_cleaning_store(spark, f"{tmp_path}/store")
    feed(
        "raw_lines",
        lambda raw_df: ingestion.start_cleaning_stream(
            raw_df, read_table(spark, data_dir, "country_codes"), store
        ),
    )
    assert_matches_sql(
        store.latest()["cleaned"], data_dir, ingestion_sql.UNGATED_CLEANED_LINES
    )
    quarantined_df = store.latest()["quarantine"].drop("reasons", "delivered")
    assert_matches_sql(quarantined_df, data_dir, ingestion_sql.UNGATED_QUARANTINE)


def test_quality_metrics(spark, tmp_path, data_dir, feed):
    store = ingestion.get_metrics_store(spark, f"{tmp_path}/store")
    feed("raw_lines", lambda raw_df: ingestion.track_quality(raw_df, store))
    metrics_df = store.latest()["metrics"].drop("threshold_percentage")
    assert_matches_sql(metrics_df, data_dir, ingestion_sql.OVERALL_QUALITY_METRICS)


def test_deduplicates_sales_across_batches(spark, tmp_path, data_dir, feed):
    store = sales.get_sales_store(spark, f"{tmp_path}/store")
    feed("staged_lines", lambda lines_df: sales.pass_sales_once(lines_df, store))
    deduplicated_df = store.latest()["sales"]
    assert_matches_sql(
        deduplicated_df.select(*GRAIN),
        data_dir,
        f"select distinct {SALE} from staged_lines",
    )
    assert deduplicated_df.subtract(
        read_table(spark, data_dir, "staged_lines").drop("arrived_at")
    ).isEmpty()


def test_daily_revenue(spark, tmp_path, data_dir, feed):
    store = sales.get_revenue_store(spark, f"{tmp_path}/store")
    feed("staged_lines", lambda lines_df: sales.track_daily_revenue(lines_df, store))
    assert_matches_sql(
        store.latest()["daily_revenue"], data_dir, streams_sql.STREAM_DAILY_REVENUE
    )


def test_product_history(spark, tmp_path, data_dir, feed):
    store = warehouse.get_history_store(spark, f"{tmp_path}/store")
    feed(
        "staged_lines",
        lambda lines_df: warehouse.track_product_history(lines_df, store),
    )
    columns = (
        "stockcode",
        "effective_from",
        "description",
        "effective_to",
        "is_current",
    )
    assert_matches_sql(
        store.latest()["versions"].select(*columns),
        data_dir,
        history_sql.PRODUCT_VERSION_HISTORY,
    )


def test_warehouse(spark, tmp_path, data_dir, feed):
    target = Warehouse(spark, f"{tmp_path}/store")
    feed("staged_lines", lambda lines_df: warehouse.load_continuously(lines_df, target))
    facts_df = denormalize_facts(target.published()).select(
        *GRAIN, "description", "effective_from"
    )
    expected_sql = f"select {SALE}, description, effective_from from ({loads_sql.FIRST_LOAD_FACTS})"
    assert_matches_sql(facts_df, data_dir, expected_sql)
    assert constraint_checks(target.published()).filter("violations > 0").isEmpty()


def test_batch_and_streaming_loads_cannot_share_warehouse(spark, tmp_path):
    write_rows(tmp_path / "arrivals/0.parquet", [sale()], STAGED_LINES)
    stream_df = read_stream(spark, f"{tmp_path}/arrivals", STAGED_LINES)
    batch_df = create_sales_df(spark, sale())
    batch_target = Warehouse(spark, f"{tmp_path}/loaded")
    stream_target = Warehouse(spark, f"{tmp_path}/streamed")
    load(batch_target, batch_df)
    warehouse.load_continuously(stream_df, stream_target).awaitTermination()
    with pytest.raises(SettingsError):
        warehouse.load_continuously(stream_df, batch_target)
    with pytest.raises(SettingsError):
        load(stream_target, batch_df)


def run_stream(spark, tmp_path, start_query, *lines):
    input_dir = tmp_path / "arrivals"
    write_rows(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", lines, STAGED_LINES
    )
    start_query(read_stream(spark, str(input_dir), STAGED_LINES)).awaitTermination()


def test_micro_batch_prunes_unaffected_month_partitions(spark, tmp_path):
    store = sales.get_sales_store(spark, f"{tmp_path}/store")
    start_query = partial(sales.pass_sales_once, store=store)
    run_stream(
        spark,
        tmp_path,
        start_query,
        sale("2022-01-10"),
        sale("2022-02-10"),
        sale("2022-03-10"),
    )
    # Corrupt the February partition so that any attempt to read it fails.
    (february_file,) = (tmp_path / "store").rglob("sale_month=202202/*.parquet")
    february_file.write_bytes(b"damaged")
    run_stream(
        spark,
        tmp_path,
        start_query,
        sale("2022-01-10"),
        sale("2022-01-11"),
        sale("2022-03-10"),
    )
    assert store.latest().in_months("sales", lambda month: month != 202202).count() == 3


def test_micro_batch_updates_only_affected_products(spark, tmp_path, monkeypatch):
    target = Warehouse(spark, f"{tmp_path}/store")
    revised_stockcodes = []

    def revise_versions_spy(*args, revise=warehouse.revise_versions):
        revised_stockcodes.append(collect_sorted_rows(revise(*args), "stockcode"))
        return revise(*args)

    monkeypatch.setattr(warehouse, "revise_versions", revise_versions_spy)
    start_query = partial(warehouse.load_continuously, warehouse=target)
    run_stream(
        spark,
        tmp_path,
        start_query,
        sale("2022-01-10"),
        sale("2022-01-10", stockcode="quiet"),
    )
    run_stream(spark, tmp_path, start_query, sale("2022-02-10", "Cup"))
    unaffected_files = find_matching_files(
        target.published()["dim_product"], lambda df: df.filter("stockcode = 'quiet'")
    )
    run_stream(spark, tmp_path, start_query, sale("2022-03-10", "Jug"))

    snapshot = target.published()
    assert revised_stockcodes[1:] == [[("0042",)] * 2, [("0042",)] * 3]
    assert (
        find_matching_files(
            snapshot["dim_product"], lambda df: df.filter("stockcode = 'quiet'")
        )
        == unaffected_files
    )
    assert snapshot["dim_product"].count() == row_count(snapshot, "dim_product") == 4
