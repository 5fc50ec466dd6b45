"""Tests for snapshots, the run log, CSV exports and the shared directory."""

import csv
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import parse_datetime, create_df, collect_sorted_rows, write_rows
from tillhouse.errors import PublishConflictError, RunIdInUseError, SettingsError
from tillhouse.schemas import LOAD_RUNS, LONG, TEXT, TIMESTAMP, schema_of
from tillhouse.session import run_concurrently, scratch_space, shared_folder
from tillhouse.sources import exports
from tillhouse.sources.runlog import RunLog
from tillhouse.sources.snapshots import SnapshotStore
from tillhouse.sources.tables import set_aside

ID_SCHEMA = schema_of(id=LONG)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, f"{tmp_path}/store", {"a": ID_SCHEMA, "b": ID_SCHEMA})


def append(store, name, start, end):
    with store.draft() as draft:
        draft.append(name, store.spark.range(start, end, numPartitions=1))


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_commit_is_atomic_and_readers_have_snapshot_isolation(spark, store):
    append(store, "a", 0, 2)
    old_snapshot = store.latest()
    with store.draft() as draft:
        draft.replace("a", spark.range(5, 6))
        draft.append("b", spark.range(7, 8))
        assert store.latest().paths == old_snapshot.paths
    assert [ids(df) for df in store.latest().values()] == [[5], [7]]
    assert [ids(df) for df in old_snapshot.values()] == [[0, 1], []]


def test_failed_draft_leaves_no_orphan_files(spark, store, tmp_path):
    append(store, "a", 0, 2)
    files = set(tmp_path.rglob("*"))
    with pytest.raises(OSError), store.draft() as draft:
        draft.replace("a", spark.range(9))
        raise OSError("lost the connection")
    assert set(tmp_path.rglob("*")) == files


def test_concurrent_commit_raises_publish_conflict(spark, store):
    with pytest.raises(PublishConflictError), store.draft() as stale_draft:
        stale_draft.append("a", spark.range(9))
        append(store, "a", 0, 1)
    assert ids(store.latest()["a"]) == [0]


def test_file_can_be_excluded_from_partitioned_directory(spark, store, tmp_path):
    for n in range(2):
        write_rows(
            tmp_path / f"elsewhere/year={n}/rows.parquet", [{"id": n}], ID_SCHEMA
        )
    with store.draft() as draft:
        draft.link("a", f"{tmp_path}/elsewhere")
        draft.leave_out("a", [f"file:{tmp_path}/elsewhere/year=0/rows.parquet"])
        with pytest.raises(ValueError, match="not part of"):
            draft.leave_out("a", [f"file:{tmp_path}/unknown.parquet"])
    assert ids(store.latest()["a"]) == [1]


def test_compaction_preserves_rows(store):
    for start in (4, 0, 2):
        append(store, "a", start, start + 2)
    store.compact("a", "id")
    compacted_df = store.latest()["a"]
    assert (ids(compacted_df), len(compacted_df.inputFiles())) == (list(range(6)), 1)


def test_only_successful_run_advances_watermark(spark, tmp_path):
    log = RunLog(spark, f"{tmp_path}/runs")
    with log.run("first", "full") as run:
        assert collect_sorted_rows(log.entries(), "run_id", "status") == [
            ("first", "RUNNING")
        ]
        run.watermark_end = parse_datetime("2022-03-13 02:30:00.000007")
    with pytest.raises(OSError), log.run("second", "incremental") as run:
        run.watermark_end = parse_datetime("2023-01-01")
        raise OSError("lost the connection")
    with log.run("third", "incremental") as run:
        assert run.watermark_start == parse_datetime("2022-03-13 02:30:00.000007")
    failed_df = log.entries().filter("status = 'FAILED'")
    assert collect_sorted_rows(
        failed_df, "run_id", "watermark_end", "error_message"
    ) == [("second", None, "lost the connection")]


def test_run_log_continues_previous_log_despite_clock_skew(spark, tmp_path):
    old_run = {
        "run_id": "old",
        "status": "SUCCESS",
        "watermark_end": parse_datetime("2032-01-01"),
        "finished_at": parse_datetime("2999-01-01"),
    }
    log = RunLog(spark, f"{tmp_path}/runs", create_df(spark, [old_run], LOAD_RUNS))
    with log.run("repair", "full") as run:
        assert run.watermark_start == parse_datetime("2032-01-01")
        run.watermark_end = parse_datetime("2022-01-01")
    with log.run("next", "incremental") as run:
        assert run.watermark_start == parse_datetime("2022-01-01")
    for used_run_id in ("old", "repair"):
        with pytest.raises(RunIdInUseError), log.run(used_run_id, "full"):
            pass
    assert collect_sorted_rows(log.entries(), "status") == [("SUCCESS",)] * 3


def test_csv_export_round_trips(spark, tmp_path):
    # Synthetic strings covering common CSV quoting, escaping and null-handling edge cases.
    texts = [None, "", " ", " 007 ", "a,b", '"', '""', 'say "hi",']
    texts += ["a\nb", "a\r\nb", "a\rb", "a\r", "\\", '\\"', "茶", "null"]
    timestamps = [
        None,
        datetime(1, 1, 2),
        parse_datetime("1582-10-10"),
        parse_datetime("2022-03-13 02:30:00.000007"),
        datetime(9999, 12, 30),
    ]
    schema = schema_of(id=LONG, time=TIMESTAMP, text=TEXT)
    df = create_df(
        spark,
        [
            {"id": n, "text": text, "time": timestamps[n % 5]}
            for n, text in enumerate(texts)
        ],
        schema,
    )
    exports.export_csv(spark, {"table": spark.range(50)}, str(tmp_path))
    exports.export_csv(spark, {"table": df.repartition(3)}, str(tmp_path))
    assert collect_sorted_rows(
        exports.read_export(spark, str(tmp_path), "table", schema)
    ) == collect_sorted_rows(df)

    parsed_texts = {}
    for part_path in tmp_path.glob("table/*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            parsed_texts |= {
                int(row["id"]): row["text"] for row in csv.DictReader(csv_file)
            }
    assert parsed_texts == {row_id: text or "" for row_id, text in enumerate(texts)}


def read_exported_ids_and_files(store, export_dir: Path):
    exports.export_snapshot(store.latest(), ["a"], str(export_dir))
    return ids(exports.read_export(store.spark, str(export_dir), "a", ID_SCHEMA)), set(
        export_dir.glob("a/*.csv")
    )


def test_snapshot_export_is_incremental(spark, store, tmp_path):
    append(store, "a", 0, 2)
    first_export = read_exported_ids_and_files(store, tmp_path)
    assert read_exported_ids_and_files(store, tmp_path) == first_export

    append(store, "a", 2, 3)
    exported_ids, files = read_exported_ids_and_files(store, tmp_path)
    assert exported_ids == [0, 1, 2]
    assert files > first_export[1]

    with store.draft() as draft:
        draft.replace("a", spark.range(7, 8))
    assert read_exported_ids_and_files(store, tmp_path)[0] == [7]


def test_export_retry_does_not_duplicate_appended_rows(store, tmp_path, monkeypatch):
    append(store, "a", 0, 1)
    read_exported_ids_and_files(store, tmp_path)
    append(store, "a", 1, 2)

    def write_then_fail(*args, write=exports._write):
        write(*args)
        raise OSError("lost the connection")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(exports, "_write", write_then_fail)
        read_exported_ids_and_files(store, tmp_path)
    assert read_exported_ids_and_files(store, tmp_path)[0] == [0, 1]


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_space_removes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with scratch_space(spark):
        with scratch_space(spark):
            (inner_df,) = run_concurrently(
                spark, lambda: set_aside(spark.range(1), "inner")
            )
        outer_df = set_aside(spark.range(1), "outer")
        assert (exists_on_disk(inner_df), exists_on_disk(outer_df)) == (False, True)
    assert (
        exists_on_disk(outer_df),
        exists_on_disk(set_aside(spark.range(1), "lasting")),
    ) == (False, True)


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
