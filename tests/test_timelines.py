"""Tests for the window, interval and SCD Type 2 operators, checked against brute-force implementations."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.awkward import inconsistent_versions, staged_lines
from tests.support import (
    parse_datetime,
    create_df,
    collect_sorted_rows,
    sale,
    create_sales_df,
    version,
)
from tillhouse.errors import MissingColumnsError
from tillhouse.operators import validity
from tillhouse.operators.history import (
    derive_versions,
    merge_versions,
    find_reverted_versions,
)
from tillhouse.operators.history_checks import (
    audit,
    summarize_history,
    count_overlaps,
    find_overlapping_pairs,
)
from tillhouse.operators.intervals import (
    BLOCK_KEYS,
    explode_timestamp_blocks,
    explode_interval_blocks,
)
from tillhouse.operators.ordered import (
    with_running_aggregates,
    with_next,
    with_previous,
)
from tillhouse.schemas import DIM_PRODUCT, INT, TEXT, TIMESTAMP, schema_of


def effective_end(row: dict) -> datetime:
    return row["effective_to"] or datetime.max


def test_bucketed_windows_match_standard_windows(spark):
    rng = random.Random(1)
    events = [
        {
            "key": rng.choice("aaab"),
            "time": datetime(1969, 6, 1) + timedelta(days=rng.randrange(2000)),
            "id": event_id,
        }
        for event_id in range(300)
    ]
    df = create_df(
        spark, events, schema_of(key=TEXT, time=TIMESTAMP, id=INT)
    ).withColumn("total", F.col("id"))
    window_args = (["key"], ["time", "id"])
    df = with_next(
        with_previous(df, *window_args, "id", "before"), *window_args, "id", "after"
    )

    expected = []
    for key in "ab":
        ids = [
            event_id
            for _, event_id in sorted(
                (event["time"], event["id"]) for event in events if event["key"] == key
            )
        ]
        expected += zip(ids, [None, *ids], [*ids[1:], None], itertools.accumulate(ids))
    assert collect_sorted_rows(
        with_running_aggregates(df, *window_args, {"total": F.sum}),
        "id",
        "before",
        "after",
        "total",
    ) == sorted(expected)


def test_timestamp_shares_one_block_with_each_containing_interval(spark):
    adjacent_timestamps = [
        parse_datetime("2022-03-05") + timedelta(microseconds=offset)
        for offset in range(6)
    ]
    timestamps = [
        datetime.min,
        parse_datetime("1969-12-31 23:59:59.999999"),
        *adjacent_timestamps,
        parse_datetime("9999-12-31"),
    ]
    intervals = list(itertools.product(timestamps, [*timestamps, None]))
    intervals_df = create_df(
        spark,
        [{"a": a, "b": b} for a, b in intervals],
        schema_of(a=TIMESTAMP, b=TIMESTAMP),
    )
    timestamps_df = create_df(
        spark, [{"time": ts} for ts in timestamps], schema_of(time=TIMESTAMP)
    )
    joined_df = explode_interval_blocks(intervals_df, "a", "b").join(
        explode_timestamp_blocks(timestamps_df, "time"), list(BLOCK_KEYS)
    )
    expected = [
        (a, b, ts)
        for a, b in intervals
        for ts in timestamps
        if a <= ts < (b or datetime.max)
    ]
    actual = joined_df.select("a", "b", "time").toArrow().to_pydict()
    assert Counter(zip(*actual.values())) == Counter(expected)


def test_reverted_description_creates_new_version(spark):
    lines_df = create_sales_df(
        spark,
        sale("2022-01-01", "A"),
        sale("2022-03-01", " A "),
        sale("2022-03-01", "Z"),
        sale("2022-03-02", "B"),
        sale("2022-09-01", "B"),
        sale("2023-01-01", "A"),
    )
    assert collect_sorted_rows(
        derive_versions(lines_df),
        "effective_from",
        "description",
        "effective_to",
        "is_current",
    ) == [
        (parse_datetime("2022-01-01"), "A", parse_datetime("2022-03-02"), False),
        (parse_datetime("2022-03-02"), "B", parse_datetime("2023-01-01"), False),
        (parse_datetime("2023-01-01"), "A", None, True),
    ]


@pytest.mark.parametrize(
    "page_size", [1000, 24, 5], ids=["no pages", "pages", "pages of pages"]
)
@pytest.mark.parametrize("may_overlap", [True, False], ids=["damaged", "disjoint"])
def test_point_in_time_join_selects_latest_valid_version(
    spark, monkeypatch, page_size, may_overlap
):
    monkeypatch.setattr(validity, "PAGE_SIZE", page_size)
    rng = random.Random(page_size)
    versions = inconsistent_versions(rng)
    lines = staged_lines(rng, 400)
    stats = None
    if not may_overlap:
        for row, next_row in itertools.pairwise(versions):
            if row["stockcode"] == next_row["stockcode"]:
                row["effective_to"] = min(
                    effective_end(row), next_row["effective_from"]
                )
        stats = validity.HistoryStats(
            max(Counter(row["stockcode"] for row in versions).values()), may_overlap
        )

    def get_expected_match(stockcode: str, ts: datetime) -> tuple:
        matches = [
            v
            for v in versions
            if v["stockcode"] == stockcode
            and v["effective_from"] <= ts < effective_end(v)
        ]
        return (
            stockcode,
            ts,
            len(matches),
            matches[-1]["product_key"] if matches else None,
        )

    joined_df = validity.with_valid_version(
        create_sales_df(spark, *lines),
        create_df(spark, versions, DIM_PRODUCT),
        shape=stats,
    )
    actual = collect_sorted_rows(
        joined_df,
        "stockcode",
        "invoicedate",
        "covering_versions",
        "version.product_key",
    )
    assert Counter(actual) == Counter(
        get_expected_match(line["stockcode"], line["invoicedate"]) for line in lines
    )


def test_finds_and_counts_overlaps_including_duplicate_versions(spark):
    rng = random.Random(2)
    versions = inconsistent_versions(rng, 60)
    versions += [
        row | {"product_key": -row["product_key"], "effective_to": None}
        for row in versions[::7]
    ]
    expected_pairs = [
        (*sorted([a["product_key"], b["product_key"]]), a["stockcode"])
        for a, b in itertools.combinations(versions, 2)
        if a["stockcode"] == b["stockcode"]
        and a["effective_from"] < effective_end(b)
        and b["effective_from"] < effective_end(a)
    ]
    versions_df = create_df(spark, versions, DIM_PRODUCT)
    assert collect_sorted_rows(
        find_overlapping_pairs(versions_df), "first_key", "second_key", "stockcode"
    ) == sorted(expected_pairs)
    assert Counter(dict(count_overlaps(versions_df).collect())) == Counter(
        stockcode for *_, stockcode in expected_pairs
    )


@pytest.mark.parametrize(
    ("first", "sound", "damage"),
    [
        ({}, True, None),
        ({"effective_to": parse_datetime("2022-05-01")}, True, "invalid_boundaries"),
        ({"effective_to": parse_datetime("2022-07-01")}, False, "invalid_boundaries"),
        ({"is_current": True}, False, "invalid_current"),
        ({"effective_from": parse_datetime("2022-06-01")}, False, "duplicate_versions"),
    ],
    ids=["whole", "gap", "overlap", "two current", "stored twice"],
)
def test_history_gap_is_publishable_but_fails_audit(spark, first, sound, damage):
    versions_df = create_df(
        spark,
        [version(1, "2022-01-01", "2022-06-01") | first, version(2, "2022-06-01")],
        DIM_PRODUCT,
    )
    assert summarize_history(versions_df).first() == (sound, 2)
    audit_result = audit(versions_df).first()
    assert audit_result.status == ("FAILED" if damage else "PASSED")
    assert damage is None or audit_result[damage] == 1


def test_similar_reverted_description_is_flagged_as_likely_typo(spark):
    names = ["Tea Mug", "Tea Mgu", "Tea Mug", "Winter Beaker", "Tea Mug", "Cup"]
    versions = [
        version(key, f"2022-0{key}-01", description=name)
        for key, name in enumerate(names, 1)
    ]
    reverted_df = find_reverted_versions(create_df(spark, versions, DIM_PRODUCT))
    assert collect_sorted_rows(reverted_df, "description", "likely_typo") == [
        ("Tea Mgu", True),
        ("Winter Beaker", False),
    ]


def test_merge_rejects_dimension_without_scd2_columns(spark):
    versions_df = create_df(spark, [], DIM_PRODUCT)
    with pytest.raises(MissingColumnsError, match="effective_to, is_current"):
        merge_versions(versions_df.drop("is_current", "effective_to"), versions_df, 0)
