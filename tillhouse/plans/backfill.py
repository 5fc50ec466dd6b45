"""Backfill facts by replaying one incremental load per arrival quarter, in order."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.facts import deduplicate_to_grain
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.watermarks import in_scope
from tillhouse.schemas import (
    FACT_AMOUNT,
    GRAIN,
    LONG,
    TEXT,
    TIMESTAMP,
    TYPED_LINES,
    schema_of,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshots import SnapshotTransaction, SnapshotStore

BACKFILLED_FACTS = schema_of(
    *(TYPED_LINES[name] for name in (*GRAIN, "quantity", "unitprice", "country")),
    line_amount=FACT_AMOUNT,
    source_lines=LONG,
)
BACKFILL_LOG = schema_of(
    arrival_quarter=TEXT,
    watermark_start=TIMESTAMP,
    watermark_end=TIMESTAMP,
    scope_lines=LONG,
    facts_added=LONG,
    facts_total=LONG,
    facts_missed=LONG,
)


def backfill_store(spark: SparkSession, folder: str) -> SnapshotStore:
    """Return the snapshot store for the backfill's ``facts`` table. Its state holds one ``log`` entry per load."""
    return SnapshotStore(spark, folder, {"facts": BACKFILLED_FACTS})


def _format_quarter(quarter: date) -> str:
    return f"{quarter.year:04d}-Q{quarter.month // 3 + 1}"


def _count_new_sales_by_quarter(lines: DataFrame) -> dict[date, int]:
    """Map the start date of each quarter with arrivals to the number of sales first seen in it."""
    quarter = F.expr("trunc(to_date(arrived_at), 'quarter') as quarter")
    first_seen_counts = (
        lines.groupBy(*GRAIN)
        .agg(F.min("arrived_at").alias("arrived_at"))
        .groupBy(quarter)
        .count()
    )
    counts, quarters = run_concurrently(
        lines.sparkSession,
        first_seen_counts.collect,
        lines.select(quarter).distinct().collect,
    )
    return {row.quarter: 0 for row in quarters} | dict(counts)


def _load_quarter(
    draft: SnapshotTransaction, lines: DataFrame, quarter: date, sales_seen: int
) -> None:
    """Append one load's facts and log entry. No upsert is needed, as no loaded fact is later than the watermark."""
    log = draft.state.setdefault("log", [])
    watermark, loaded_count = (
        (log[-1]["watermark_end"], log[-1]["facts_total"]) if log else (None, 0)
    )
    has_arrived = F.col("arrived_at") < F.add_months(
        F.lit(quarter.isoformat()), 3
    ).cast(TIMESTAMP)
    batch = lines.filter(
        has_arrived
        & in_scope("incremental", watermark and datetime.fromisoformat(watermark))
    )
    _, metrics = draft.append(
        "facts",
        deduplicate_to_grain(batch).select(*BACKFILLED_FACTS.names),
        F.expr("coalesce(sum(source_lines), 0) as lines"),
        F.expr("max(invoicedate) as last_sale"),
    )
    log.append(
        {
            "arrival_quarter": _format_quarter(quarter),
            "watermark_start": watermark,
            "watermark_end": metrics["last_sale"] or watermark,
            "scope_lines": metrics["lines"],
            "facts_added": metrics["row_count"],
            "facts_total": loaded_count + metrics["row_count"],
            "facts_missed": sales_seen - loaded_count - metrics["row_count"],
        }
    )


def replay_by_quarter(lines: DataFrame, store: SnapshotStore) -> DataFrame:
    """Run one incremental load per quarter of ``arrived_at``, and return the log of those loads.

    ``facts_missed`` counts the late-arriving sales skipped by the watermark. Facts and their log entry
    are committed atomically, so an interrupted backfill resumes after its last logged quarter.
    """
    last_loaded_quarter = max(
        (entry["arrival_quarter"] for entry in store.latest().state.get("log", ())),
        default="",
    )
    sales_seen = 0
    for quarter, new_sales_count in sorted(_count_new_sales_by_quarter(lines).items()):
        sales_seen += new_sales_count
        if _format_quarter(quarter) > last_loaded_quarter:
            with store.draft() as transaction:
                _load_quarter(transaction, lines, quarter, sales_seen)
    entries = [
        [entry[name] for name in BACKFILL_LOG.names]
        for entry in store.latest().state.get("log", ())
    ]
    return literal_frame(store.spark, entries, BACKFILL_LOG)
