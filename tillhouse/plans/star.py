"""Steps that update a draft snapshot of the star schema, shared by batch and streaming loads."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import HistoryError, ValidationError
from tillhouse.operators.dimensions import (
    assign_keys,
    new_members,
    visits,
    with_calendar_attributes,
)
from tillhouse.operators.facts import (
    fact_amount,
    repoint,
    resolve_keys,
    filter_since,
    with_dimension_keys,
)
from tillhouse.operators.frames import semi_join, prefilter_by_keys, reset_partitioning
from tillhouse.operators.history import merge_versions
from tillhouse.operators.history_checks import (
    find_blocking_products,
    history_checks,
    summarize_history,
)
from tillhouse.operators.integrity import get_boundary_facts, fact_checks
from tillhouse.operators.validity import HistoryStats, with_valid_version
from tillhouse.schemas import (
    BUSINESS_KEYS,
    FACT_SALES,
    GRAIN_BY_TIME,
    MEMBER_DIMENSIONS,
    UNVERSIONED_DIMENSIONS,
    STAR_TABLES,
)
from tillhouse.session import run_concurrently, scratch_folder
from tillhouse.sources.months import to_month_key
from tillhouse.sources.snapshots import (
    SnapshotTransaction,
    Snapshot,
    find_matching_files,
)
from tillhouse.sources.tables import save_with_metrics
from tillhouse.sources.warehouse import (
    get_max_key,
    get_dimension_keys,
    row_count,
    write_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scope:
    """The materialized ``visits`` of the lines being loaded, with their ``count`` and time range."""

    visits: DataFrame
    count: int
    first_sale: datetime | None
    last_sale: datetime | None

    @classmethod
    def of(cls, lines: DataFrame) -> "Scope":
        """Build the scope with a single scan of ``lines``, shared by all unversioned dimensions."""
        time_bounds = (
            F.min("first_sale").alias("first"),
            F.max("last_sale").alias("last"),
        )
        saved, metrics = save_with_metrics(
            visits(lines), scratch_folder(lines.sparkSession, "visits"), *time_bounds
        )
        return cls(saved, metrics["row_count"], metrics["first"], metrics["last"])

    def members_in(self, snapshot: Snapshot, table: str) -> DataFrame:
        """Return the dimension's keys, prefiltered without a shuffle if the dimension is larger than the scope."""
        keys = get_dimension_keys(snapshot, table)
        if row_count(snapshot, table) <= self.count:
            return keys
        return prefilter_by_keys(keys, BUSINESS_KEYS[table], self.visits, self.count)


@dataclass(frozen=True)
class ProductSubset:
    """The products whose stock codes appear in the materialized ``rows``; ``count`` is the row count."""

    rows: DataFrame
    count: int

    def rows_in(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to these products."""
        return semi_join(
            prefilter_by_keys(table, ["stockcode"], self.rows, self.count),
            self.rows,
            ["stockcode"],
        )

    def remove_from(self, draft: SnapshotTransaction, table: str) -> int:
        """Delete these products from a table, rewriting only the affected files. Return the deleted row count."""
        files = find_matching_files(draft[table], self.rows_in)
        if not files:
            return 0
        existing = draft.read(table, files)
        draft.leave_out(table, files)
        stock_codes = reset_partitioning(
            self.rows.select("stockcode").distinct(), ["stockcode"]
        )
        remaining = existing.join(stock_codes, "stockcode", "left_anti").select(
            *existing.columns
        )
        original_count, (_, metrics) = run_concurrently(
            draft.store.spark, existing.count, partial(draft.append, table, remaining)
        )
        return original_count - metrics["row_count"]


@dataclass(frozen=True)
class MergedHistory:
    """The validated product ``versions`` merged by a load.

    Only sales of the products in ``changes``, at or after ``changed_from``, may now map to a different version.
    """

    versions: DataFrame
    shape: HistoryStats
    changes: ProductSubset
    first_change: datetime | None


def format_history_failure(checks: DataFrame) -> str | None:
    """Return an error message listing each failed check from ``history_checks``, or None if all passed."""
    failures = ", ".join(
        f"{name}={violations}" for name, violations in checks.collect() if violations
    )
    return f"The product history failed its checks: {failures}" if failures else None


def format_fact_failure(checks: DataFrame) -> str | None:
    """Return an error message with all violation counts from ``fact_checks``, or None if all are zero."""
    counts = dict(checks.collect())
    summary = ", ".join(f"{name}={violations}" for name, violations in counts.items())
    return f"The facts failed their checks: {summary}" if any(counts.values()) else None


def read_table_since(
    snapshot: Snapshot, table: str, start_time: datetime | None
) -> DataFrame:
    """Read rows from ``start_time`` onward, pruning files from earlier months. Return no rows if it is None."""
    return filter_since(
        snapshot.in_months(
            table,
            lambda month: start_time is not None and month >= to_month_key(start_time),
        ),
        start_time,
    )


def _add_members(draft: SnapshotTransaction, table: str, scope: Scope) -> None:
    write_table(
        draft,
        table,
        new_members(
            scope.visits, scope.members_in(draft, table), get_max_key(draft, table)
        ),
    )


def _add_dates(draft: SnapshotTransaction, days: DataFrame) -> None:
    existing = draft["dim_date"].select("date_key", "full_date")
    dates = existing.unionByName(
        new_members(days, existing, get_max_key(draft, "dim_date"))
    )
    write_table(draft, "dim_date", with_calendar_attributes(dates), whole=True)


def load_members(
    draft: SnapshotTransaction, lines: DataFrame, extra_days: DataFrame | None = None
) -> Scope:
    """Insert new dates, customers, countries and invoices from ``lines``, plus any new dates in ``extra_days``."""
    scope = Scope.of(lines)
    days = scope.visits.select("full_date")
    if extra_days is not None:
        days = days.union(extra_days.select("full_date"))
    dimension_jobs = (
        partial(_add_members, draft, table, scope) for table in MEMBER_DIMENSIONS
    )
    run_concurrently(
        draft.store.spark, partial(_add_dates, draft, days), *dimension_jobs
    )
    return scope


def _history_error(draft: SnapshotTransaction, merged: DataFrame) -> HistoryError:
    # Save the diagnostics outside the draft, which is about to be discarded.
    path = f"{draft.store.folder.path}/refusals/{uuid.uuid4().hex}"
    invalid_products = find_blocking_products(
        merged, F.expr("count_if(action = 'untouched') as leftover_versions")
    )
    blockers, metrics = save_with_metrics(
        invalid_products, path, F.min("stockcode").alias("first")
    )
    details = f"All {metrics['row_count']} products at fault are listed in {path} (the first: {metrics['first']})"
    return HistoryError(
        f"{format_history_failure(history_checks(blockers))}. {details}", blockers
    )


def load_products(
    draft: SnapshotTransaction,
    versions: DataFrame,
    *,
    only: ProductSubset | None = None,
    keep_leftovers: bool = True,
) -> MergedHistory:
    """Upsert ``versions`` into the product dimension and validate the result.

    ``only`` restricts the merge to a subset of products. Existing versions missing from ``versions``
    are retained unless ``keep_leftovers`` is false.
    """
    existing = only.rows_in(draft["dim_product"]) if only else draft["dim_product"]
    merged, removed_count = run_concurrently(
        draft.store.spark,
        partial(merge_versions, existing, versions, get_max_key(draft, "dim_product")),
        lambda: only.remove_from(draft, "dim_product") if only else 0,
    )
    if not keep_leftovers:
        merged = merged.filter("action != 'untouched'")
    measures = (
        F.count("changed_from").alias("changes"),
        F.min("changed_from").alias("first_change"),
    )
    (saved, metrics), summary = run_concurrently(
        draft.store.spark,
        partial(
            write_table,
            draft,
            "dim_product",
            merged,
            *measures,
            whole=not only,
            replacing=removed_count,
        ),
        summarize_history(merged).first,
    )
    if not summary.sound:
        raise _history_error(draft, saved)
    stats = HistoryStats(summary.longest_history, may_overlap=False)
    changes = ProductSubset(
        saved.filter("changed_from is not null"), metrics["changes"]
    )
    return MergedHistory(saved, stats, changes, metrics["first_change"])


def _filter_affected_facts(facts: DataFrame, history: MergedHistory) -> DataFrame:
    """Return the facts of each changed product dated at or after that product's earliest change."""
    changes = history.changes
    first_changes = changes.rows.groupBy(F.col("stockcode").alias("_product")).agg(
        F.min("changed_from").alias("_since")
    )
    return prefilter_by_keys(facts, ["stockcode"], changes.rows, changes.count).join(
        reset_partitioning(first_changes, ["_product"]),
        F.expr("stockcode = _product and invoicedate >= _since"),
        "left_semi",
    )


def _rewrite_rekeyed_facts(
    draft: SnapshotTransaction, history: MergedHistory
) -> list[str]:
    """Append rekeyed copies of files containing facts whose product version changed, and return the stale files."""
    validated = draft.state.get("validated")
    base = draft.base
    rekey = partial(repoint, versions=history.versions, shape=history.shape)

    def find_rekeyed_facts(facts: DataFrame) -> DataFrame:
        candidates = _filter_affected_facts(facts, history) if validated else facts
        return rekey(candidates).filter("product_key is distinct from old_product_key")

    existing = (
        read_table_since(base, "fact_sales", history.first_change)
        if validated
        else base["fact_sales"]
    )
    files = find_matching_files(existing, find_rekeyed_facts)
    if files:
        stale_facts = draft.read("fact_sales", files)
        rewrite = partial(
            draft.append, "fact_sales", rekey(stale_facts).select(*FACT_SALES.names)
        )
        (_, metrics), original_count = run_concurrently(
            draft.store.spark, rewrite, stale_facts.count
        )
        if metrics["row_count"] != original_count:
            raise ValidationError(
                f"Repointing wrote {metrics['row_count']} facts in place of {original_count}"
            )
    return files


def _add_facts(
    draft: SnapshotTransaction, sales: DataFrame, scope: Scope, history: MergedHistory
) -> DataFrame:
    versioned = with_valid_version(sales, history.versions, shape=history.shape)
    business_keys = scope.visits.selectExpr(
        "invoiceno", "customerid", "country", "first_sale as invoicedate"
    )
    # Use left joins so a sale with a missing dimension key fails validation instead of being silently dropped.
    key_lookup = resolve_keys(
        business_keys,
        [scope.members_in(draft, table) for table in UNVERSIONED_DIMENSIONS],
        "left",
    )
    # Compute the wide amount column after the joins to keep it out of their shuffles.
    keyed = with_dimension_keys(versioned, key_lookup).withColumn(
        "line_amount", fact_amount()
    )
    facts = keyed.selectExpr("*", "version.product_key", "1 as line_count").select(
        *FACT_SALES.names[1:]
    )
    with_sales_key = assign_keys(
        facts, "sales_key", get_max_key(draft, "fact_sales"), GRAIN_BY_TIME
    )
    return write_table(draft, "fact_sales", with_sales_key)[0]


def load_facts(
    draft: SnapshotTransaction, sales: DataFrame, scope: Scope, history: MergedHistory
) -> None:
    """Rekey existing facts, insert the output of ``find_unloaded_sales``, and validate both.

    Once a warehouse has been validated, only new facts and those dated from a change to their product are checked.
    """
    stale_files, new_facts = run_concurrently(
        draft.store.spark,
        partial(_rewrite_rekeyed_facts, draft, history),
        partial(_add_facts, draft, sales, scope, history),
    )
    draft.leave_out("fact_sales", stale_files)
    if draft.state.get("validated"):
        to_validate = new_facts.unionByName(
            _filter_affected_facts(
                read_table_since(draft, "fact_sales", history.first_change), history
            )
        )
    else:
        to_validate = draft["fact_sales"]
    # Check the boundary facts first; join the full set to count violations only if that check fails.
    if format_fact_failure(
        fact_checks(get_boundary_facts(to_validate), history.versions)
    ):
        raise ValidationError(
            format_fact_failure(fact_checks(to_validate, history.versions))
        )
    draft.state["validated"] = True
    log.info(
        "Rows per table: %s", {table: row_count(draft, table) for table in STAR_TABLES}
    )
