"""Data quality rules, per-extract metrics, and the quality gate that rejects failing extracts.

Rules are evaluated before missing values are filled, so defaults never mask missing data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.functions.sales import MIN_QUANTITY, is_cancellation
from tillhouse.functions.text import is_blank, strip
from tillhouse.operators.cleaning import clean_fields, is_parseable, parse_measures
from tillhouse.operators.frames import column, spread


@dataclass(frozen=True)
class QualityRule:
    """A row-level check that fails when more than ``threshold`` percent of an extract's rows violate it.

    ``broken`` returns the violation condition, evaluated on rows whose measures are parsed and whose
    other fields are raw. A failed ``critical`` rule rejects the extract; other failures are warnings.
    """

    name: str
    broken: Callable[[], Column]
    threshold: Decimal
    critical: bool = False


def _is_invalid_quantity() -> Column:
    is_cancelled = F.coalesce(is_cancellation(strip("invoiceno")), F.lit(False))
    return F.isnull("quantity") | ((F.col("quantity") < MIN_QUANTITY) & ~is_cancelled)


def _make_blank_check(name: str) -> Callable[[], Column]:
    return lambda: is_blank(F.col(name))


# Default rules. Thresholds are percentages.
RULES = (
    QualityRule("quantity_positive", _is_invalid_quantity, Decimal("0.3")),
    QualityRule(
        "unitprice_positive",
        lambda: F.expr("unitprice is null or unitprice <= 0"),
        Decimal("0.5"),
    ),
    QualityRule(
        "invoicedate_not_null",
        lambda: F.isnull("invoicedate"),
        Decimal(0),
        critical=True,
    ),
    QualityRule(
        "invoiceno_not_null", _make_blank_check("invoiceno"), Decimal(0), critical=True
    ),
    QualityRule(
        "stockcode_not_null", _make_blank_check("stockcode"), Decimal(0), critical=True
    ),
    QualityRule("country_not_null", _make_blank_check("country"), Decimal(0)),
    QualityRule("customerid_not_null", _make_blank_check("customerid"), Decimal(30)),
)


def with_thresholds(
    thresholds: Mapping[str, float], rules: Sequence[QualityRule] = RULES
) -> tuple[QualityRule, ...]:
    """Return ``rules`` with their percentage thresholds overridden by rule name."""
    unknown_rules = sorted(set(thresholds).difference(rule.name for rule in rules))
    if unknown_rules:
        raise SettingsError(f"Unknown quality rules: {', '.join(unknown_rules)}")
    if not all(0 <= percent <= 100 for percent in thresholds.values()):
        raise SettingsError("A threshold is a percentage from 0 to 100")
    return tuple(
        replace(rule, threshold=Decimal(str(thresholds.get(rule.name, rule.threshold))))
        for rule in rules
    )


def _is_critical(rules: Sequence[QualityRule]) -> Column:
    return F.col("rule_name").isin([rule.name for rule in rules if rule.critical])


def rule_violation_flags(rules: Sequence[QualityRule] = RULES) -> Column:
    """Build the ``_broken`` struct with one violation flag per rule. Measures must already be parsed."""
    return F.struct(*(rule.broken().alias(rule.name) for rule in rules)).alias(
        "_broken"
    )


def count_failures(
    raw: DataFrame, by: Sequence[Column | str], rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count ``failed_rows`` and ``total_rows`` per group and ``rule_name`` in a single scan.

    ``by`` is evaluated after the measures are parsed. If it is empty, the whole input is one group.
    """
    return count_flagged_failures(
        parse_measures(raw).select("*", rule_violation_flags(rules)), by, rules
    )


def count_flagged_failures(
    flagged: DataFrame, by: Sequence[Column | str], rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count failures like ``count_failures``, for rows that already have ``rule_violation_flags``."""
    count_exprs = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count_if(F.col("_broken")[rule.name]).alias("failed_rows"),
            F.count("*").alias("total_rows"),
        )
        for rule in rules
    ]
    return flagged.groupBy(*by).agg(F.inline(F.array(*count_exprs)))


def apply_thresholds(
    counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the failure percentage, threshold and PASS or FAIL ``status`` to failure counts. Empty groups pass."""
    thresholds = (
        F.when(F.col("rule_name") == rule.name, rule.threshold).cast("decimal(15, 12)")
        for rule in rules
    )
    threshold = F.coalesce(*thresholds)
    # Compare as decimals so that exactly 3 failures in 1,000 rows pass a 0.3% threshold.
    is_failed = F.col("failed_rows") * 100 > threshold * F.col("total_rows")
    return counts.withColumns(
        {
            "failure_percentage": F.expr(
                "coalesce(try_divide(100D * failed_rows, total_rows), 0D)"
            ),
            "threshold_percentage": threshold.cast("double"),
            "status": F.when(is_failed, "FAIL").otherwise("PASS"),
        }
    )


def compute_quality_metrics(
    raw: DataFrame,
    by: Sequence[str] = ("run_id",),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Compute quality metrics for a batch or stream of raw lines, with one row per group and rule."""
    return apply_thresholds(count_failures(raw, by, rules), rules)


def evaluate_quality_gate(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return each extract's rejection flag (``stopped``) and failed rules, split into ``critical`` and ``warnings``."""
    is_failed = F.col("status") == "FAIL"
    is_critical = _is_critical(rules)

    def collect_rule_names(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("rule_name")))), ","
        )

    return metrics.groupBy("run_id").agg(
        F.bool_or(is_failed & is_critical).alias("stopped"),
        collect_rule_names(is_failed & is_critical).alias("critical"),
        collect_rule_names(is_failed & ~is_critical).alias("warnings"),
        F.count_if(is_failed).cast("int").alias("failed_rules"),
        F.max("total_rows").alias("total_rows"),
    )


def filter_accepted_lines(raw: DataFrame, rejected_runs: DataFrame) -> DataFrame:
    """Return the lines whose ``run_id`` is not in ``rejected_runs``."""
    return raw.join(
        rejected_runs.selectExpr("run_id as _stopped_run"),
        F.expr("run_id <=> _stopped_run"),
        "left_anti",
    )


def reconcile_row_counts(
    raw: DataFrame, country_codes: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count each extract's rows by outcome: stopped, dropped, quarantined, duplicates or kept.

    Extracts are evaluated independently, and the five counts sum to ``received``.
    """
    gate_rules = [rule for rule in rules if rule.critical]
    decisions = evaluate_quality_gate(
        compute_quality_metrics(raw, rules=gate_rules), gate_rules
    ).select("run_id", "stopped")
    cleaned = clean_fields(spread(raw), country_codes).drop("_delivered")
    deduplicated = cleaned.groupBy(*map(column, cleaned.columns)).agg(
        F.count("*").alias("_copies")
    )
    counts = (
        deduplicated.withColumn("_readable", is_parseable())
        .groupBy("run_id")
        .agg(
            F.expr("sum(_copies) as received"),
            F.expr("sum(if(_dropped, _copies, 0)) as dropped"),
            F.expr(
                "sum(if(not _dropped and not _readable, _copies, 0)) as quarantined"
            ),
            F.expr("sum(if(not _dropped and _readable, _copies - 1, 0)) as duplicates"),
            F.expr("count_if(not _dropped and _readable) as kept"),
        )
    )
    return counts.join(decisions, "run_id").selectExpr(
        "run_id",
        "received",
        "if(stopped, received, 0) as stopped",
        *(
            f"if(stopped, 0, {name}) as {name}"
            for name in ("dropped", "quarantined", "duplicates", "kept")
        ),
    )


def join_run_outcomes(decisions: DataFrame, runs: DataFrame) -> DataFrame:
    """Left join each extract's quality gate decision to its warehouse run outcome on ``run_id``."""
    outcomes = runs.selectExpr(
        "run_id", "load_mode", "status as load_status", "watermark_end"
    )
    return decisions.select("run_id", "total_rows", "failed_rules", "stopped").join(
        outcomes, "run_id", "left"
    )
