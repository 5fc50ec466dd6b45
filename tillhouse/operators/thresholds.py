"""Fit thresholds for non-critical data quality rules from historical extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.quality import (
    RULES,
    QualityRule,
    count_failures,
    apply_thresholds,
)
from tillhouse.session import materialize

# Scales a median absolute deviation (MAD) to the standard deviation of normally distributed data.
_MAD_TO_STDDEV = 1.4826


def dated_metrics(
    raw_lines: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute non-critical rule metrics per extract, with its median ``sale_day`` (days since the Unix epoch).

    Run IDs are unordered, so extracts are dated by the median, which is robust to late or mistyped dates.
    """
    rules = [rule for rule in rules if not rule.critical]
    daily_counts = count_failures(
        raw_lines, ["run_id", F.expr("unix_date(to_date(invoicedate)) as _day")], rules
    )
    per_extract = daily_counts.groupBy("run_id", "rule_name").agg(
        F.sum("failed_rows").alias("failed_rows"),
        F.sum("total_rows").alias("total_rows"),
        F.percentile("_day", 0.5, F.col("total_rows")).alias("sale_day"),
    )
    return apply_thresholds(per_extract, rules)


def _control_limits(metrics: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute upper control limits. The medians and the result have one row per rule, so both can be broadcast."""
    medians = metrics.groupBy("rule_name").agg(
        F.expr("percentile_approx(failure_percentage, 0.5) as typical_percentage")
    )
    return (
        metrics.join(F.broadcast(medians), "rule_name")
        .groupBy("rule_name", "typical_percentage")
        .agg(
            F.expr("count(*) as fitted_extracts"),
            F.expr(
                "percentile_approx(abs(failure_percentage - typical_percentage), 0.5) as _deviation"
            ),
            F.expr("percentile_approx(total_rows, 0.5) as _lines"),
        )
        .withColumn(
            "_rate", F.expr("(typical_percentage * _lines + 100) / (_lines + 2)")
        )
        .withColumn("_chance", F.expr("sqrt(_rate * (100 - _rate) / _lines)"))
        .withColumn(
            "spread", F.greatest(F.col("_deviation") * _MAD_TO_STDDEV, "_chance")
        )
        .selectExpr(
            "rule_name",
            "fitted_extracts",
            "typical_percentage",
            "spread",
            f"least(typical_percentage + {num_stddevs} * spread, 100D) as learned_threshold",
        )
    )


def fit_thresholds(
    metrics: DataFrame, num_stddevs: float = 3.0, holdout_fraction: float = 0.25
) -> DataFrame:
    """Fit a threshold per rule on the earlier extracts in ``dated_metrics`` and evaluate it on the later ones.

    The threshold is a control limit: the median failure percentage plus ``num_stddevs`` times its
    spread. The spread is estimated from the median absolute deviation, so past incidents do not
    inflate the threshold. It is floored at the sampling error for an extract of median size, so a
    rule with no past failures does not fail on its first invalid line.

    The latest ``holdout_fraction`` of the extracts is used only to count the alerts that the learned
    and configured thresholds would raise.
    """
    metrics = materialize(metrics)
    (cutoff,) = metrics.agg(
        F.percentile_approx("sale_day", 1 - holdout_fraction)
    ).first()
    is_holdout = (F.col("sale_day") > F.lit(cutoff)).eqNullSafe(True)
    limits = _control_limits(metrics.filter(~is_holdout), num_stddevs)
    return (
        metrics.join(F.broadcast(limits), "rule_name")
        .groupBy(
            *limits.columns, F.col("threshold_percentage").alias("configured_threshold")
        )
        .agg(
            F.count_if(is_holdout).alias("held_out_extracts"),
            F.count_if(
                is_holdout & F.expr("failure_percentage > learned_threshold")
            ).alias("learned_alarms"),
            F.count_if(is_holdout & F.expr("status = 'FAIL'")).alias(
                "configured_alarms"
            ),
        )
    )
