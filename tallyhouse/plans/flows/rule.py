"""Rule-based attack detection: high inbound-to-outbound byte ratio, short duration and high packet count."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import flag
from tallyhouse.operators.reshape import constant_rows, union_all
from tallyhouse.plans.flows.traffic import DURATION, is_attack


@dataclass(frozen=True)
class DetectionRule:
    """Three exclusive thresholds, all of which a flow must satisfy to be flagged as suspicious."""

    min_ratio: float = 10
    max_ms: float = 500
    min_pkts: float = 10

    def matches(self) -> Column:
        """Return whether a flow is suspicious, or null if the result depends on a null input."""
        return (
            (bytes_ratio() > self.min_ratio)
            & (F.col(DURATION) < self.max_ms)
            & (F.col("in_pkts") > self.min_pkts)
        )


def bytes_ratio() -> Column:
    """Return ``in_bytes / (out_bytes + 1)``. Adding 1 avoids division by zero for flows with no reply."""
    return F.try_divide("in_bytes", F.col("out_bytes").cast("double") + 1)


def flag_suspicious(
    flows: DataFrame, rule: DetectionRule = DetectionRule()
) -> DataFrame:
    """Add ``is_attack``, ``bytes_ratio`` and the rule's ``is_suspicious`` flag to each flow."""
    return flows.withColumns(
        {
            "is_attack": flag(is_attack()),
            "bytes_ratio": bytes_ratio(),
            "is_suspicious": flag(rule.matches()),
        }
    )


def rule_precision(
    flows: DataFrame, rule: DetectionRule = DetectionRule(), by: Sequence[str] = ()
) -> DataFrame:
    """Return the rule's precision with total, flagged and true positive counts, overall or per group."""
    counts = flows.groupBy(*by).agg(
        F.count("*").alias("n_flows"),
        F.count_if(rule.matches()).alias("total_flagged"),
        F.count_if(rule.matches() & is_attack()).alias("true_attacks"),
    )
    return counts.withColumn(
        "rule_precision", _safe_ratio("true_attacks", "total_flagged")
    )


def threshold_sweep(
    flows: DataFrame,
    min_ratios: Sequence[float] = (2, 5, 10, 20, 50),
    max_durations: Sequence[float] = (100, 250, 500, 1000, 5000),
    min_packets: Sequence[float] = (1, 5, 10, 20, 50),
) -> DataFrame:
    """Return the rule's precision and recall for every combination of the given thresholds.

    Flows are pre-aggregated once by the strictest threshold they satisfy for each metric. Only these
    aggregates are evaluated against each combination, so a finer grid adds little cost.
    """

    def find_strictest(
        thresholds: Sequence[float], predicate: Callable[[float], Column]
    ) -> Column:
        return F.coalesce(
            *(F.when(predicate(threshold), threshold) for threshold in thresholds)
        )

    bucket_counts = flows.groupBy(
        find_strictest(
            sorted(min_ratios, reverse=True),
            lambda threshold: bytes_ratio() > threshold,
        ).alias("ratio"),
        find_strictest(
            sorted(max_durations), lambda threshold: F.col(DURATION) < threshold
        ).alias("ms"),
        find_strictest(
            sorted(min_packets, reverse=True),
            lambda threshold: F.col("in_pkts") > threshold,
        ).alias("pkts"),
    ).agg(F.count("*").alias("n_flows"), F.count_if(is_attack()).alias("n_attacks"))

    # Add a zero-count row so every combination appears even when the input is empty.
    grid_counts = union_all(
        [
            bucket_counts,
            constant_rows(flows.sparkSession, [{"n_flows": 0, "n_attacks": 0}]),
        ]
    )
    grid = {"min_ratio": min_ratios, "max_ms": max_durations, "min_pkts": min_packets}
    for name, thresholds in grid.items():
        grid_counts = grid_counts.withColumn(
            name, F.explode(F.lit(sorted(set(thresholds))))
        )
    is_flagged = F.expr("ratio >= min_ratio AND ms <= max_ms AND pkts >= min_pkts")
    totals = grid_counts.groupBy(*grid).agg(
        F.sum(F.when(is_flagged, F.col("n_flows")).otherwise(0)).alias("total_flagged"),
        F.sum(F.when(is_flagged, F.col("n_attacks")).otherwise(0)).alias(
            "true_attacks"
        ),
        F.sum("n_attacks").alias("all_attacks"),
    )
    precision = _safe_ratio("true_attacks", "total_flagged")
    recall = _safe_ratio("true_attacks", "all_attacks")
    return totals.withColumns(
        {"rule_precision": precision, "rule_recall": recall}
    ).drop("all_attacks")


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
