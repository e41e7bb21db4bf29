"""Network-flow queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_false
from tallyhouse.functions.labels import flag
from tallyhouse.operators import profiling
from tallyhouse.operators.boxplots import box_stats
from tallyhouse.operators.ordering import preview
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.selection import project_columns
from tallyhouse.plans.flows import rule, traffic
from tallyhouse.plans.flows.model import fit_attack_model, score_flows
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.files import scan_parquet
from tallyhouse.sources.tables import load, table_path


def flow_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow table's shape, column types and null counts."""
    return profiling.table_profile(_read_raw_flows(spark, data_dir))


def flow_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including the exact median, for every numeric column."""
    return profiling.column_stats(_read_raw_flows(spark, data_dir))


def flow_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of every column."""
    return profiling.approx_distinct_counts(_read_raw_flows(spark, data_dir))


def flow_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of bytes and duration per attack type."""
    measures = ["in_bytes", "out_bytes", traffic.DURATION]
    return profiling.approx_quartiles(
        load(spark, data_dir, "flows"), ["attack"], measures
    )


def flow_distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all labels and the first 15 attack types, with each column's distinct count."""
    flows = load(spark, data_dir, "flows")
    return union_all(
        profiling.distinct_values(flows, name, limit).select(
            F.lit(name).alias("column_name"),
            F.col("position").cast("int"),
            F.col("value").cast("string"),
            "n_distinct",
        )
        for name, limit in {"label": None, "attack": 15}.items()
    )


def flow_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the key columns of five flows."""
    return preview(project_columns(load(spark, data_dir, "flows"), traffic.KEY_COLUMNS))


def flow_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benign and attack flow counts and their percentages of all traffic."""
    return traffic.traffic_shares(load(spark, data_dir, "flows"))


def flow_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean bytes and duration per traffic class."""
    return traffic.class_metrics(load(spark, data_dir, "flows"))


def flow_attack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attack report to Parquet and return the summary per attack type."""
    return traffic.run_attack_report(
        spark, table_path(data_dir, "flows"), new_scratch_path(spark, "attack-report")
    )


def flow_top_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three attack types by mean inbound bytes."""
    top_attacks = traffic.top_attacks(load(spark, data_dir, "flows"))
    return top_attacks.select(
        "position", "attack", "avg_in_bytes", "avg_duration", "n_flows"
    )


def flow_protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return protocol frequencies for all flows and for benign flows."""
    return traffic.protocol_counts(load(spark, data_dir, "flows"))


def flow_protocol_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attack flows per protocol and attack type."""
    return traffic.protocol_by_attack(load(spark, data_dir, "flows"))


def flow_protocol_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per protocol and label."""
    return traffic.protocol_by_label(load(spark, data_dir, "flows"))


def flow_destination_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of inbound bytes per destination host, counting outliers that are attacks."""
    outlier_conditions = {"n_outlier_attacks": traffic.is_attack()}
    flows = load(spark, data_dir, "flows").select("dst_addr", "in_bytes", "label")
    return box_stats(flows, "in_bytes", ["dst_addr"], outlier_counts=outlier_conditions)


def flow_flag_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flow with the detection rule's ``is_suspicious`` flag."""
    return rule.flag_suspicious(load(spark, data_dir, "flows")).drop("label", "attack")


def flow_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rule's flagged count, true positive count and precision."""
    return rule.rule_precision(load(spark, data_dir, "flows")).drop("n_flows")


def flow_rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection rule's precision and recall over a grid of thresholds around its defaults."""
    return rule.threshold_sweep(load(spark, data_dir, "flows"))


def flow_attack_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of labelled flows and score them with the rule and a model trained on the rest."""
    labelled = load(spark, data_dir, "flows").dropna(subset="label")
    is_holdout = F.pmod("src_port", F.lit(5)) == 1
    flags = {
        "is_attack": flag(traffic.is_attack()),
        "rule_flag": flag(null_to_false(rule.DetectionRule().matches())),
    }
    holdout_flows = (
        labelled.filter(is_holdout).withColumns(flags).drop("label", "attack")
    )
    return score_flows(holdout_flows, fit_attack_model(labelled.filter(~is_holdout)))


def _read_raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flows using the file schema so that profiles include undeclared columns."""
    return scan_parquet(spark, table_path(data_dir, "flows"))
