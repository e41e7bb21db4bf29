"""Traffic statistics by class, attack type and protocol."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import flag, map_values
from tallyhouse.operators.aggregates import class_distribution, count_by_group
from tallyhouse.operators.ordering import (
    add_row_number_by_group,
    sort_with_position,
    top_k,
)
from tallyhouse.operators.profiling import table_profile
from tallyhouse.operators.reshape import explode_records
from tallyhouse.scratch import materialize
from tallyhouse.sources.files import sink_tables
from tallyhouse.sources.tables import read_table

DURATION = "flow_duration_milliseconds"
KEY_COLUMNS = ("label", "attack", "protocol", "in_bytes", "out_bytes", DURATION)
CLASS_NAMES = {False: "benign", True: "attack"}


def is_attack() -> Column:
    """Return whether a flow's label is non-zero, or null if the flow is unlabelled."""
    return F.col("label") != 0


def run_attack_report(
    spark: SparkSession, flows_path: str, output_dir: str
) -> DataFrame:
    """Write the ranked ``summary`` of attack types and the ``null_counts`` of the key columns.

    Both are Parquet tables under ``output_dir`` and overwrite existing output. Returns the stored summary.
    """
    flows = read_table(spark, "flows", flows_path)
    tables = {
        "null_counts": lambda: table_profile(flows, KEY_COLUMNS).select(
            "column_name", "n_null", "n_rows"
        ),
        "summary": lambda: sort_with_position(
            attack_summary(flows), _order_by_avg_bytes_desc()
        ),
    }
    return sink_tables(spark, output_dir, tables)["summary"]


def attack_summary(flows: DataFrame) -> DataFrame:
    """Return the mean duration, mean inbound bytes and number of attack flows for each attack type."""
    return (
        flows.filter(is_attack())
        .groupBy("attack")
        .agg(
            F.avg(DURATION).alias("avg_duration"),
            F.avg("in_bytes").alias("avg_in_bytes"),
            F.count("*").alias("n_flows"),
        )
    )


def top_attacks(flows: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` attack types with the largest mean inbound bytes."""
    return top_k(attack_summary(flows), _order_by_avg_bytes_desc(), k)


def traffic_shares(flows: DataFrame) -> DataFrame:
    """Return benign and attack flow counts and percentages. The denominator includes unlabelled flows."""
    classified = flows.withColumn("flow_class", map_values(is_attack(), CLASS_NAMES))
    return class_distribution(
        classified, "flow_class", list(CLASS_NAMES.values()), "n_flows"
    )


def class_metrics(flows: DataFrame) -> DataFrame:
    """Compare mean bytes and duration between benign, attack and unlabelled flows."""
    return flows.groupBy(flag(is_attack()).alias("is_attack")).agg(
        F.avg("in_bytes").alias("avg_in_bytes"),
        F.avg("out_bytes").alias("avg_out_bytes"),
        F.avg(DURATION).alias("avg_duration"),
        F.count("*").alias("n_flows"),
    )


def protocol_counts(flows: DataFrame) -> DataFrame:
    """Rank protocols by frequency within each ``scope``: all flows and benign flows."""
    scopes = {"all": F.count("*"), "benign": F.count_if(~is_attack())}
    counts = flows.groupBy("protocol").agg(
        explode_records({"scope": name, "n_flows": n} for name, n in scopes.items())
    )
    nonzero_counts = materialize(counts.filter(F.col("n_flows") > 0))
    ranked = add_row_number_by_group(
        nonzero_counts, ["scope"], [F.desc("n_flows"), "protocol"]
    )
    return ranked.select("scope", "protocol", "n_flows", F.col("position").cast("int"))


def protocol_by_attack(flows: DataFrame) -> DataFrame:
    """Count attack flows per protocol and attack type, sorted by descending count."""
    counts = count_by_group(
        flows, "protocol", "attack", where=is_attack(), name="n_flows"
    )
    return sort_with_position(counts, [F.desc("n_flows"), "protocol", "attack"])


def protocol_by_label(flows: DataFrame) -> DataFrame:
    """Return flow counts grouped and sorted by protocol and label."""
    return sort_with_position(
        count_by_group(flows, "protocol", "label", name="n_flows"),
        ["protocol", "label"],
    )


def _order_by_avg_bytes_desc() -> list[Column | str]:
    return [F.desc_nulls_last("avg_in_bytes"), "attack"]
