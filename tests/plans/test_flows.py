from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.profiling import approx_distinct_counts
from tallyhouse.plans.flows import queries
from tallyhouse.plans.flows.model import fit_attack_model
from tallyhouse.plans.flows.rule import DetectionRule, flag_suspicious
from tallyhouse.plans.flows.traffic import KEY_COLUMNS, run_attack_report
from tallyhouse.sources.tables import load
from tests.support import (
    area_under_roc,
    assert_near_quantile,
    make_df,
    collect_sorted_rows,
)


def test_detection_thresholds_are_exclusive():
    cases = {
        (11, 0, 499, 11): 1,
        (10, 0, 499, 11): 0,
        (11, 0, 500, 11): 0,
        (11, 0, 499, 10): 0,
    }
    cases |= {(11, -1, 499, 11): None, (None, 0, 500, 11): 0}
    flows = make_df(
        "in_bytes bigint, out_bytes bigint, flow_duration_milliseconds bigint, in_pkts bigint",
        list(cases),
    )
    flows = flows.withColumn("label", F.lit(0))
    assert {
        row[:4]: row.is_suspicious for row in flag_suspicious(flows).collect()
    } == cases
    assert (
        flag_suspicious(flows, DetectionRule(9, 501, 9))
        .where("is_suspicious = 1")
        .count()
        == 4
    )


def test_attack_report_is_idempotent(spark, awkward_tables, tmp_path):
    path = f"{awkward_tables}/flows.parquet"
    first_result = collect_sorted_rows(run_attack_report(spark, path, str(tmp_path)))
    assert (
        collect_sorted_rows(run_attack_report(spark, path, str(tmp_path)))
        == first_result
    )
    null_counts = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "null_counts")), "column_name", "n_null"
    )
    assert (
        dict(null_counts)
        == pd.read_parquet(path)[list(KEY_COLUMNS)].isna().sum().to_dict()
    )


def test_preview_is_subset_of_input_flows(spark, data_dir):
    flows = Counter(collect_sorted_rows(load(spark, data_dir, "flows"), *KEY_COLUMNS))
    preview = Counter(collect_sorted_rows(queries.flow_preview(spark, data_dir)))
    assert preview <= flows
    assert preview.total() == min(5, flows.total())


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    flows = pd.read_parquet(f"{data_dir}/flows.parquet")
    estimates = queries.flow_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 3 * flows.attack.nunique(dropna=False)
    for row in estimates:
        values = flows[flows.attack.isin([row.attack])][row.measure].dropna()
        assert row.n == len(values)
        for estimate, p in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]:
            assert_near_quantile(estimate, values, p)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    flows = pd.read_parquet(f"{data_dir}/flows.parquet")
    expected = [
        (name, flows[name].count(), pytest.approx(flows[name].nunique(), rel=0.05))
        for name in sorted(flows)
    ]
    assert (
        collect_sorted_rows(queries.flow_distinct_counts_approx(spark, data_dir))
        == expected
    )


def test_duplicate_rows_do_not_change_distinct_counts(spark, sample_data):
    flows = load(spark, sample_data / "sf0.01", "flows")
    baseline, with_duplicates = (
        approx_distinct_counts(df) for df in (flows, flows.union(flows).repartition(5))
    )
    assert collect_sorted_rows(
        baseline, "column_name", "n_distinct"
    ) == collect_sorted_rows(with_duplicates, "column_name", "n_distinct")


def test_scores_all_held_out_flows(spark, data_dir):
    flows = pd.read_parquet(f"{data_dir}/flows.parquet")
    scored = queries.flow_attack_model(spark, data_dir).toPandas()
    assert len(scored) == (flows.label.notna() & (flows.src_port % 5 == 1)).sum()
    assert scored.score.between(0, 1).all()
    assert scored.rule_flag.isin([0, 1]).all()


def test_model_outperforms_rule_on_held_out_flows(spark, sample_data):
    scored = queries.flow_attack_model(spark, sample_data / "sf0.01").toPandas()
    model_auc, rule_auc = (
        area_under_roc(scored.is_attack, scored[name])
        for name in ("score", "rule_flag")
    )
    assert model_auc > max(0.95, rule_auc)


def test_model_does_not_depend_on_partitioning(spark, sample_data):
    flows = load(spark, sample_data / "sf0.01", "flows")
    trees = [
        fit_attack_model(df).stages[-1].toDebugString
        for df in (flows, flows.repartition(5))
    ]
    assert trees[0].splitlines()[1:] == trees[1].splitlines()[1:]
