import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.churn import queries, sql
from tallyhouse.plans.churn.customers import read_customers_csv
from tallyhouse.plans.churn.model import fit_risk_model, score_customers
from tallyhouse.plans.churn.segments import credit_band
from tallyhouse.sources.tables import SCHEMAS, load
from tests.support import (
    area_under_roc,
    evaluate,
    make_df,
    collect_sorted_rows,
    run_duckdb,
)


def test_credit_band_lower_bound_is_inclusive():
    bands = {
        299: "Deep",
        300: "Very_Poor",
        600: "Poor",
        601: "Fair",
        661: "Good",
        850: "Excellent",
        851: "Top",
    }
    assert evaluate(credit_band("x"), "int", [*bands, None]) == [*bands.values(), None]


def test_reads_csv_with_capitalised_and_extra_columns(spark, tmp_path):
    # Synthetic customer record.
    (tmp_path / "bank.csv").write_text(
        'RowNumber,Surname,Exited,NumOfProducts,Gender\n1,Doe,1,2,""\n'
    )
    customers = read_customers_csv(spark, str(tmp_path))
    assert (
        customers.schema.simpleString()
        == "struct<surname:string,exited:int,num_of_products:int,gender:string>"
    )
    assert collect_sorted_rows(customers) == [("Doe", 1, 2, None)]


def test_approximate_density_error_is_within_one_percent_of_peak(spark, data_dir):
    exact = (
        run_duckdb(sql.EXACT_BALANCE_DENSITY, data_dir)
        .to_pandas()
        .sort_values(["exited", "point"])
    )
    approx = (
        queries.churn_balance_density_approx(spark, data_dir)
        .toPandas()
        .sort_values(["exited", "point"])
    )
    np.testing.assert_allclose(
        approx[["exited", "point", "x"]], exact[["exited", "point", "x"]]
    )
    peak = exact.groupby("exited").density.transform("max").to_numpy()
    assert (
        abs(approx.density.to_numpy() - exact.density.to_numpy()) <= 0.01 * peak
    ).all()


def test_scores_all_customers_outside_training_set(spark, data_dir):
    customers = pd.read_parquet(f"{data_dir}/churn.parquet")
    non_training = customers[
        ~customers.exited.isin([0, 1]) | (customers.row_num % 5 == 0)
    ]
    scored = queries.churn_risk_model(spark, data_dir).toPandas()
    assert sorted(scored.row_num) == sorted(non_training.row_num)
    assert scored.risk.between(0, 1).all()


def test_risk_model_is_accurate_and_calibrated_without_label_leakage(
    spark, sample_data, tmp_path
):
    scored = (
        queries.churn_risk_model(spark, sample_data / "sf0.01")
        .toPandas()
        .sort_values("row_num")
    )
    labelled = scored.dropna()
    assert area_under_roc(labelled.exited, labelled.risk) > 0.72
    assert labelled.risk.mean() == pytest.approx(labelled.exited.mean(), abs=0.03)

    flipped_label = F.when(F.col("row_num") % 5 == 0, 1 - F.col("exited")).otherwise(
        F.col("exited")
    )
    customers = load(spark, sample_data / "sf0.01", "churn").withColumn(
        "exited", flipped_label
    )
    customers.repartition(3).write.parquet(str(tmp_path / "churn.parquet"))
    rescored = (
        queries.churn_risk_model(spark, tmp_path).toPandas().sort_values("row_num")
    )
    np.testing.assert_allclose(rescored.risk, scored.risk, rtol=0, atol=1e-9)


def test_risk_model_handles_single_class_and_unseen_values():
    retained_customers = make_df(
        SCHEMAS["churn"],
        [(i, 700, "France", "Male", 30, 1, 0.0, 1, 1, 5e4, 0) for i in range(50)],
    )
    unseen_customer = make_df(
        SCHEMAS["churn"],
        [(99, -(2**31), "Atlantis", None, None, 99, math.inf, 1, 1, math.nan, None)],
    )
    assert (
        0
        <= score_customers(unseen_customer, fit_risk_model(retained_customers))
        .first()
        .risk
        < 0.5
    )


def test_risk_model_runs_after_report_in_same_session(spark, awkward_tables):
    queries.churn_report(spark, awkward_tables)
    assert queries.churn_risk_model(spark, awkward_tables).collect()
