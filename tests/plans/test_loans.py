import datetime as dt
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.plans.loans.book import loan_summary, monthly_cash_flow, run_loan_book
from tallyhouse.plans.loans.schedule import AMOUNTS, repayment_schedule
from tallyhouse.plans.loans.validation import PAYMENT_TYPES, valid_loans
from tallyhouse.sources.tables import SCHEMAS
from tests.support import make_df, collect_sorted_rows, write_rows

ANNUITY, DIFFERENTIATED = PAYMENT_TYPES
TINY_RATES = (1e-4, 1e-6, 1e-9, 1e-12)
MONTH_END = dt.date(2024, 1, 31)


def loans(*loan_terms):
    return valid_loans(
        make_df(
            SCHEMAS["loans"],
            [(loan_id, *terms, MONTH_END) for loan_id, terms in enumerate(loan_terms)],
        )
    )


@pytest.mark.parametrize("payment_type", PAYMENT_TYPES)
@pytest.mark.parametrize(
    ("amount", "rate", "term"),
    [
        (100_000.0, 10.0, 12),
        (4.4e7, 55.0, 600),
        (999.99, 0.1, 1),
        *((1e7, rate, 12) for rate in TINY_RATES),
    ],
)
def test_closed_form_schedule_matches_exact_iterative_amortisation(
    amount, rate, term, payment_type
):
    monthly_rate = Fraction(rate) / 1200
    balance = Fraction(amount)
    expected = []
    annuity_payment = balance * monthly_rate / (1 - (1 + monthly_rate) ** -term)
    for _ in range(term):
        interest = balance * monthly_rate
        principal = (
            annuity_payment - interest
            if payment_type == ANNUITY
            else Fraction(amount) / term
        )
        expected.append(
            [balance, principal + interest, interest, principal, balance - principal]
        )
        balance -= principal
    schedule = (
        repayment_schedule(loans((amount, rate, term, payment_type)))
        .toPandas()
        .sort_values("period")
    )
    np.testing.assert_allclose(
        schedule[list(AMOUNTS)], np.array(expected, dtype=float), rtol=0, atol=0.005001
    )


def test_month_end_payment_dates_do_not_drift():
    dates = collect_sorted_rows(
        repayment_schedule(loans((100.0, 1.0, 3, ANNUITY))), "date"
    )
    assert dates == [(MONTH_END,), (dt.date(2024, 2, 29),), (dt.date(2024, 3, 31),)]


def test_total_paid_sums_rounded_payments():
    loans_df = loans(
        (100_000.0, 10.0, 12, ANNUITY), (100_000.0, 10.0, 12, DIFFERENTIATED)
    )
    totals = collect_sorted_rows(
        loan_summary(loans_df), "monthly_payment", "total_paid"
    )
    assert totals == [(8791.59, 105_499.08), (None, 105_416.67)]


@pytest.mark.parametrize("rate", [1e-20, 5e-324])
def test_near_zero_rate_splits_principal_evenly(rate):
    schedule = repayment_schedule(loans((300.0, rate, 3, ANNUITY)))
    assert collect_sorted_rows(schedule, "closing", "payment") == [
        (0.0, 100.0),
        (100.0, 100.0),
        (200.0, 100.0),
    ]


def test_principal_is_fully_repaid():
    loans_df = loans(
        (1000.0, 7.0, 2000, ANNUITY),
        (500.0, 7.0, 2000, ANNUITY),
        (250.0, 3.0, 7, DIFFERENTIATED),
    )
    assert monthly_cash_flow(loans_df).toPandas().principal.sum() == pytest.approx(1750)
    low_rate_df = loans(*((1e7, rate, 12, ANNUITY) for rate in TINY_RATES))
    assert monthly_cash_flow(low_rate_df).toPandas().principal.sum() == pytest.approx(
        4e7, abs=1e-4
    )


def test_loan_book_rejects_invalid_loans_with_first_validation_error(spark, tmp_path):
    rows = [(1, 100.0, 1.0, 2, ANNUITY, MONTH_END), (2, 100.0, 0.0, 0, None, None)]
    summary = run_loan_book(
        spark,
        write_rows(tmp_path / "loans.parquet", SCHEMAS["loans"], rows),
        str(tmp_path),
    )
    assert collect_sorted_rows(summary, "loan_id") == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "loan_id", "error"
    ) == [(2, "bad_rate")]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "schedule")), "loan_id", "period"
    ) == [(1, 1), (1, 2)]
