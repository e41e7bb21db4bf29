"""DuckDB reference SQL for the loan queries. DuckDB's ``printf`` rounds based on the exact binary value."""

_CHECKED = """
checked AS (
    SELECT *,
           CASE payment_type WHEN 'Аннуитетный' THEN 'annuity' WHEN 'Дифференцированный' THEN 'differentiated' END
               AS kind,
           CASE WHEN amount IS NULL OR NOT isfinite(amount) OR amount <= 0 THEN 'bad_amount'
                WHEN rate IS NULL OR NOT isfinite(rate) OR rate <= 0 THEN 'bad_rate'
                WHEN term IS NULL OR term < 1 THEN 'bad_term'
                WHEN kind IS NULL THEN 'bad_payment_type'
                WHEN first_date IS NULL THEN 'bad_first_date' END AS error
    FROM loans
)"""

_INSTALMENTS = f"""{_CHECKED},
months AS (SELECT *, rate / 100 / 12 AS r, unnest(range(term))::INT AS i FROM checked WHERE error IS NULL),
instalments AS (
    SELECT *, amount * ((1 - pow(1 + r, i - term)) / (1 - pow(1 + r, -term))) AS opening,
           amount * r / (1 - pow(1 + r, -term)) AS payment, opening * r AS interest,
           payment - interest AS principal, if(i = term - 1, 0, opening - principal) AS closing
    FROM months WHERE kind = 'annuity'
    UNION ALL BY NAME
    SELECT *, amount * (term - i) / term AS opening, opening * r AS interest, amount / term AS principal,
           principal + interest AS payment, amount * (term - i - 1) / term AS closing
    FROM months WHERE kind = 'differentiated'
)"""

_SCHEDULE_COLUMNS = """
    loan_id, i + 1 AS period, (first_date + to_months(i))::DATE AS date,
    printf('%.2f', opening)::DOUBLE AS opening, printf('%.2f', payment)::DOUBLE AS payment,
    printf('%.2f', interest)::DOUBLE AS interest, printf('%.2f', principal)::DOUBLE AS principal,
    printf('%.2f', closing)::DOUBLE AS closing"""

VALIDATION = f"WITH {_CHECKED} SELECT loan_id, kind, error IS NULL AS is_valid, error FROM checked"

ANNUITY_SCHEDULE = f"WITH {_INSTALMENTS} SELECT {_SCHEDULE_COLUMNS} FROM instalments WHERE kind = 'annuity'"

DIFFERENTIATED_SCHEDULE = f"""
WITH {_INSTALMENTS}
SELECT {_SCHEDULE_COLUMNS}, strftime(date, '%d.%m.%Y') AS date_text, format('{{:,.2f}}', payment) AS payment_text
FROM instalments WHERE kind = 'differentiated'
"""

LOAN_SUMMARY = f"""
WITH {_INSTALMENTS}
SELECT loan_id, kind, max(printf('%.2f', payment)::DOUBLE) FILTER (kind = 'annuity') AS monthly_payment,
       sum(printf('%.2f', payment)::DECIMAL(30, 2))::DOUBLE AS total_paid, total_paid - amount AS overpayment
FROM instalments GROUP BY loan_id, kind, amount
"""

MONTHLY_CASH_FLOW = f"""
WITH {_INSTALMENTS}
SELECT date_trunc('month', first_date + to_months(i))::DATE AS month_start, kind, count(*) AS n_payments,
       sum(payment) AS payment, sum(interest) AS interest, sum(principal) AS principal
FROM instalments GROUP BY 1, 2
"""
