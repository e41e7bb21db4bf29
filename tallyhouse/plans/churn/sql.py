"""DuckDB reference SQL defining the expected results of the churn queries."""

SEGMENT_REPORT = """
WITH known AS (FROM churn WHERE exited IS NOT NULL),
members AS (
    SELECT 'all' AS segment, 'all' AS segment_value, NULL AS exited
    UNION ALL SELECT 'all', 'all', exited FROM known
    UNION ALL SELECT 'gender', gender, exited FROM known
    UNION ALL SELECT 'geography', geography, exited FROM known
    UNION ALL SELECT 'is_active_member', is_active_member::VARCHAR, exited FROM known
    UNION ALL SELECT 'num_of_products', num_of_products::VARCHAR, exited FROM known
)
SELECT segment, segment_value, count(exited) AS n_customers, count(*) FILTER (exited = 0) AS n_stayed,
       count(*) FILTER (exited <> 0) AS n_exited, avg(exited) AS churn_rate,
       n_customers / nullif((SELECT count(*) FROM known), 0) AS share
FROM members WHERE segment_value <> '' GROUP BY segment, segment_value
"""

COUNTRY_RATES = """
SELECT geography,
       CASE geography WHEN 'France' THEN 'FRA' WHEN 'Germany' THEN 'DEU' WHEN 'Spain' THEN 'ESP' END AS iso_code,
       count(exited) AS n_customers, round_even(avg(exited) * 100 * 100, 0) / 100 AS churn_percent
FROM churn WHERE geography IS NOT NULL GROUP BY geography
"""

_BANDS = """
bands(band_order, credit_band, lowest, highest) AS (
    VALUES (0, 'Deep', -2147483648, 299), (1, 'Very_Poor', 300, 499), (2, 'Poor', 500, 600),
           (3, 'Fair', 601, 660), (4, 'Good', 661, 780), (5, 'Excellent', 781, 850), (6, 'Top', 851, 2147483647)
)"""

CREDIT_BANDS = f"""
WITH {_BANDS}
SELECT row_num, credit_score, credit_band, band_order
FROM churn LEFT JOIN bands ON credit_score BETWEEN lowest AND highest
"""

_TENURE_RATES = ", ".join(
    f"avg(exited) FILTER (tenure = {years}) AS tenure_{years}" for years in range(11)
)

CREDIT_TENURE_PIVOT = f"""
WITH {_BANDS}
SELECT credit_band, band_order AS position, {_TENURE_RATES}
FROM bands LEFT JOIN churn ON credit_score BETWEEN lowest AND highest WHERE band_order > 0 GROUP BY 1, 2
"""

BALANCE_HISTOGRAM = """
WITH funded AS (FROM churn WHERE isfinite(balance) AND balance > 2500 AND exited IS NOT NULL),
shape AS (
    SELECT count(*) AS n, max(balance) - min(balance) AS r,
           quantile_cont(balance, 0.75) - quantile_cont(balance, 0.25) AS iqr,
           if(r = 0, min(balance) - 0.5, min(balance)) AS lo, if(r = 0, 1, r) AS span,
           if(r = 0, 1, ceil(greatest(
               log2(nullif(n, 0)) + 1, least(2 * sqrt(n), r * pow(n, 1 / 3) / nullif(2 * iqr, 0))
           )))::BIGINT AS k
    FROM funded
),
counts AS (
    SELECT least(floor((balance - lo) * k / span) + 1, k)::BIGINT AS bin, exited, count(*) AS n_customers
    FROM funded, shape GROUP BY ALL
),
grid AS (SELECT *, unnest(range(1, k + 1)) AS bin FROM shape, (SELECT DISTINCT exited FROM funded))
SELECT bin::INT AS bin, exited, lo + (bin - 1) * span / k AS lower_edge, lo + bin * span / k AS upper_edge,
       coalesce(n_customers, 0) AS n_customers
FROM grid LEFT JOIN counts USING (bin, exited)
"""

PRODUCT_HISTOGRAM = """
WITH known AS (FROM churn WHERE num_of_products IS NOT NULL AND exited IS NOT NULL),
bins AS (
    SELECT unnest(generate_series(min(num_of_products), max(num_of_products)))::INT AS num_of_products FROM known
)
SELECT num_of_products, exited, count(row_num) AS n_customers,
       sum(count(row_num)) OVER (PARTITION BY num_of_products)::BIGINT AS bin_total
FROM (FROM bins, (SELECT DISTINCT exited FROM known)) LEFT JOIN known USING (num_of_products, exited)
GROUP BY num_of_products, exited
"""

_FLAGGED_BALANCES = """
quartiles AS (
    SELECT *, quantile_cont(balance, 0.25) OVER class AS q1, median(balance) OVER class AS median,
           quantile_cont(balance, 0.75) OVER class AS q3
    FROM churn WHERE exited IS NOT NULL AND NOT isnan(balance) WINDOW class AS (PARTITION BY exited)
),
marked AS (SELECT *, balance BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM quartiles)"""

BALANCE_BOX = f"""
WITH {_FLAGGED_BALANCES}
SELECT exited, count(*) AS n, q1, median, q3, min(balance) FILTER (inside) AS whisker_low,
       max(balance) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM marked GROUP BY ALL
"""

BALANCE_OUTLIERS = f"WITH {_FLAGGED_BALANCES} SELECT row_num, exited, balance, q1, q3 FROM marked WHERE NOT inside"

_DENSITY = """
WITH samples AS (
    SELECT exited, {column}::DOUBLE AS value FROM churn WHERE exited IN (0, 1) AND isfinite({column}::DOUBLE)
),
shape AS (
    SELECT exited, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) - 3 * h AS lo, max(value) + 3 * h AS hi
    FROM samples GROUP BY exited HAVING min(value) < max(value)
),
grid AS (SELECT exited, h, point, lo + (point - 1) * (hi - lo) / 199 AS x FROM shape, range(1, 201) points(point))
SELECT exited, point::INT AS point, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN samples USING (exited) GROUP BY ALL
"""

AGE_DENSITY = _DENSITY.format(column="age")

EXACT_BALANCE_DENSITY = _DENSITY.format(column="balance")

SALARY_SCORE_POINTS = """
SELECT estimated_salary AS x, credit_score AS y, exited
FROM churn WHERE NOT isnan(estimated_salary) AND credit_score IS NOT NULL AND exited IS NOT NULL
QUALIFY count(*) OVER () >= 2
"""

CORRELATIONS = """
WITH attributes AS (
    SELECT unnest(['credit_score', 'age', 'tenure', 'balance', 'num_of_products', 'is_active_member',
                   'estimated_salary', 'exited']) AS name, unnest(range(1, 9)) AS place
),
customers AS (
    SELECT geography,
           [credit_score, age, tenure, balance, num_of_products, is_active_member, estimated_salary, exited] AS numbers
    FROM churn
),
members AS (FROM customers WHERE geography IS NOT NULL UNION ALL SELECT NULL, numbers FROM customers
            UNION ALL SELECT NULL, NULL),
points AS (
    SELECT geography, a.name AS column_a, b.name AS column_b, numbers[a.place] AS x, numbers[b.place] AS y,
           isfinite(x) AND isfinite(y) AS usable
    FROM members, attributes a JOIN attributes b ON a.place < b.place
)
SELECT geography, column_a, column_b, count(*) FILTER (usable) AS n_customers,
       if(count(DISTINCT x) FILTER (usable) > 1 AND count(DISTINCT y) FILTER (usable) > 1,
          corr(x, y) FILTER (usable), NULL) AS correlation
FROM points GROUP BY geography, column_a, column_b
"""
