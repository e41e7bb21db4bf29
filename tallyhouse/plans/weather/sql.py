"""DuckDB reference SQL that defines the expected results of the weather queries."""

_CLEAN = """
clean AS (
    SELECT row_id, date, city, if(isnan(avg_temp), NULL, avg_temp) AS avg_temp,
           if(isnan(total_precip), NULL, total_precip) AS total_precip,
           if(isnan(avg_wind), NULL, avg_wind) AS avg_wind, is_rainy
    FROM weather
)"""

_COMFORT = "-3 * total_precip - 0.7 * avg_wind - 0.6 * abs(avg_temp - 20)"

_IMPUTED = f"""{_CLEAN},
filled AS (
    SELECT row_id, date, city,
           coalesce(avg_temp, (SELECT median(avg_temp) FROM clean)) AS avg_temp,
           coalesce(total_precip, (SELECT median(total_precip) FROM clean)) AS total_precip,
           coalesce(avg_wind, (SELECT median(avg_wind) FROM clean)) AS avg_wind,
           coalesce(is_rainy, 0) AS is_rainy
    FROM clean
)"""

_LONG_FORMAT_CTES = f"""{_IMPUTED},
long AS (
    SELECT city, 'avg_temp' AS variable, avg_temp AS value FROM filled
    UNION ALL SELECT city, 'total_precip', total_precip FROM filled
    UNION ALL SELECT city, 'avg_wind', avg_wind FROM filled
)"""

_FIRST_WRITES_CTE = """
first_writes AS (FROM weather QUALIFY row_id = min(row_id) OVER (PARTITION BY city, date))"""

DAILY_AGGREGATES = f"""
    avg(if(isnan(temperature), NULL, temperature)) AS avg_temp,
    coalesce(sum(if(isnan(precipitation), NULL, precipitation)), 0) AS total_precip,
    avg(if(isnan(wind_speed), NULL, wind_speed)) AS avg_wind,
    (round(total_precip, 6) > 1)::INT AS is_rainy,
    {_COMFORT} AS comfort_index"""

_RESPONSE_BODY_CTES = r"""
runs AS (SELECT DISTINCT * FROM weather_payloads),
texts AS (
    SELECT run_id, city, as_of, 'archive' AS source, archive_json AS body FROM runs
    UNION ALL SELECT run_id, city, as_of, 'forecast', forecast_json FROM runs
),
documents AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM texts),
arrays AS (
    SELECT *, json_extract_string(doc, '$.hourly.time[*]') AS times,
           json_extract(doc, '$.hourly.temperature_2m[*]') AS temperatures,
           json_extract(doc, '$.hourly.precipitation[*]') AS precipitations,
           json_extract(doc, '$.hourly.wind_speed_10m[*]') AS winds
    FROM documents
),
bodies AS (
    SELECT * EXCLUDE (body, doc), CASE
        WHEN body IS NULL THEN 'missing'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(doc, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
        WHEN json_type(doc, '$.hourly.time') IS DISTINCT FROM 'ARRAY'
          OR json_type(doc, '$.hourly.temperature_2m') IS DISTINCT FROM 'ARRAY'
          OR json_type(doc, '$.hourly.precipitation') IS DISTINCT FROM 'ARRAY'
          OR json_type(doc, '$.hourly.wind_speed_10m') IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
        WHEN len(list_distinct([len(times), len(temperatures), len(precipitations), len(winds)])) > 1
            THEN 'unequal_lengths'
        WHEN len([t FOR t IN times IF regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d')
                  AND try_strptime(t, '%Y-%m-%dT%H:%M') IS NOT NULL]) < len(times)
          OR len([v FOR v IN temperatures || precipitations || winds
                  IF json_type(v) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) > 0 THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM arrays
)"""

_HOURLY_CTES = f"""{_RESPONSE_BODY_CTES},
hours AS (
    SELECT run_id, as_of, source, generate_subscripts(times, 1)::INT AS position, city,
           strptime(unnest(times), '%Y-%m-%dT%H:%M') AS ts, unnest(temperatures)::DOUBLE AS temperature,
           unnest(precipitations)::DOUBLE AS precipitation, unnest(winds)::DOUBLE AS wind_speed
    FROM (FROM bodies QUALIFY bool_and(status = 'ok') OVER (PARTITION BY run_id))
)"""

DAILY_BY_RUN_CTES = f"""{_HOURLY_CTES},
run_days AS (
    SELECT city, ts::DATE AS date, {DAILY_AGGREGATES}, run_id, as_of FROM hours GROUP BY city, date, run_id, as_of
)"""

EARLIEST_RUN_FILTER = "QUALIFY run_id = min(run_id) OVER (PARTITION BY city, date)"
_NEW_DAYS = (
    "SELECT * EXCLUDE (as_of) FROM run_days ANTI JOIN weather USING (city, date)"
)

REQUEST_WINDOWS = """
WITH fetches AS (SELECT DISTINCT city, lat, lon, as_of FROM weather_payloads)
SELECT *, 'archive' AS source, as_of - 90 AS start_date, as_of AS end_date, 2184 AS n_hours FROM fetches
UNION ALL SELECT *, 'forecast', as_of, as_of + 6, 168 FROM fetches
"""

PAYLOAD_CHECKS = f"""
WITH {_RESPONSE_BODY_CTES}
SELECT run_id, city, as_of,
       max(status) FILTER (source = 'archive') AS archive_status,
       max(status) FILTER (source = 'forecast') AS forecast_status,
       bool_and(status = 'ok') AS is_valid,
       CASE WHEN is_valid THEN sum(len(times)) END::INT AS n_hours
FROM bodies GROUP BY run_id, city, as_of
"""

PAYLOAD_HOURS = f"WITH {_HOURLY_CTES} SELECT * EXCLUDE (as_of) FROM hours"

DAILY_ROLLUP = f"""
SELECT city, ts::DATE AS date, {DAILY_AGGREGATES}, count(*) AS n_readings FROM weather_hourly GROUP BY city, date
"""

ADDED_HISTORY = (
    f"WITH {DAILY_BY_RUN_CTES} {_NEW_DAYS} WHERE date < as_of {EARLIEST_RUN_FILTER}"
)

ADDED_FORECAST = (
    f"WITH {DAILY_BY_RUN_CTES} {_NEW_DAYS} WHERE date >= as_of {EARLIEST_RUN_FILTER}"
)

TABLE_AFTER_FULL_LOAD = f"""
WITH {DAILY_BY_RUN_CTES}, {_FIRST_WRITES_CTE}
({_NEW_DAYS} {EARLIEST_RUN_FILTER})
UNION ALL SELECT city, date, avg_temp, total_precip, avg_wind, is_rainy, NULL, NULL FROM first_writes
"""

DEDUPLICATED_TABLE = f"""
WITH {_FIRST_WRITES_CTE} SELECT city, date, row_id, avg_temp, total_precip, avg_wind, is_rainy FROM first_writes
"""

TABLE_AFTER_UPSERT = f"""
WITH {_FIRST_WRITES_CTE},
latest AS (
    FROM weather_hourly
    QUALIFY row_number() OVER (
        PARTITION BY city, ts
        ORDER BY received_at DESC, if(isnan(temperature), NULL, temperature) DESC NULLS LAST,
                 if(isnan(precipitation), NULL, precipitation) DESC NULLS LAST,
                 if(isnan(wind_speed), NULL, wind_speed) DESC NULLS LAST
    ) = 1
),
observed AS (SELECT city, ts::DATE AS date, {DAILY_AGGREGATES} FROM latest GROUP BY city, date HAVING count(*) >= 24)
SELECT o.* EXCLUDE (comfort_index), CASE WHEN s.row_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM observed o LEFT JOIN first_writes s USING (city, date)
UNION ALL
SELECT city, date, avg_temp, total_precip, avg_wind, is_rainy, 'kept'
FROM first_writes ANTI JOIN observed USING (city, date)
"""

DAYS_IN_DATE_ORDER = f"WITH {_CLEAN} SELECT *, row_number() OVER (ORDER BY date, row_id) AS position FROM clean"

MISSING_DAYS = """
WITH calendar AS (
    SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM weather GROUP BY city
),
absent AS (
    SELECT *, date - row_number() OVER (PARTITION BY city ORDER BY date)::INT AS stretch
    FROM calendar ANTI JOIN weather USING (city, date)
)
SELECT city, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS n_days,
       count(*) FILTER (date BETWEEN '2024-01-02' AND '2024-04-01')::INT AS n_refetchable
FROM absent GROUP BY city, stretch
"""

SUMMARY_METRICS = f"""
WITH {_IMPUTED}
SELECT count(*) AS n_rows, avg(avg_temp) AS mean_temp, coalesce(sum(total_precip), 0) AS total_precip,
       avg(avg_wind) AS mean_wind, avg(is_rainy) AS rainy_share,
       (SELECT avg({_COMFORT}) FROM clean) AS mean_comfort, (SELECT max({_COMFORT}) FROM clean) AS max_comfort
FROM filled
"""

PREPARED_DAYS = f"""
WITH {_IMPUTED}
SELECT *,
       CASE WHEN avg_temp <= -100 THEN NULL WHEN avg_temp <= 5 THEN 'cold'
            WHEN avg_temp <= 20 THEN 'mild' WHEN avg_temp <= 50 THEN 'hot' END AS temp_category,
       CASE WHEN total_precip <= -0.1 THEN NULL WHEN total_precip <= 0.1 THEN 'none'
            WHEN total_precip <= 5 THEN 'light' WHEN total_precip <= 100 THEN 'heavy' END AS precip_level,
       coalesce(avg_temp > 15 AND avg_temp < 25 AND avg_wind < 5 AND is_rainy = 0, false) AS comfort,
       CASE WHEN comfort THEN 'comfortable' ELSE 'uncomfortable' END AS comfort_label
FROM filled
"""

FILTER_OPTIONS = """
SELECT city, row_number() OVER (ORDER BY city) AS position, city = min(city) OVER () AS is_default,
       count(*) OVER () AS n_cities, min(min(date)) OVER () AS min_date, max(max(date)) OVER () AS max_date
FROM weather GROUP BY city
"""

CITY_SELECTION = f"""
WITH {_IMPUTED}
FROM filled WHERE city = (SELECT min(city) FROM weather) AND date BETWEEN '2024-01-01' AND '2024-02-29'
"""

CITY_MEANS = f"WITH {_LONG_FORMAT_CTES} SELECT city, variable, avg(value) AS value FROM long GROUP BY city, variable"

MOVING_AVERAGE = f"""
WITH {_IMPUTED}
SELECT row_id, city, date, avg(avg_temp) OVER recent AS ma_temp, avg(total_precip) OVER recent AS ma_precip,
       avg(avg_wind) OVER recent AS ma_wind
FROM filled WINDOW recent AS (PARTITION BY city ORDER BY date, row_id ROWS 6 PRECEDING)
"""

WINDOW_BACKTEST = f"""
WITH {_FIRST_WRITES_CTE},
errors AS (
    SELECT city, w::INT AS window_rows, avg_temp - avg(avg_temp) OVER (
        PARTITION BY city, w ORDER BY date ROWS BETWEEN w PRECEDING AND 1 PRECEDING
    ) AS miss
    FROM first_writes, range(3, 31) windows(w) WHERE NOT isnan(avg_temp)
)
SELECT city, window_rows, count(*) AS n_forecasts, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors WHERE miss IS NOT NULL GROUP BY city, window_rows
"""

COMFORT_TREND = f"""
WITH days AS (SELECT city, ts::DATE AS date, {DAILY_AGGREGATES} FROM weather_hourly GROUP BY city, date),
filled AS (
    SELECT * REPLACE (coalesce(avg_temp, (SELECT median(avg_temp) FROM days)) AS avg_temp,
                      coalesce(avg_wind, (SELECT median(avg_wind) FROM days)) AS avg_wind)
    FROM days
)
SELECT *, avg(avg_temp) OVER (PARTITION BY city ORDER BY date ROWS 6 PRECEDING) AS ma_temp FROM filled
"""

_PERIOD_ROLLUP = f"""
WITH {_IMPUTED},
calendar AS (
    SELECT city, unnest(generate_series(
        date_trunc('{{unit}}', min(date)), date_trunc('{{unit}}', max(date)), INTERVAL 1 {{unit}}
    )) AS period_start
    FROM weather GROUP BY city
)
SELECT c.city, (period_start + INTERVAL 1 {{unit}})::DATE - 1 AS period_end, count(row_id) AS n_rows,
       avg(avg_temp) AS avg_temp, coalesce(sum(total_precip), 0) AS total_precip, avg(avg_wind) AS avg_wind,
       avg(is_rainy) AS rainy_share
FROM calendar c LEFT JOIN filled f ON f.city = c.city AND date_trunc('{{unit}}', f.date) = period_start
GROUP BY c.city, period_start
"""

WEEKLY_ROLLUP = _PERIOD_ROLLUP.format(unit="week")

MONTHLY_ROLLUP = _PERIOD_ROLLUP.format(unit="month")

HISTOGRAMS = f"""
WITH {_LONG_FORMAT_CTES},
ranges AS (
    SELECT variable, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
           min(value) - margin AS lo, max(value) + margin AS hi
    FROM long WHERE value IS NOT NULL GROUP BY variable
),
counts AS (
    SELECT variable, least(floor((value - lo) * 30 / (hi - lo)) + 1, 30)::BIGINT AS bin, count(*) AS n
    FROM long JOIN ranges USING (variable) GROUP BY ALL
)
SELECT variable, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 30 AS lower_edge,
       lo + bin * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS n_rows
FROM (FROM ranges, range(1, 31) bins(bin)) LEFT JOIN counts USING (variable, bin)
"""

_OUTLIER_FLAG_CTES = f"""{_IMPUTED},
scopes AS (FROM filled UNION ALL SELECT * REPLACE (NULL AS city) FROM filled),
quartiles AS (
    SELECT *, quantile_cont(avg_temp, 0.25) OVER scope AS q1, median(avg_temp) OVER scope AS median,
           quantile_cont(avg_temp, 0.75) OVER scope AS q3
    FROM scopes WHERE avg_temp IS NOT NULL WINDOW scope AS (PARTITION BY city)
),
marked AS (
    SELECT *, avg_temp BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM quartiles
)"""

TEMPERATURE_BOXPLOT = f"""
WITH {_OUTLIER_FLAG_CTES}
SELECT city, count(*) AS n, q1, median, q3, min(avg_temp) FILTER (inside) AS whisker_low,
       max(avg_temp) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM marked GROUP BY ALL
"""

TEMPERATURE_OUTLIERS = f"""
WITH {_OUTLIER_FLAG_CTES}
SELECT row_id, city, date, avg_temp, q1, q3 FROM marked WHERE city IS NOT NULL AND NOT inside
"""

TABLE_AFTER_TWO_LOADS = f"""
WITH {_CLEAN},
offered AS (
    SELECT *, 1 AS load_no FROM clean
    UNION ALL BY NAME
    SELECT city, ts::DATE AS date, {DAILY_AGGREGATES}, 2 AS load_no FROM weather_hourly GROUP BY city, date
)
SELECT city, date, avg_temp, total_precip, avg_wind, is_rainy, comfort_index, load_no
FROM offered QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY load_no, row_id) = 1
"""

FORECAST_ERRORS = f"""
WITH readings AS (
    FROM ({PAYLOAD_HOURS})
    UNPIVOT (reading FOR measure IN (temperature AS avg_temp, precipitation AS total_precip, wind_speed AS avg_wind))
),
days AS (
    SELECT run_id, city, as_of, source, ts::DATE AS date, measure,
           if(measure = 'total_precip', sum(reading), avg(reading)) AS value
    FROM readings JOIN (SELECT DISTINCT run_id, as_of FROM weather_payloads) USING (run_id)
    GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(reading) >= 24
),
observed AS (
    SELECT city, date, measure, arg_max(value, run_id) AS truth
    FROM days WHERE source = 'archive' AND as_of > date GROUP BY ALL
)
SELECT city, (date - as_of)::INT AS lead_days, measure, count(*) AS n_pairs, avg(value - truth) AS bias,
       avg(abs(value - truth)) AS mae, sqrt(avg(pow(value - truth, 2))) AS rmse
FROM days JOIN observed USING (city, date, measure) WHERE source = 'forecast' GROUP BY ALL
"""
