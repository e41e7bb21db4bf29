"""DuckDB reference SQL for the final results of the streaming queries."""

from tallyhouse.plans.currency.sql import ERROR, REQUESTS, RESULT, SHEETS
from tallyhouse.plans.flows.sql import RULE_SCORES
from tallyhouse.plans.weather.sql import (
    DAILY_AGGREGATES,
    EARLIEST_RUN_FILTER,
    DAILY_BY_RUN_CTES,
)

DAILY_FROM_EARLIEST_RUN = f"WITH {DAILY_BY_RUN_CTES} SELECT * EXCLUDE (as_of) FROM run_days {EARLIEST_RUN_FILTER}"

FINALIZED_DAYS = f"""
WITH kept AS (FROM weather_hourly WHERE received_at < ts::DATE + INTERVAL 2 DAYS)
SELECT city, ts::DATE AS date, {DAILY_AGGREGATES}, count(*) AS n_readings
FROM kept
WHERE ts::DATE + INTERVAL 2 DAYS <= least((SELECT max(ts) FROM kept), (SELECT max(received_at) FROM weather_hourly))
GROUP BY city, date
"""

CONVERSIONS_AT_LATEST_RATES = f"""
WITH {REQUESTS}, {SHEETS},
latest AS (SELECT DISTINCT ON (base) * FROM sheets WHERE readable ORDER BY landed_at DESC, file_id DESC),
priced AS (
    SELECT request_id, chat_id, number, rate, {ERROR} AS error
    FROM requests LEFT JOIN latest ON base = codes[1]
    LEFT JOIN pairs ON pairs.file_id = latest.file_id AND quote = codes[2]
)
SELECT request_id, chat_id, {RESULT} AS result, error FROM priced
"""

RULE_PRECISION_BY_HOST = (
    f"SELECT dst_addr, count(*) AS n_flows, {RULE_SCORES} FROM flows GROUP BY dst_addr"
)
