"""DuckDB reference SQL defining the expected results of the network-flow queries."""

_RATIO = "in_bytes / nullif(out_bytes::DOUBLE + 1, 0)"
_SUSPICIOUS = f"{_RATIO} > 10 AND flow_duration_milliseconds < 500 AND in_pkts > 10"
RULE_SCORES = f"""
    count(*) FILTER ({_SUSPICIOUS}) AS total_flagged,
    count(*) FILTER ({_SUSPICIOUS} AND label <> 0) AS true_attacks,
    coalesce(true_attacks / nullif(total_flagged, 0), 0) AS rule_precision"""

TABLE_PROFILE = """
WITH layout AS (SELECT column_name, column_type, row_number() OVER ()::INT AS position FROM (DESCRIBE flows)),
present AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM flows) ON COLUMNS(*) INTO NAME column_name VALUE n)
SELECT column_name, position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
           AS data_type,
       (SELECT count(*) FROM flows) - n AS n_null, (SELECT count(*) FROM flows) AS n_rows,
       count(*) OVER ()::INT AS n_columns
FROM layout JOIN present USING (column_name)
"""

COLUMN_STATS = """
SELECT column_name, count(value) AS n, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE (src_addr, dst_addr, attack))::DOUBLE FROM flows UNION ALL BY NAME SELECT NULL AS label)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

DISTINCT_LABELS = """
SELECT 'label' AS column_name, row_number() OVER (ORDER BY label)::INT AS position, label::VARCHAR AS value,
       count(*) OVER () AS n_distinct
FROM flows GROUP BY label
UNION ALL
SELECT 'attack', row_number() OVER (ORDER BY attack)::INT AS position, attack, count(*) OVER ()
FROM flows GROUP BY attack QUALIFY position <= 15
"""

CLASS_SHARES = """
SELECT *, 100 * n_flows / nullif((SELECT count(*) FROM flows), 0) AS percent
FROM (
    SELECT 'benign' AS flow_class, count(*) AS n_flows FROM flows WHERE label = 0
    UNION ALL SELECT 'attack', count(*) FROM flows WHERE label <> 0
)
"""

CLASS_METRICS = """
SELECT (label <> 0)::INT AS is_attack, avg(in_bytes) AS avg_in_bytes, avg(out_bytes) AS avg_out_bytes,
       avg(flow_duration_milliseconds) AS avg_duration, count(*) AS n_flows
FROM flows GROUP BY 1
"""

ATTACK_SUMMARY = """
SELECT attack, avg(flow_duration_milliseconds) AS avg_duration, avg(in_bytes) AS avg_in_bytes,
       count(*) AS n_flows, row_number() OVER (ORDER BY avg(in_bytes) DESC NULLS LAST, attack)::INT AS position
FROM flows WHERE label <> 0 GROUP BY attack
"""

TOP_ATTACKS = f"""
SELECT position, attack, avg_in_bytes, avg_duration, n_flows FROM ({ATTACK_SUMMARY}) WHERE position <= 3
"""

PROTOCOL_COUNTS = """
SELECT scope, protocol, count(*) AS n_flows,
       row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, protocol)::INT AS position
FROM (SELECT 'all' AS scope, protocol FROM flows UNION ALL SELECT 'benign', protocol FROM flows WHERE label = 0)
GROUP BY scope, protocol
"""

PROTOCOL_BY_ATTACK = """
SELECT protocol, attack, count(*) AS n_flows,
       row_number() OVER (ORDER BY count(*) DESC, protocol, attack)::INT AS position
FROM flows WHERE label <> 0 GROUP BY protocol, attack
"""

PROTOCOL_BY_LABEL = """
SELECT protocol, label, count(*) AS n_flows, row_number() OVER (ORDER BY protocol, label)::INT AS position
FROM flows GROUP BY protocol, label
"""

DESTINATION_OUTLIERS = """
WITH quartiles AS (
    SELECT dst_addr, quantile_cont(in_bytes, 0.25) AS q1, median(in_bytes) AS median,
           quantile_cont(in_bytes, 0.75) AS q3
    FROM flows GROUP BY dst_addr
),
marked AS (
    SELECT *, in_bytes BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM flows JOIN quartiles USING (dst_addr) WHERE in_bytes IS NOT NULL
)
SELECT dst_addr, count(*) AS n, q1, median, q3, min(in_bytes::DOUBLE) FILTER (inside) AS whisker_low,
       max(in_bytes::DOUBLE) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers,
       count(*) FILTER (NOT inside AND label <> 0) AS n_outlier_attacks
FROM marked GROUP BY ALL
"""

FLAGGED_FLOWS = f"""
SELECT * EXCLUDE (label, attack), (label <> 0)::INT AS is_attack, {_RATIO} AS bytes_ratio,
       ({_SUSPICIOUS})::INT AS is_suspicious
FROM flows
"""

RULE_PRECISION = f"SELECT {RULE_SCORES} FROM flows"

THRESHOLD_SWEEP = f"""
SELECT min_ratio, max_ms, min_pkts, count(dst_addr) AS total_flagged,
       count(*) FILTER (label <> 0) AS true_attacks,
       coalesce(true_attacks / nullif(total_flagged, 0), 0) AS rule_precision,
       coalesce(true_attacks / nullif((SELECT count(*) FROM flows WHERE label <> 0), 0), 0) AS rule_recall
FROM (
    FROM unnest([2, 5, 10, 20, 50]) ratios(min_ratio), unnest([100, 250, 500, 1000, 5000]) durations(max_ms),
         unnest([1, 5, 10, 20, 50]) packets(min_pkts)
)
LEFT JOIN flows ON {_RATIO} > min_ratio AND flow_duration_milliseconds < max_ms AND in_pkts > min_pkts
GROUP BY min_ratio, max_ms, min_pkts
"""
