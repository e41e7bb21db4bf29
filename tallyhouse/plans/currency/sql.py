"""DuckDB reference SQL defining the expected results of the currency queries."""

REQUESTS = r"""
tokenised AS (
    SELECT DISTINCT *, regexp_extract_all(text, '[^\pZ\t-\r\x{85}]+') AS tokens
    FROM fx_requests WHERE text IS NOT NULL
),
requests AS (
    SELECT *,
           CASE WHEN regexp_full_match(tokens[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(tokens[3] AS DOUBLE) END AS number,
           CASE WHEN len(tokens) <> 3 THEN 'format' WHEN number IS NULL OR isinf(number) THEN 'not_a_number'
                WHEN number <= 0 THEN 'not_positive' END AS fault,
           [CASE lower(t) WHEN 'доллар' THEN 'USD' WHEN 'евро' THEN 'EUR' WHEN 'рубль' THEN 'RUB' END
            FOR t IN tokens] AS codes
    FROM tokenised WHERE coalesce(tokens[1], '') NOT IN ('/start', '/help', '/values')
)"""

SHEETS = r"""
responses AS (
    SELECT file_id, regexp_replace(file_name, '\.json$', '') AS base, landed_at,
           try_cast(try(decode(content)) AS JSON) AS doc
    FROM landed_files WHERE folder = 'rates'
),
sheets AS (SELECT *, coalesce(json_type(doc, '$.rates') = 'OBJECT', false) AS readable FROM responses),
pairs AS (
    SELECT file_id, key AS quote, CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN value::DOUBLE END AS rate
    FROM (FROM sheets WHERE readable), json_each(doc -> 'rates')
)"""

ERROR = """
coalesce(fault, CASE WHEN codes[1] IS NULL THEN 'unknown_base' WHEN codes[2] IS NULL THEN 'unknown_quote'
                     WHEN readable IS NOT TRUE THEN 'bad_payload' WHEN rate IS NULL THEN 'no_rate' END)"""

RESULT = "if(error IS NULL, printf('%.2f', rate * number)::DOUBLE, NULL)"

PARSED_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, if(fault IS NULL, tokens[1], NULL) AS base_name,
       if(fault IS NULL, tokens[2], NULL) AS quote_name, if(fault IS NULL, number, NULL) AS amount, fault AS error
FROM requests
"""

CURRENCY_PAIRS = f"""
WITH {SHEETS}
SELECT file_id, quote, base, landed_at, rate,
       CASE WHEN NOT readable THEN 'bad_payload' WHEN rate IS NULL THEN 'no_rate' END AS error
FROM sheets LEFT JOIN pairs USING (file_id)
"""

AS_OF_CONVERSIONS = f"""
WITH {REQUESTS}, {SHEETS},
in_force AS (FROM sheets QUALIFY file_id = max(file_id) OVER (PARTITION BY base, landed_at)),
matched AS (FROM requests ASOF LEFT JOIN in_force ON base = codes[1] AND sent_at >= landed_at),
priced AS (
    SELECT request_id, codes, number, rate, {ERROR} AS error
    FROM matched LEFT JOIN pairs ON pairs.file_id = matched.file_id AND quote = codes[2]
)
SELECT request_id, if(error IS NULL, codes[1], NULL) AS base, if(error IS NULL, codes[2], NULL) AS quote,
       if(error IS NULL, number, NULL) AS amount, if(error IS NULL, rate, NULL) AS rate, {RESULT} AS result, error
FROM priced
"""
