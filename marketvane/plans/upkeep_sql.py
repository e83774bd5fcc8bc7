"""DuckDB SQL equivalents of the ``upkeep`` plans."""

from marketvane.plans.common_sql import (
    DECODED_MESSAGES,
    HISTORY_FEATURES,
    HISTORY_RETURNS,
    PARSED_RESPONSES,
    VALID_QUOTES,
)

QUOTES_MERGE = f"""
WITH {VALID_QUOTES}, {DECODED_MESSAGES},
sides AS (
    SELECT *, 'stored' AS side FROM usable
    UNION ALL BY NAME SELECT *, 'topic' AS side FROM valid_messages
)
SELECT symbol, minute_ts, ts, last(price ORDER BY arrived_at, price) AS price,
    if(count(DISTINCT side) = 2, 'both', min(side)) AS origin
FROM sides GROUP BY symbol, minute_ts, ts
"""

QUOTES_COMPACT = """
WITH marked AS (
    SELECT *, coalesce(ts IS NOT NULL AND symbol IS NOT NULL AND isfinite(price), false) AS ok
    FROM quote_history
),
counted AS (
    SELECT minute_ts::DATE AS trade_date, count(*) AS rows_before,
        count(*) FILTER (NOT ok) AS rows_unusable,
        count(DISTINCT (ts, minute_ts, symbol, price)) FILTER (ok) AS rows_kept
    FROM marked GROUP BY trade_date
)
SELECT trade_date, rows_before, rows_unusable,
    rows_before - rows_unusable - rows_kept AS rows_repeated, rows_kept
FROM counted
"""

QUOTES_RETENTION = f"""
WITH {VALID_QUOTES},
marked AS (
    SELECT ts, minute_ts, symbol, price,
        minute_ts < (SELECT max(minute_ts)::DATE - 1 FROM usable) AS is_tail
    FROM usable
)
SELECT * FROM marked
QUALIFY NOT is_tail OR 61 >= row_number() OVER (
    PARTITION BY symbol, is_tail ORDER BY minute_ts DESC, ts DESC, price DESC
)
"""

QUOTES_QUALITY_AUDIT = """
SELECT minute_ts::DATE AS trade_date, coalesce(symbol, '(none)') AS symbol, count(*) AS row_count,
    count(*) FILTER (price IS NULL OR NOT isfinite(price)) AS bad_price,
    count(*) FILTER (isfinite(price) AND price <= 0) AS nonpositive_price,
    count(*) FILTER (date_trunc('minute', ts) IS DISTINCT FROM minute_ts) AS bad_ts,
    count(*) FILTER (arrived_at >= minute_ts + INTERVAL 1 MINUTE) AS late,
    count(*) - count(DISTINCT (ts, minute_ts, price)) AS repeated
FROM quote_history GROUP BY 1, 2
"""

SYMBOL_HIGH_WATER_MARKS = f"""
WITH {HISTORY_RETURNS},
quoted AS (
    SELECT symbol, max(minute_ts) AS last_quote_minute,
        max(minute_ts) FILTER (ret_1m IS NOT NULL) AS high_water_mark
    FROM ticks GROUP BY symbol
)
SELECT coalesce(symbol, name) AS symbol, name IS NOT NULL AS listed,
    last_quote_minute, high_water_mark,
    date_diff('minute', high_water_mark, max(high_water_mark) OVER ()) AS minutes_behind
FROM quoted FULL JOIN (SELECT DISTINCT name FROM universe) ON name = symbol
"""

QUOTE_GAPS = f"""
WITH {VALID_QUOTES},
gaps AS (
    SELECT symbol, minute_ts AS last_before,
        lead(minute_ts) OVER (PARTITION BY symbol ORDER BY minute_ts) AS first_after,
        date_diff('minute', last_before, first_after) - 1 AS missing_minutes
    FROM (SELECT DISTINCT symbol, minute_ts FROM usable)
    QUALIFY missing_minutes > 0
)
SELECT gaps.*, count(minute_ts) AS active_minutes
FROM gaps LEFT JOIN (SELECT DISTINCT minute_ts FROM usable)
    ON minute_ts > last_before AND minute_ts < first_after
GROUP BY ALL
"""

STALE_PRICE_RUNS = f"""
WITH {HISTORY_RETURNS},
runs AS (SELECT *, n - row_number() OVER (PARTITION BY symbol, price ORDER BY n) AS run FROM ticks)
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY min(n)))::INT AS run_no,
    min(minute_ts) AS first_minute, max(minute_ts) AS last_minute, price,
    count(*) AS quote_count, count(*) >= 62 AS mutes_score
FROM runs GROUP BY symbol, price, run HAVING count(*) >= 17
"""

RETURN_OUTLIERS = f"""
WITH {HISTORY_FEATURES}
SELECT f.ts, f.minute_ts, f.symbol, f.price, f.ret_1m, f.zret_60m,
    abs(later.price - earlier.price) < abs(f.price - earlier.price) / 4 AS reverted
FROM features f
JOIN ticks earlier ON earlier.symbol = f.symbol AND earlier.n = f.n - 1
LEFT JOIN ticks later ON later.symbol = f.symbol AND later.n = f.n + 1
WHERE abs(f.zret_60m) >= 4
"""

PROVIDER_HEALTH = f"""
WITH {PARSED_RESPONSES},
outcomes AS (
    SELECT provider_symbol, date_trunc('hour', fetched_at) AS hour_ts, reason IS NOT NULL AS failed,
        row_number() OVER (PARTITION BY provider_symbol ORDER BY fetched_at, response_id) AS n
    FROM parsed
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY provider_symbol, failed ORDER BY n) AS run
    FROM outcomes
),
streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY provider_symbol, hour_ts, run) AS streak
    FROM runs
)
SELECT provider_symbol, hour_ts, count(*) AS response_count,
    count(*) FILTER (failed) AS failure_count, avg(failed::INT) AS failure_rate,
    max(streak) AS longest_streak
FROM streaks GROUP BY ALL
"""

DELIVERY_RECONCILIATION = f"""
WITH {PARSED_RESPONSES}, {DECODED_MESSAGES},
due AS (SELECT symbol, ts, count(*) AS n FROM published GROUP BY ALL),
came AS (SELECT symbol, ts, count(*) AS n FROM valid_messages GROUP BY ALL)
SELECT symbol, ts, coalesce(due.n, 0) AS expected, coalesce(came.n, 0) AS delivered,
    CASE WHEN delivered = 0 THEN 'lost' WHEN expected = 0 THEN 'unexpected'
        WHEN delivered > expected THEN 'repeated' ELSE 'ok' END AS verdict
FROM due FULL JOIN came USING (symbol, ts)
WHERE ts >= (SELECT min(fetched_at) FROM provider_responses)
    AND ts <= (SELECT max(arrived_at) FROM quote_messages)
"""
