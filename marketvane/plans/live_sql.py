"""DuckDB SQL equivalents of ``live``. Results do not depend on micro-batch boundaries."""

from marketvane.plans.common_sql import (
    ANCHORED_CURVES,
    DECODED_MESSAGES,
    FEATURE_COLUMNS,
    PARSED_RESPONSES,
    VALID_QUOTES,
    features_cte,
    on_time_cte,
    regime_cte,
    returns_cte,
)

_ON_TIME_HISTORY = f"{VALID_QUOTES}, {on_time_cte('usable')}"
_ON_TIME_MESSAGES = f"{DECODED_MESSAGES}, {on_time_cte('valid_messages')}"

LIVE_REGIME = f"WITH {_ON_TIME_MESSAGES}, {regime_cte('on_time')} SELECT * FROM regime"

# The results match once the wall clock has advanced past the entire backlog.
LIVE_TOPIC_TAIL = LIVE_REGIME

TOPIC_REGIME_FEED = f"""
WITH {DECODED_MESSAGES},
heard AS (
    SELECT * FROM valid_messages
    WHERE arrived_at::DATE = (SELECT max(arrived_at)::DATE FROM quote_messages)
),
{on_time_cte("heard")}, {regime_cte("on_time")}
SELECT *, printf('[regime] %s score=%.3f label=%s', minute_ts::VARCHAR, score, label) AS line
FROM regime
"""

LIVE_REGIME_RESUME = f"""
WITH {VALID_QUOTES}, {_ON_TIME_MESSAGES},
continued AS (
    SELECT ts, minute_ts, symbol, price FROM usable
    UNION ALL
    SELECT * FROM on_time WHERE coalesce(minute_ts > (SELECT max(minute_ts) FROM usable), true)
),
{regime_cte("continued")}
SELECT * FROM regime WHERE coalesce(minute_ts > (SELECT max(minute_ts) FROM usable), true)
"""

RESPONSES_TO_REGIME = f"""
WITH {PARSED_RESPONSES}, {regime_cte("(SELECT DISTINCT * FROM published)")} SELECT * FROM regime
"""

STREAM_MINUTE_CLOSE = f"""
WITH {VALID_QUOTES},
used AS (SELECT * FROM usable WHERE minute_ts <= arrived_at),
closes AS (
    SELECT minute_ts, min(min(arrived_at)) OVER (
        ORDER BY minute_ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS closed_at
    FROM used GROUP BY minute_ts
)
SELECT minute_ts, symbol, count(DISTINCT (ts, price)) AS tick_count,
    last(price ORDER BY ts, price) AS last_price, closed_at
FROM used JOIN closes USING (minute_ts)
WHERE arrived_at <= closed_at GROUP BY ALL
"""

STREAM_IDLE_CLOSE = f"""
WITH {_ON_TIME_HISTORY}
SELECT minute_ts, count(*) AS tick_count, count(DISTINCT symbol) AS symbol_count,
    minute_ts + INTERVAL 1 MINUTE AS closed_at
FROM on_time GROUP BY minute_ts
"""

STREAM_FEATURES = f"""
WITH {_ON_TIME_HISTORY}, {features_cte("on_time")} SELECT {FEATURE_COLUMNS} FROM features
"""

STREAM_REGIME_ALERTS = f"""
WITH {_ON_TIME_HISTORY}, {regime_cte("on_time")}
SELECT *, lag(label) OVER (ORDER BY minute_ts) AS previous_label
FROM regime QUALIFY label <> previous_label
"""

STREAM_BASKET_CURVES = f"""
WITH {_ON_TIME_HISTORY}, {returns_cte("on_time")}, {ANCHORED_CURVES} SELECT * FROM curves
"""

STREAM_LATE_QUOTES = f"""
WITH {VALID_QUOTES}
SELECT ts, minute_ts, symbol, price, arrived_at,
    (epoch_us(arrived_at) - epoch_us(minute_ts)) // 60000000 AS minutes_late,
    coalesce(minute_ts > max(minute_ts) OVER (
        PARTITION BY symbol ORDER BY epoch_us(arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS past_mark
FROM usable QUALIFY minutes_late >= 1
"""

STREAM_DROP_REDELIVERIES = f"""
WITH {DECODED_MESSAGES}
SELECT DISTINCT ON (ts, minute_ts, symbol, price) * FROM valid_messages
ORDER BY arrived_at, message_id
"""

STREAM_LATEST_PRICES = f"""
WITH {DECODED_MESSAGES}
SELECT DISTINCT ON (symbol) symbol, ts, minute_ts, price FROM valid_messages
WHERE minute_ts <= arrived_at ORDER BY minute_ts DESC, ts DESC, price DESC
"""

STREAM_FEED_SESSIONS = """
WITH marked AS (
    SELECT symbol, arrived_at,
        arrived_at > lag(arrived_at) OVER by_arrival + INTERVAL 5 MINUTE AS after_silence
    FROM quote_history WHERE symbol IS NOT NULL
    WINDOW by_arrival AS (PARTITION BY symbol ORDER BY arrived_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY symbol ORDER BY arrived_at) AS n
    FROM marked
)
SELECT symbol, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    count(*) AS quote_count
FROM numbered GROUP BY symbol, n
"""
