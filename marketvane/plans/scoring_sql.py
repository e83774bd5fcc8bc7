"""DuckDB SQL equivalents of the ``scoring`` plans."""

from marketvane.plans.common_sql import (
    CONTRIBUTIONS,
    FEATURE_COLUMNS,
    FIRST_LOAD,
    HISTORY_FEATURES,
    HISTORY_REGIME,
    HISTORY_RETURNS,
    CONTRIBUTION_EXPR,
    VALID_QUOTES,
    stddev_sql,
    features_cte,
    label_sql,
    on_time_cte,
    regime_cte,
    returns_cte,
    zscore_sql,
)

FEATURES_BACKFILL = f"WITH {HISTORY_FEATURES} SELECT {FEATURE_COLUMNS} FROM features"

CONTRIBUTIONS_HISTORY = (
    f"WITH {HISTORY_REGIME}, {CONTRIBUTIONS} SELECT * FROM contributions"
)

REGIME_BACKFILL = f"WITH {HISTORY_REGIME} SELECT * FROM regime"

STORE_BOOTSTRAP = f"""
WITH {HISTORY_REGIME}
SELECT 'quotes' AS table_name, count(*) AS row_count,
    min(minute_ts) AS first_minute, max(minute_ts) AS last_minute
FROM usable
UNION ALL SELECT 'features', count(*), min(minute_ts), max(minute_ts) FROM features
UNION ALL SELECT 'regime_contribs', count(*), min(minute_ts), max(minute_ts) FROM terms
UNION ALL SELECT 'regime', count(*), min(minute_ts), max(minute_ts) FROM regime
"""

_HIGH_WATER_MARKS_AT_MIDNIGHT = f"""{VALID_QUOTES},
earlier AS (
    SELECT * FROM usable WHERE arrived_at::DATE < (SELECT max(arrived_at)::DATE FROM quote_history)
),
{returns_cte("earlier", "stored")},
marks AS (SELECT symbol, max(minute_ts) AS mark FROM stored WHERE ret_1m IS NOT NULL GROUP BY ALL)
"""
_FEATURES_AFTER_HIGH_WATER_MARKS = f"""
SELECT {FEATURE_COLUMNS} FROM features LEFT JOIN marks USING (symbol)
WHERE mark IS NULL OR minute_ts > mark
"""

FEATURES_REFRESH = f"""
WITH {_HIGH_WATER_MARKS_AT_MIDNIGHT},
lookback AS (
    SELECT * FROM usable
    WHERE coalesce(minute_ts >= (SELECT max(mark) FROM marks) - INTERVAL 65 MINUTE, true)
),
{features_cte("lookback")} {_FEATURES_AFTER_HIGH_WATER_MARKS}
"""

FEATURES_REFRESH_EXACT = f"WITH {_HIGH_WATER_MARKS_AT_MIDNIGHT}, {features_cte('usable')} {_FEATURES_AFTER_HIGH_WATER_MARKS}"

REGIME_CATCH_UP = f"""
WITH {HISTORY_REGIME}, {FIRST_LOAD}, {regime_cte("first_load", "stored_")},
marks AS (SELECT symbol, max(minute_ts) AS mark FROM stored_features GROUP BY symbol)
SELECT *, false AS appended FROM stored_regime
UNION ALL
SELECT minute_ts, sum(term), {label_sql("sum(term)")}, true
FROM terms LEFT JOIN marks USING (symbol) ANTI JOIN stored_regime USING (minute_ts)
WHERE mark IS NULL OR minute_ts > mark GROUP BY minute_ts
"""

STORE_SQL_TABLES = f"""
WITH {HISTORY_REGIME},
quoted AS (
    SELECT minute_ts, count(*) AS quote_rows, count(ret_1m) AS feature_rows FROM ticks GROUP BY ALL
),
shares AS (SELECT minute_ts, count(*) AS matches, sum(term) AS total FROM terms GROUP BY ALL)
SELECT quoted.*, coalesce(matches, 0) AS contrib_rows, (score IS NOT NULL)::BIGINT AS regime_rows,
    total AS contrib_sum, score
FROM quoted LEFT JOIN shares USING (minute_ts) LEFT JOIN regime USING (minute_ts)
"""

REGIME_LATEST = f"""
WITH {HISTORY_REGIME}
SELECT minute_ts, score, label, count(*) AS feature_rows
FROM regime JOIN features USING (minute_ts)
GROUP BY ALL ORDER BY minute_ts DESC LIMIT 1
"""

REGIME_RESTATEMENT = f"""
WITH {HISTORY_REGIME}, {on_time_cte("usable")}, {regime_cte("on_time", "live_")}
SELECT minute_ts, l.score AS live_score, l.label AS live_label, r.score, r.label,
    l.label IS DISTINCT FROM r.label AS label_changed
FROM live_regime l FULL JOIN regime r USING (minute_ts)
"""

FEATURES_CLOCK_WINDOWS = f"""
WITH {VALID_QUOTES},
closes AS (
    SELECT symbol, minute_ts, last(price ORDER BY ts, price) AS price FROM usable GROUP BY ALL
),
moves AS (
    SELECT c.symbol, c.minute_ts, c.price / p.price - 1 AS ret_1m
    FROM closes c JOIN closes p
        ON p.symbol = c.symbol AND p.minute_ts = c.minute_ts - INTERVAL 1 MINUTE AND p.price <> 0
)
SELECT *, {stddev_sql("v")} AS vol_15m, {zscore_sql("z")} AS zret_60m,
    count(*) OVER z AS window_returns
FROM moves
WINDOW v AS (PARTITION BY symbol ORDER BY minute_ts RANGE INTERVAL 15 MINUTE PRECEDING),
    z AS (PARTITION BY symbol ORDER BY minute_ts RANGE INTERVAL 60 MINUTE PRECEDING)
"""

SETTINGS_SWEEP = f"""
WITH {HISTORY_RETURNS},
profiles AS (
    SELECT profile_name, coalesce(z_window, 60) AS z_rows, coalesce(vol_window, 15) AS vol_rows,
        coalesce(hi_threshold, 0.5) AS high, coalesce(lo_threshold, -0.5) AS low
    FROM score_settings WHERE z_rows >= 0 AND vol_rows >= 0
),
features AS (
    SELECT *, {stddev_sql("v")} AS vol, {zscore_sql("z")} AS zret_60m
    FROM ticks, profiles
    WINDOW v AS (PARTITION BY profile_name, symbol ORDER BY n ROWS vol_rows PRECEDING),
        z AS (PARTITION BY profile_name, symbol ORDER BY n ROWS z_rows PRECEDING)
    QUALIFY ret_1m IS NOT NULL
),
scores AS (
    SELECT profile_name, minute_ts, high, low, sum({CONTRIBUTION_EXPR}) AS score
    FROM features LEFT JOIN universe ON name = symbol GROUP BY ALL
),
vols AS (SELECT profile_name, minute_ts, avg(vol) AS mean_vol FROM features GROUP BY ALL)
SELECT profile_name, minute_ts, score, {label_sql("score", "high", "low")} AS label, mean_vol
FROM scores JOIN vols USING (profile_name, minute_ts)
"""

REGIME_POINT_IN_TIME = f"""
WITH {HISTORY_FEATURES},
edits AS (SELECT DISTINCT ON (name, effective_at) * FROM weight_changes ORDER BY change_id DESC),
weighted AS (
    SELECT minute_ts, zret_60m,
        coalesce(e.orientation, u.orientation) AS orientation,
        coalesce(e.weight, u.weight) AS weight
    FROM features
    ASOF LEFT JOIN edits e ON e.name = symbol AND minute_ts >= effective_at
    LEFT JOIN universe u ON u.name = if(change_id IS NULL, symbol, NULL)
)
SELECT minute_ts, sum({CONTRIBUTION_EXPR}) AS score, {label_sql("score")} AS label
FROM weighted GROUP BY minute_ts
"""

REGIME_BY_TIMEFRAME = f"""
WITH {VALID_QUOTES},
closes AS (
    SELECT DISTINCT ON (bar_minutes, symbol, bar_ts)
        *, time_bucket(to_minutes(bar_minutes), minute_ts) AS bar_ts
    FROM usable, (VALUES (1), (5), (15)) lengths(bar_minutes)
    ORDER BY minute_ts DESC, ts DESC, price DESC
),
{features_cte("closes", series="bar_minutes, symbol")}
SELECT bar_minutes, bar_ts, sum({CONTRIBUTION_EXPR}) AS score, {label_sql("score")} AS label
FROM features LEFT JOIN universe ON name = symbol
GROUP BY bar_minutes, bar_ts
"""

REGIME_WITHOUT_BAD_TICKS = f"""
WITH {HISTORY_REGIME}, {features_cte("(SELECT * FROM usable WHERE price > 0)", "positive_")},
spikes AS (
    SELECT f.symbol, f.n FROM positive_features f
    JOIN positive_ticks earlier ON earlier.symbol = f.symbol AND earlier.n = f.n - 1
    JOIN positive_ticks later ON later.symbol = f.symbol AND later.n = f.n + 1
    WHERE abs(f.zret_60m) >= 4
        AND abs(later.price - earlier.price) < abs(f.price - earlier.price) / 4
),
kept AS (
    SELECT ts, minute_ts, symbol, price FROM positive_ticks ANTI JOIN spikes USING (symbol, n)
),
{regime_cte("kept", "clean_")}
SELECT minute_ts, r.score AS raw_score, r.label AS raw_label, c.score, c.label,
    r.label IS DISTINCT FROM c.label AS label_changed
FROM regime r FULL JOIN clean_regime c USING (minute_ts)
"""
