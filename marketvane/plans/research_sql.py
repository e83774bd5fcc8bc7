"""DuckDB SQL equivalents of ``research``."""

from marketvane.plans.common_sql import (
    BASKET_EXPR,
    HISTORY_FEATURES,
    HISTORY_REGIME,
    HISTORY_RETURNS,
    SYMBOL_CONTRIBUTIONS,
    CONTRIBUTION_EXPR,
    VALID_QUOTES,
    basket_means_cte,
    returns_cte,
    zscore_sql,
)
from marketvane.plans.reports_sql import BASKET_CURVES

PRICE_BARS = f"""
WITH {HISTORY_RETURNS}
SELECT bar_minutes, symbol, time_bucket(to_minutes(bar_minutes), minute_ts) AS bar_ts,
    arg_min(price, n) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, n) AS close_price, count(*) AS tick_count
FROM ticks, (VALUES (1), (15), (1440)) lengths(bar_minutes)
GROUP BY ALL
"""

PRICE_GRID = f"""
WITH {HISTORY_RETURNS},
closes AS (SELECT symbol, minute_ts, arg_max(price, n) AS price FROM ticks GROUP BY ALL),
lives AS (SELECT symbol, min(minute_ts) AS born, max(minute_ts) AS ended FROM closes GROUP BY ALL),
cells AS (
    SELECT symbol, minute_ts
    FROM lives JOIN (SELECT DISTINCT minute_ts FROM closes) ON minute_ts BETWEEN born AND ended
)
SELECT g.symbol, g.minute_ts, price, date_diff('minute', c.minute_ts, g.minute_ts) AS age_minutes
FROM cells g ASOF JOIN closes c ON g.symbol = c.symbol AND g.minute_ts >= c.minute_ts
"""

DAILY_SYMBOL_RISK = f"""
WITH {VALID_QUOTES},
priced AS (SELECT *, minute_ts::DATE AS trade_date FROM usable WHERE price > 0),
{returns_cte("priced", series="symbol, trade_date")}
SELECT symbol, trade_date, count(*) AS quote_count,
    arg_max(price, n) / arg_min(price, n) - 1 AS day_return,
    sqrt(coalesce(sum(ret_1m * ret_1m), 0)) AS realized_vol,
    max(1 - price / peak) AS max_drawdown
FROM (SELECT *, max(price) OVER (PARTITION BY symbol, trade_date ORDER BY n) AS peak FROM ticks)
GROUP BY ALL
"""

EWMA_VOLATILITY = f"""
WITH RECURSIVE {HISTORY_RETURNS},
moves AS MATERIALIZED (
    SELECT symbol, minute_ts, ret_1m * ret_1m AS squared,
        row_number() OVER (PARTITION BY symbol ORDER BY n) AS taken
    FROM ticks WHERE ret_1m IS NOT NULL
),
steps(symbol, minute_ts, level, taken) AS (
    SELECT * FROM moves WHERE taken = 1
    UNION ALL
    SELECT m.symbol, m.minute_ts, 0.94 * level + 0.06 * squared, m.taken
    FROM steps s JOIN moves m ON m.symbol = s.symbol AND m.taken = s.taken + 1
)
SELECT symbol, minute_ts, sqrt(arg_max(level, taken)) AS ewma_vol, max(taken) AS return_count
FROM steps GROUP BY ALL
"""

INTRADAY_VOLATILITY_PROFILE = f"""
WITH {HISTORY_FEATURES}
SELECT {BASKET_EXPR} AS basket, (hour(minute_ts) * 2 + minute(minute_ts) // 30)::INT AS half_hour,
    count(*) AS return_count, median(abs(ret_1m)) AS median_abs_return,
    avg((abs(zret_60m) >= 2)::INT) AS extreme_share
FROM features GROUP BY 1, 2
"""

BASKET_ROLLING_CORRELATION = f"""
WITH {HISTORY_RETURNS}, {basket_means_cte("ticks")},
pairs AS (
    SELECT minute_ts, ret_risk_on AS x, ret_risk_off AS y FROM basket_means
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT minute_ts, count(*) OVER w AS pair_count,
    CASE WHEN min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
        THEN corr(y, x) OVER w END AS correlation,
    CASE WHEN min(x) OVER w < max(x) OVER w THEN regr_slope(y, x) OVER w END AS beta
FROM pairs WINDOW w AS (ORDER BY minute_ts ROWS 60 PRECEDING)
"""

FORWARD_RETURNS_BY_REGIME = f"""
WITH {HISTORY_REGIME}, {basket_means_cte("features")},
stacked AS (
    SELECT minute_ts, label, unnest(['risk_on', 'risk_off', 'fx']) AS basket,
        unnest([ret_risk_on, ret_risk_off, ret_fx]) AS ret
    FROM regime JOIN basket_means USING (minute_ts)
),
outcomes AS (
    SELECT label, basket, horizon, product(1 + coalesce(ret, 0)) OVER ahead - 1 AS earned
    FROM stacked, (VALUES (1), (5), (15)) horizons(horizon)
    WINDOW ahead AS (
        PARTITION BY basket, horizon ORDER BY minute_ts
        ROWS BETWEEN 1 FOLLOWING AND horizon FOLLOWING
    )
    QUALIFY count(*) OVER ahead = horizon
)
SELECT label, basket, horizon, count(*) AS sample_count, avg(earned) AS mean_return
FROM outcomes GROUP BY ALL
"""

REGIME_BACKTEST = f"""
WITH {HISTORY_REGIME}, {basket_means_cte("features")},
held AS (
    SELECT *, CASE lag(label) OVER (ORDER BY minute_ts)
        WHEN 'RISK_ON' THEN 'risk_on' WHEN 'RISK_OFF' THEN 'risk_off' ELSE 'cash' END AS holding
    FROM regime JOIN basket_means USING (minute_ts)
),
earned AS (
    SELECT minute_ts, holding, coalesce(CASE holding
        WHEN 'risk_on' THEN ret_risk_on WHEN 'risk_off' THEN ret_risk_off END, 0) AS strategy_return
    FROM held
)
SELECT *, product(1 + strategy_return) OVER (ORDER BY minute_ts) AS equity FROM earned
"""

WALK_FORWARD_SELECTION = f"""
WITH {HISTORY_RETURNS}, {basket_means_cte("ticks")},
profiles AS (
    SELECT profile_name, coalesce(z_window, 60) AS z_rows,
        coalesce(hi_threshold, 0.5) AS high, coalesce(lo_threshold, -0.5) AS low
    FROM score_settings WHERE z_rows >= 0
),
features AS (
    SELECT *, {zscore_sql("z")} AS zret_60m FROM ticks, profiles
    WINDOW z AS (PARTITION BY profile_name, symbol ORDER BY n ROWS z_rows PRECEDING)
    QUALIFY ret_1m IS NOT NULL
),
scores AS (
    SELECT profile_name, minute_ts, high, low,
        lag(sum({CONTRIBUTION_EXPR})) OVER (PARTITION BY profile_name ORDER BY minute_ts) AS signal
    FROM features LEFT JOIN universe ON name = symbol GROUP BY profile_name, minute_ts, high, low
),
days AS (
    SELECT minute_ts::DATE AS trade_date, profile_name, product(1 + coalesce(CASE
        WHEN signal >= high THEN ret_risk_on WHEN signal <= low THEN ret_risk_off
    END, 0) ORDER BY minute_ts) AS growth
    FROM scores JOIN basket_means USING (minute_ts) GROUP BY ALL
),
judged AS (
    SELECT trade_date, profile_name, product(growth) OVER (
        PARTITION BY profile_name ORDER BY trade_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 1 AS past_return, growth - 1 AS day_return
    FROM days QUALIFY past_return IS NOT NULL
)
SELECT *, row_number() OVER best_first = 1 AS chosen FROM judged
WINDOW best_first AS (PARTITION BY trade_date ORDER BY past_return DESC, profile_name)
"""

ORIENTATION_CHECK = f"""
WITH {HISTORY_REGIME}, {SYMBOL_CONTRIBUTIONS},
beside AS (
    SELECT *, coalesce(sum(contrib) OVER (
        PARTITION BY minute_ts ORDER BY symbol
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ), 0) AS rest
    FROM shares
),
measured AS (
    SELECT symbol, count(*) AS minute_count,
        CASE WHEN count(*) >= 30 AND min(mean_z) < max(mean_z) AND min(rest) < max(rest)
            THEN corr(mean_z, rest) END AS correlation
    FROM beside WHERE mean_z IS NOT NULL GROUP BY symbol
)
SELECT measured.*, coalesce(bool_or(orientation * correlation < 0), false) AS contradicts
FROM measured LEFT JOIN universe ON name = symbol GROUP BY ALL
"""

BASKET_DRAWDOWNS = f"""
WITH depths AS (
    SELECT *, 1 - (1 + cum_return) / (1 + peak_return) AS fall FROM ({BASKET_CURVES})
),
spells AS (
    SELECT *, min(minute_ts) FILTER (fall <= 1e-10)
        OVER (PARTITION BY basket ORDER BY minute_ts DESC) AS recovered_at
    FROM depths
)
SELECT basket, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute,
    count(*) AS minute_count, max(fall) AS depth, recovered_at IS NOT NULL AS recovered
FROM spells WHERE fall > 1e-10 GROUP BY basket, recovered_at HAVING depth >= 0.001
"""

SYMBOL_LEAD_LAG = f"""
WITH {HISTORY_REGIME}, {SYMBOL_CONTRIBUTIONS},
correlations AS (
    SELECT symbol, step, count(*) AS pairs,
        CASE WHEN count(*) >= 30 AND min(mean_z) < max(mean_z) AND min(score) < max(score)
            THEN corr(mean_z, score) END AS correlation
    FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM shares WHERE mean_z IS NOT NULL) s
    JOIN regime r ON r.minute_ts = s.minute_ts + to_minutes(step)
    GROUP BY symbol, step
)
SELECT symbol, max(pairs) AS minute_count,
    max(correlation) FILTER (step = -1) AS with_earlier_score,
    max(correlation) FILTER (step = 0) AS with_same_score,
    max(correlation) FILTER (step = 1) AS with_later_score
FROM correlations GROUP BY symbol
"""

VOLATILITY_BREACHES = f"""
WITH {HISTORY_FEATURES}
SELECT f.symbol, count(*) AS return_count,
    count(*) FILTER (f.ret_1m < -2.3263478740408408 * known.vol_15m) AS breach_count,
    breach_count / return_count AS breach_rate,
    (breach_count - 0.01::DOUBLE * return_count) / sqrt(0.0099 * return_count) AS excess_z
FROM features f JOIN features known ON known.symbol = f.symbol AND known.n = f.n - 1
WHERE known.vol_15m > 0 GROUP BY f.symbol
"""
