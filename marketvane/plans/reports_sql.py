"""DuckDB SQL equivalents of ``reports``."""

from marketvane.plans.common_sql import (
    ANCHORED_CURVES,
    BASKET_EXPR,
    CONTRIBUTIONS,
    FIRST_LOAD,
    HISTORY_REGIME,
    HISTORY_RETURNS,
    SYMBOL_CONTRIBUTIONS,
    basket_means_cte,
    label_sql,
    returns_cte,
)

REGIME_DASHBOARD = f"""
WITH {HISTORY_REGIME}, {ANCHORED_CURVES}
SELECT * FROM regime LEFT JOIN curves USING (minute_ts)
WHERE minute_ts >= (SELECT max(minute_ts) FROM regime) - INTERVAL 6 HOUR
"""

CONTRIBUTIONS_LATEST = f"""
WITH {HISTORY_REGIME}, {CONTRIBUTIONS}
SELECT (row_number() OVER (ORDER BY contrib + 0.0 DESC NULLS LAST, symbol))::INT AS place, *
FROM contributions WHERE minute_ts = (SELECT max(minute_ts) FROM contributions)
"""

SYMBOL_BASKETS = f"""
SELECT DISTINCT symbol, {BASKET_EXPR} AS basket FROM quote_history WHERE symbol IS NOT NULL
"""

BASKET_RETURNS = f"WITH {HISTORY_RETURNS}, {ANCHORED_CURVES} SELECT * FROM basket_means"

BASKET_CURVES = f"""
WITH {HISTORY_RETURNS}, {ANCHORED_CURVES},
stacked AS (
    SELECT minute_ts, unnest(['risk_on', 'risk_off', 'fx']) AS basket,
        unnest([ret_risk_on, ret_risk_off, ret_fx]) AS cum_return
    FROM curves
)
SELECT *, greatest(max(cum_return) OVER (PARTITION BY basket ORDER BY minute_ts), 0) AS peak_return
FROM stacked
"""

BASKET_CURVES_REFRESH = f"""
WITH {HISTORY_RETURNS}, {FIRST_LOAD}, {returns_cte("first_load", "first_ticks")},
anchors AS (
    SELECT (SELECT min(minute_ts) FROM first_ticks WHERE ret_1m IS NOT NULL) AS stored,
        (SELECT min(minute_ts) FROM ticks WHERE ret_1m IS NOT NULL) AS fresh
),
seen AS (
    SELECT first_load.*, false AS appended FROM first_load, anchors WHERE minute_ts >= stored
    UNION ALL
    SELECT usable.*, true FROM usable, anchors WHERE minute_ts >= coalesce(stored, fresh)
),
{returns_cte("seen", "runs", "appended, symbol")},
counted AS (
    SELECT * FROM runs
    QUALIFY appended = coalesce(minute_ts > max(minute_ts) FILTER (NOT appended) OVER (), true)
),
{basket_means_cte("counted")}
SELECT minute_ts,
    product(1 + coalesce(ret_risk_on, 0)) OVER (ORDER BY minute_ts) - 1 AS ret_risk_on,
    product(1 + coalesce(ret_risk_off, 0)) OVER (ORDER BY minute_ts) - 1 AS ret_risk_off,
    product(1 + coalesce(ret_fx, 0)) OVER (ORDER BY minute_ts) - 1 AS ret_fx,
    appended
FROM basket_means JOIN (SELECT DISTINCT minute_ts, appended FROM counted) USING (minute_ts)
"""

REGIME_SPANS = f"""
WITH {HISTORY_REGIME}
SELECT minute_ts AS start_ts, lead(minute_ts) OVER (ORDER BY minute_ts) AS end_ts, label
FROM regime QUALIFY label <> 'NEUTRAL' AND end_ts IS NOT NULL
"""

REGIME_EPISODES = f"""
WITH {HISTORY_REGIME},
runs AS (
    SELECT *, row_number() OVER (ORDER BY minute_ts)
        - row_number() OVER (PARTITION BY label ORDER BY minute_ts) AS run
    FROM regime
)
SELECT min(minute_ts) AS first_minute, max(minute_ts) AS last_minute, label,
    count(*) AS minute_count, avg(score) AS mean_score,
    min(score) AS min_score, max(score) AS max_score
FROM runs GROUP BY label, run
"""

REGIME_TRANSITIONS = f"""
WITH {HISTORY_REGIME},
kinds(label) AS (VALUES ('RISK_ON'), ('NEUTRAL'), ('RISK_OFF')),
steps AS (
    SELECT a.minute_ts, a.label AS from_label, b.label AS to_label
    FROM regime a JOIN regime b ON b.minute_ts = a.minute_ts + INTERVAL 1 MINUTE
)
SELECT from_label, to_label, count(minute_ts) AS transition_count,
    count(minute_ts) / nullif(sum(count(minute_ts)) OVER (PARTITION BY from_label), 0)
        AS probability
FROM (SELECT a.label AS from_label, b.label AS to_label FROM kinds a, kinds b)
LEFT JOIN steps USING (from_label, to_label)
GROUP BY from_label, to_label
"""

REGIME_DAILY_SUMMARY = f"""
WITH {HISTORY_REGIME},
marked AS (
    SELECT *, lag(label) OVER (PARTITION BY minute_ts::DATE ORDER BY minute_ts) AS previous
    FROM regime
)
SELECT minute_ts::DATE AS trade_date,
    count(*) FILTER (label = 'RISK_ON') AS risk_on_minutes,
    count(*) FILTER (label = 'RISK_OFF') AS risk_off_minutes,
    count(*) FILTER (label = 'NEUTRAL') AS neutral_minutes,
    avg(score) AS mean_score,
    count(*) FILTER (label <> previous) AS label_changes,
    arg_max(score, minute_ts) AS closing_score,
    arg_max(label, minute_ts) AS closing_label
FROM marked GROUP BY trade_date
"""

REGIME_HYSTERESIS = f"""
WITH RECURSIVE {HISTORY_REGIME},
numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY minute_ts) AS n FROM regime),
held(n, held_label) AS (
    SELECT 0::BIGINT, 'NEUTRAL'
    UNION ALL
    SELECT numbered.n, CASE
        WHEN label <> 'NEUTRAL' THEN label
        WHEN held_label = 'RISK_ON' AND score > 0.1 THEN 'RISK_ON'
        WHEN held_label = 'RISK_OFF' AND score < -0.1 THEN 'RISK_OFF'
        ELSE 'NEUTRAL' END
    FROM held JOIN numbered ON numbered.n = held.n + 1
)
SELECT minute_ts, score, label, held_label FROM numbered JOIN held USING (n)
"""

CLASS_ATTRIBUTION = f"""
WITH {HISTORY_REGIME}
SELECT minute_ts,
    if(name IS NULL, 'unlisted', coalesce(terms.asset_class, 'unclassified')) AS asset_class,
    sum(term) AS contrib, count(*) AS term_count,
    count(*) FILTER (ret_1m > 0) AS rising, count(*) FILTER (ret_1m < 0) AS falling
FROM terms GROUP BY 1, 2
"""

REGIME_CHANGE_DRIVERS = f"""
WITH {HISTORY_REGIME}, {SYMBOL_CONTRIBUTIONS},
changes AS (SELECT * FROM regime QUALIFY label <> lag(label) OVER (ORDER BY minute_ts))
SELECT minute_ts,
    (row_number() OVER (PARTITION BY minute_ts ORDER BY abs(contrib) DESC, symbol))::INT AS place,
    label, symbol, contrib
FROM shares JOIN changes USING (minute_ts)
WHERE contrib <> 0 QUALIFY place <= 3
"""

REGIME_WEIGHT_COVERAGE = f"""
WITH {HISTORY_REGIME}, {SYMBOL_CONTRIBUTIONS},
listed AS (SELECT name AS symbol, abs(weight) AS size FROM universe WHERE isfinite(weight)),
covered AS (SELECT * FROM shares JOIN listed USING (symbol) WHERE mean_z IS NOT NULL),
measured AS (
    SELECT minute_ts, score, (SELECT count(*) FROM listed) - count(size) AS missing_entries,
        coalesce(sum(size) / nullif((SELECT sum(size) FROM listed), 0), 0) AS coverage
    FROM regime LEFT JOIN covered USING (minute_ts) GROUP BY minute_ts, score
)
SELECT *, score / nullif(coverage, 0) AS adjusted_score FROM measured
"""

SYMBOL_INFLUENCE = f"""
WITH {HISTORY_REGIME}, {SYMBOL_CONTRIBUTIONS}
SELECT symbol, count(*) AS minute_count, avg(abs(contrib)) AS mean_abs_contrib,
    count(*) FILTER (label <> {label_sql("score - contrib")}) AS decisive_minutes
FROM shares JOIN regime USING (minute_ts) GROUP BY symbol
"""
