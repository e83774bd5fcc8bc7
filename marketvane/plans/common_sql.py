"""Common table expressions (CTEs) shared by the plans' DuckDB reference queries.

The queries favour readability over scalability, using whole-symbol windows, self-joins and
recursion. They expect a view for each input table.
"""

VALID_QUOTES = """
usable AS (
    SELECT * FROM quote_history
    WHERE ts IS NOT NULL AND symbol IS NOT NULL AND isfinite(price)
)"""

# Depends on the ``usable`` CTE.
FIRST_LOAD = """
first_load AS (
    SELECT * FROM usable WHERE arrived_at < (
        SELECT date_trunc('minute', max(arrived_at)) - INTERVAL 1 HOUR FROM quote_history
    )
)"""

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def _utc_timestamp_sql(expr: str) -> str:
    return rf"""make_timestamp(epoch_us(TRY_CAST(CASE
        WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:?\d\d)') THEN {expr}
    END AS TIMESTAMPTZ)))"""


def _json_object_sql(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def _is_populated_sql(field: str) -> str:
    return f"""coalesce(CASE json_type(doc, '$.{field}')
        WHEN 'VARCHAR' THEN (doc ->> '$.{field}') <> ''
        ELSE TRY_CAST(doc ->> '$.{field}' AS DOUBLE) <> 0 END, false)"""


def _extract_price_sql(field: str) -> str:
    price_expr = f"TRY_CAST(doc ->> '$.{field}' AS DOUBLE)"
    return f"CASE WHEN {_is_populated_sql(field)} AND isfinite({price_expr}) THEN {price_expr} END"


DECODED_MESSAGES = f"""
message_fields AS (
    SELECT message_id, arrived_at, doc,
        {_utc_timestamp_sql("(doc ->> '$.ts')")} AS ts,
        {_utc_timestamp_sql("(doc ->> '$.minute_ts')")} AS minute_ts,
        CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
        TRY_CAST(doc ->> '$.price' AS DOUBLE) AS price
    FROM (SELECT *, {_json_object_sql("try(decode(msg_value))")} AS doc FROM quote_messages)
),
decoded AS (
    SELECT * EXCLUDE (doc), CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN NOT list_has_all(json_keys(doc), ['ts', 'minute_ts', 'symbol', 'price'])
            THEN 'missing_key'
        WHEN price IS NULL OR NOT isfinite(price) THEN 'bad_price'
        WHEN symbol IS NULL THEN 'bad_symbol'
        WHEN ts IS NULL OR minute_ts IS NULL THEN 'bad_timestamp'
    END AS reason
    FROM message_fields
),
valid_messages AS (SELECT * EXCLUDE (reason) FROM decoded WHERE reason IS NULL)"""

PARSED_RESPONSES = f"""
response_fields AS (
    SELECT *, {_extract_price_sql("price")} AS from_price, {_extract_price_sql("close")} AS from_close
    FROM (SELECT *, {_json_object_sql("body")} AS doc FROM provider_responses)
),
parsed AS (
    SELECT response_id, fetched_at, provider_symbol,
        coalesce(from_price, from_close) AS price,
        if(from_price IS NULL, 'close', 'price') AS price_field,
        CASE
            WHEN {_is_populated_sql("datetime")} THEN doc ->> '$.datetime'
            WHEN {_is_populated_sql("timestamp")} THEN doc ->> '$.timestamp'
            ELSE strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f')
        END AS provider_ts,
        CASE
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN (doc -> '$.code')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
                THEN 'provider_error'
            WHEN coalesce(from_price, from_close) IS NULL THEN 'no_price'
        END AS reason
    FROM response_fields
),
published AS (
    SELECT fetched_at AS ts, date_trunc('minute', fetched_at) AS minute_ts, name AS symbol, price
    FROM parsed JOIN universe USING (provider_symbol)
    WHERE reason IS NULL
)"""

BASKET_EXPR = """CASE
    WHEN symbol IN (SELECT symbol FROM basket_members WHERE basket = 'risk_on') THEN 'risk_on'
    WHEN symbol IN (SELECT symbol FROM basket_members WHERE basket = 'risk_off') THEN 'risk_off'
    ELSE 'fx' END"""

CONTRIBUTION_EXPR = (
    "if(NOT isnan(zret_60m * orientation * weight), zret_60m * orientation * weight, 0)"
)


def label_sql(
    score_expr: str, hi_threshold: str = "0.5", lo_threshold: str = "-0.5"
) -> str:
    """Return SQL that maps ``score_expr`` to a regime label."""
    return f"""CASE WHEN {score_expr} >= {hi_threshold} THEN 'RISK_ON'
        WHEN {score_expr} <= {lo_threshold} THEN 'RISK_OFF' ELSE 'NEUTRAL' END"""


def stddev_sql(window: str) -> str:
    """Return SQL for the sample standard deviation of ``ret_1m``, exactly 0 for constant values."""
    has_variance = f"min(ret_1m) OVER {window} < max(ret_1m) OVER {window}"
    return f"(stddev_samp(ret_1m) OVER {window} * ({has_variance})::INT)"


def zscore_sql(window: str) -> str:
    """Return SQL for the z-score of ``ret_1m`` over ``window``."""
    return f"(ret_1m - avg(ret_1m) OVER {window}) / nullif({stddev_sql(window)}, 0)"


def on_time_cte(source: str) -> str:
    """Build the ``on_time`` CTE: distinct quotes that arrived within their own minute."""
    return f"""
on_time AS (
    SELECT DISTINCT ts, minute_ts, symbol, price FROM {source}
    WHERE arrived_at >= minute_ts AND arrived_at < minute_ts + INTERVAL 1 MINUTE
)"""


def returns_cte(source: str, cte_name: str = "ticks", series: str = "symbol") -> str:
    """Build a CTE that adds row number ``n`` and a nullable return to each quote in ``source``."""
    return f"""
{cte_name} AS (
    SELECT *, price / nullif(lag(price) OVER (PARTITION BY {series} ORDER BY n), 0) - 1 AS ret_1m
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {series} ORDER BY minute_ts, ts, price) AS n
        FROM {source}
    )
)"""


def features_cte(source: str, prefix: str = "", series: str = "symbol") -> str:
    """Build the ``ticks`` and ``features`` CTEs from the quotes in ``source``."""
    return f"""{returns_cte(source, f"{prefix}ticks", series)},
{prefix}features AS (
    SELECT *, {stddev_sql("v")} AS vol_15m, {zscore_sql("z")} AS zret_60m
    FROM {prefix}ticks
    WINDOW v AS (PARTITION BY {series} ORDER BY n ROWS 15 PRECEDING),
        z AS (PARTITION BY {series} ORDER BY n ROWS 60 PRECEDING)
    QUALIFY ret_1m IS NOT NULL
)"""


def regime_cte(source: str, prefix: str = "") -> str:
    """Build the ``ticks``, ``features``, ``terms`` and ``regime`` CTEs from ``source`` quotes."""
    return f"""{features_cte(source, prefix)},
{prefix}terms AS (
    SELECT *, {CONTRIBUTION_EXPR} AS term FROM {prefix}features LEFT JOIN universe ON name = symbol
),
{prefix}regime AS (
    SELECT minute_ts, sum(term) AS score, {label_sql("sum(term)")} AS label
    FROM {prefix}terms GROUP BY minute_ts
)"""


def basket_means_cte(source: str) -> str:
    """Build the ``basket_means`` CTE: the mean return in ``source`` per basket and minute."""
    return f"""
basket_means AS (
    SELECT minute_ts,
        avg(ret_1m) FILTER (basket = 'risk_on') AS ret_risk_on,
        avg(ret_1m) FILTER (basket = 'risk_off') AS ret_risk_off,
        avg(ret_1m) FILTER (basket = 'fx') AS ret_fx
    FROM (SELECT *, {BASKET_EXPR} AS basket FROM {source})
    GROUP BY minute_ts
)"""


# Depends on the ``ticks`` CTE. Recomputes basket means and cumulative returns starting from the
# first minute with a non-null return.
ANCHORED_CURVES = f"""
anchored AS (
    SELECT ts, minute_ts, symbol, price FROM ticks
    WHERE minute_ts >= (SELECT min(minute_ts) FROM ticks WHERE ret_1m IS NOT NULL)
),
{returns_cte("anchored", "anchored_ticks")},
{basket_means_cte("anchored_ticks")},
curves AS (
    SELECT minute_ts,
        product(1 + coalesce(ret_risk_on, 0)) OVER (ORDER BY minute_ts) - 1 AS ret_risk_on,
        product(1 + coalesce(ret_risk_off, 0)) OVER (ORDER BY minute_ts) - 1 AS ret_risk_off,
        product(1 + coalesce(ret_fx, 0)) OVER (ORDER BY minute_ts) - 1 AS ret_fx
    FROM basket_means
)"""

HISTORY_RETURNS = f"{VALID_QUOTES}, {returns_cte('usable')}"
HISTORY_FEATURES = f"{VALID_QUOTES}, {features_cte('usable')}"
HISTORY_REGIME = f"{VALID_QUOTES}, {regime_cte('usable')}"

# The next two CTEs depend on the ``terms`` CTE.
CONTRIBUTIONS = """
contributions AS (
    SELECT minute_ts, symbol, CASE WHEN zret_60m IS NOT NULL THEN term END AS contrib FROM terms
)"""
SYMBOL_CONTRIBUTIONS = """
shares AS (
    SELECT symbol, minute_ts, sum(term) AS contrib, avg(zret_60m) AS mean_z FROM terms GROUP BY ALL
)"""

FEATURE_COLUMNS = "ts, minute_ts, symbol, ret_1m, vol_15m, zret_60m"
