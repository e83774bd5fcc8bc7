"""DuckDB reference queries for the ``ingestion`` plans."""

from marketvane.plans.common_sql import DECODED_MESSAGES, PARSED_RESPONSES

UNIVERSE_LOAD = """
SELECT entry_id, name, provider_symbol,
    coalesce(u.orientation, 0) AS orientation,
    if(NOT isnan(u.weight), u.weight, 0) AS weight,
    asset_class,
    CASE
        WHEN count(*) OVER (PARTITION BY name) > 1 THEN 'repeated_name'
        WHEN u.orientation IS NULL OR abs(u.orientation) <> 1 THEN 'bad_orientation'
        WHEN u.weight IS NULL OR NOT isfinite(u.weight) OR u.weight < 0 THEN 'bad_weight'
    END AS problem,
    coalesce(z_window, 60) AS z_window,
    coalesce(vol_window, 15) AS vol_window,
    coalesce(hi_threshold, 0.5) AS hi_threshold,
    coalesce(lo_threshold, -0.5) AS lo_threshold
FROM universe u LEFT JOIN score_settings ON profile_name = 'standard'
"""

UNIVERSE_UPSERT = """
WITH base AS (SELECT DISTINCT ON (name) * FROM universe ORDER BY entry_id DESC),
edit AS (SELECT DISTINCT ON (name) * FROM weight_changes ORDER BY effective_at DESC, change_id DESC)
SELECT name, provider_symbol,
    if(change_id IS NULL, base.orientation, edit.orientation) AS orientation,
    if(change_id IS NULL, base.weight, edit.weight) AS weight,
    asset_class, effective_at,
    CASE WHEN entry_id IS NULL THEN 'inserted' WHEN change_id IS NULL THEN 'kept'
        ELSE 'updated' END AS outcome
FROM base FULL JOIN edit USING (name)
"""

PROVIDER_PRICES = f"""
WITH {PARSED_RESPONSES}
SELECT response_id, provider_symbol, price, price_field, provider_ts
FROM parsed WHERE reason IS NULL
"""

PROVIDER_REJECTS = f"""
WITH {PARSED_RESPONSES}
SELECT response_id, fetched_at, provider_symbol, coalesce(reason, 'unknown_symbol') AS reason
FROM parsed
WHERE parsed.reason IS NOT NULL OR provider_symbol NOT IN (SELECT provider_symbol FROM universe)
"""

PUBLISH_QUOTES = f"""
WITH {PARSED_RESPONSES}
SELECT symbol AS msg_key, ts, minute_ts, symbol, price, 'lemfeed' AS provider FROM published
"""

MESSAGE_REJECTS = f"""
WITH {DECODED_MESSAGES}
SELECT message_id, arrived_at, reason FROM decoded WHERE reason IS NOT NULL
"""

INGEST_QUOTES = f"""
WITH {DECODED_MESSAGES}
SELECT ts, minute_ts, symbol, price FROM valid_messages
"""
