"""Table schemas as DDL strings. All timestamps are UTC."""

# Inputs
RESPONSES = "response_id bigint, fetched_at timestamp, provider_symbol string, http_status int, body string"
MESSAGES = "message_id bigint, arrived_at timestamp, msg_key binary, msg_value binary"
UNIVERSE = (
    "entry_id bigint, name string, provider_symbol string, orientation int, weight double, "
    "asset_class string"
)
BASKET_MEMBERS = "symbol string, basket string"
WEIGHT_CHANGES = "change_id bigint, effective_at timestamp, name string, orientation int, weight double"
SCORE_SETTINGS = "profile_name string, z_window int, vol_window int, hi_threshold double, lo_threshold double"
CLOCK = "arrived_at timestamp"

# The four core tables
QUOTES = "ts timestamp, minute_ts timestamp, symbol string, price double"
FEATURES = (
    "ts timestamp, minute_ts timestamp, symbol string, ret_1m double, vol_15m double, "
    "zret_60m double"
)
CONTRIBUTIONS = "minute_ts timestamp, symbol string, contrib double"
REGIME = "minute_ts timestamp, score double, label string"

# Quotes with their arrival time, and the two quarantine tables
QUOTE_HISTORY = f"{QUOTES}, arrived_at timestamp"
MESSAGE_REJECTS = f"{MESSAGES}, reason string"
RESPONSE_REJECTS = f"{RESPONSES}, reason string"
