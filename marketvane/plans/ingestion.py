"""Plans that ingest instruments, provider responses and messages, and publish quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane.frames import ensure_min_partitions
from marketvane.jobs.maintenance import upsert_instruments
from marketvane.operators.messages import (
    filter_valid,
    decode_messages,
    encode_quotes,
    filter_rejected,
)
from marketvane.operators.quotes import QUOTE_COLUMNS
from marketvane.operators.responses import match_instruments, parse_responses
from marketvane.operators.universe import validate_universe, get_profile_settings
from marketvane.plans.common import Market, open_store
from marketvane.sources.config_file import read_config
from marketvane.sources.topics import FolderTopic
from marketvane.streaming.batches import await_all
from marketvane.streaming.consumer import start_ingest
from marketvane.streaming.producer import DEFAULT_PROVIDER, start_producer

REPLAY_PROVIDER = "replay"


def universe_load(
    spark: SparkSession, data_dir: str, *, config: str | None = None
) -> DataFrame:
    """Return the validated universe with its score settings, from input tables or a YAML file."""
    if config is not None:
        parsed_config = read_config(spark, config)
        return validate_universe(parsed_config.universe, parsed_config.settings)
    market = Market(spark, data_dir)
    return validate_universe(
        market.universe, get_profile_settings(market.score_settings)
    )


def universe_upsert(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the universe and its weight changes, and return the current entry for each name."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    upsert_instruments(store, market.universe)
    return upsert_instruments(store, market.weight_changes).drop(
        "entry_id", "change_id"
    )


def provider_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price and provider timestamp from each valid response."""
    valid_df = filter_valid(parse_responses(Market(spark, data_dir).responses))
    return valid_df.select(
        "response_id", "provider_symbol", "price", "price_field", "provider_ts"
    )


def provider_rejects(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid or unmatched responses and return them with their rejection reasons."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    validated_df = match_instruments(parse_responses(market.responses), market.universe)
    quarantined_df = store.response_rejects.replace(filter_rejected(validated_df))
    return quarantined_df.select(
        "response_id", "fetched_at", "provider_symbol", "reason"
    )


def publish_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Run the producer over the landed responses and return the published quotes."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    topic = FolderTopic(spark, f"{store.root}/topic")
    responses = market.stream("provider_responses")
    await_all(start_producer(responses, market.universe, topic, store, provider))
    published_df = decode_messages(topic.read())
    return published_df.select(
        F.col("msg_key").cast("string"), *QUOTE_COLUMNS, "provider"
    )


def message_rejects(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    invalid_df = filter_rejected(decode_messages(Market(spark, data_dir).messages))
    quarantined_df = open_store(spark, store_dir).message_rejects.replace(invalid_df)
    return quarantined_df.select("message_id", "arrived_at", "reason")


def ingest_quotes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Stream the topic's backlog into the store, and return its quotes table."""
    store = open_store(spark, store_dir)
    await_all(start_ingest(Market(spark, data_dir).stream("quote_messages"), store))
    return store.quotes.read()


def quotes_republish(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Replay the quote history to the topic and return the raw payloads with extracted fields."""
    topic = FolderTopic(spark, f"{open_store(spark, store_dir).root}/topic")
    topic.publish(
        encode_quotes(
            ensure_min_partitions(Market(spark, data_dir).quotes), REPLAY_PROVIDER
        )
    )
    raw_df = topic.read().select(
        F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )
    json_fields = F.json_tuple("msg_value", "ts", "minute_ts", "price")
    parsed_df = raw_df.select(
        "msg_key", json_fields.alias("ts_text", "minute_text", "price"), "msg_value"
    )
    return parsed_df.withColumn("price", F.col("price").cast("double"))
