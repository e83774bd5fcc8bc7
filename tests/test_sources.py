"""Tests for tables, topics, the configuration file and the shared checkpoint directory."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketvane import ScoreSettings, Store, schemas
from marketvane.frames import create_local_df
from marketvane.operators.messages import encode_quotes
from marketvane.plans.ingestion import universe_load
from marketvane.scratch import CHECKPOINT_DIR, materialized, get_checkpoint_dir
from marketvane.sources.config_file import read_config
from marketvane.sources.files import FileSystem
from marketvane.sources.table import SnapshotTable, Table
from marketvane.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from marketvane.streaming.batches import await_all
from marketvane.streaming.consumer import start_ingest
from tests.rows import MINUTES_PER_DAY, at, make_quotes_df, values

SCHEMA = "minute_ts timestamp, n bigint"
EXAMPLE_CONFIG = Path(__file__).parents[1] / "config" / "example.yaml"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA, "minute_ts")


@pytest.fixture
def rows(spark):
    """Return a factory for DataFrames with one row per number ``n``, at day offset ``n // 10``."""
    return lambda *numbers: create_local_df(
        spark, [(at(n // 10 * MINUTES_PER_DAY), n) for n in numbers], SCHEMA
    )


def collect_sorted_numbers(df) -> list[int]:
    return sorted(values(df, "n"))


@contextmanager
def dying_after(moves: int):
    """Simulate a process crash after ``moves`` directory moves and assert that the block fails."""
    original_move = FileSystem.move
    remaining_moves = iter(range(moves))

    def move_or_fail(fs, source, target):
        if next(remaining_moves, None) is None:
            raise OSError("process lost")
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="process lost"
    ):
        patch.setattr(FileSystem, "move", move_or_fail)
        yield


def test_missing_table_reads_as_empty(table):
    for df in (table.read(), table.read_newest_day(), table.read_since(at(0))):
        assert df.dtypes == [("minute_ts", "timestamp"), ("n", "bigint")]
        assert df.isEmpty()


def test_append_casts_to_schema_and_create_keeps_existing_rows(spark, table):
    table.append(
        spark.sql("SELECT '7' AS n, 'spare' AS other, '2024-01-02 10:00' AS minute_ts")
    )
    table.create()
    assert values(table.read(), "*") == [(at(0), 7)]


def test_empty_input_writes_nothing(table, rows):
    table.create()
    assert table.append(rows()).isEmpty()
    assert table.days() == []
    assert not any(path.is_file() for path in Path(table.path).rglob("*"))


def test_tagged_write_is_idempotent(table, rows):
    table.append(rows(1), "first")
    table.append(rows(2), "second")
    assert collect_sorted_numbers(table.append(rows(3), "first")) == [1]
    assert collect_sorted_numbers(table.read()) == [1, 2]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(1))
    failing_df = (
        rows(2)
        .repartition(1)
        .withColumn("n", F.raise_error(F.lit("lost")).cast("long"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_days(failing_df, [at(0).date()])
    assert collect_sorted_numbers(table.read()) == [1]


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_uncommitted_files_are_ignored(table, rows, moves):
    table.append(rows(2))
    for write in (table.replace, table.append):
        with dying_after(moves):
            write(rows(1, 11), "batch")
        assert collect_sorted_numbers(table.read()) == [2]
    table.append(rows(1, 11), "batch")
    assert collect_sorted_numbers(table.read()) == [1, 2, 11]


def test_single_day_append_and_read_do_not_list_other_partitions(
    table, rows, monkeypatch
):
    table.append(rows(1, 11), "earlier")
    listed = []
    original_matching = FileSystem.matching

    def record_matches(fs, pattern):
        listed.extend(matches := original_matching(fs, pattern))
        return matches

    monkeypatch.setattr(FileSystem, "matching", record_matches)
    table.append(rows(12), "later")
    assert collect_sorted_numbers(table.read([at(MINUTES_PER_DAY).date()])) == [11, 12]
    assert listed and not any(
        str(at(0).date()) in path or "earlier" in path for path in listed
    )


def test_registered_views_reflect_committed_writes(spark, store):
    def query_scores():
        return sorted(values(spark.sql("SELECT * FROM regime"), "score"))

    def make_regime_df(*scores):
        return create_local_df(
            spark,
            [(at(n * MINUTES_PER_DAY), n, "NEUTRAL") for n in scores],
            schemas.REGIME,
        )

    store.register()
    assert (
        query_scores() == []
        and spark.table("quotes").dtypes == store.quotes.read().dtypes
    )
    store.regime.append(make_regime_df(0, 1))
    assert query_scores() == [0, 1]
    Store(spark, store.root).regime.replace_days(make_regime_df(1.25))
    with dying_after(1):
        store.regime.append(make_regime_df(2, 3))
    Store(spark, f"{store.root}-other").regime.append(make_regime_df(3))
    assert query_scores() == [0, 1.25]


def test_replace_days_overwrites_or_clears_whole_partitions(table, rows):
    table.append(rows(1, 11, 12, 21))
    table.replace_days(rows(13), [at(2 * MINUTES_PER_DAY).date()])
    table.append(rows(14))
    assert collect_sorted_numbers(table.read()) == [1, 13, 14]
    assert collect_sorted_numbers(table.read_newest_day()) == [13, 14]
    assert len(table.superseded()) == 2
    assert table.appended_days() == [at(0).date(), at(MINUTES_PER_DAY).date()]


def test_table_can_be_overwritten_from_itself_without_deleting_files(table, rows):
    table.append(rows(1, 11))
    files = list(Path(table.path).rglob("*.parquet"))
    assert collect_sorted_numbers(table.replace(table.read().where("n > 5"))) == [11]
    assert all(file.exists() for file in files)


def test_read_since_prunes_earlier_partitions(table, rows):
    table.append(rows(1, 11, 21))
    recent_df = table.read_since(at(MINUTES_PER_DAY))
    assert collect_sorted_numbers(recent_df) == [11, 21]
    assert not any(str(at(0).date()) in file for file in recent_df.inputFiles())


def test_retried_batch_reads_same_state_as_first_attempt(spark, tmp_path, rows):
    state = SnapshotTable(spark, str(tmp_path), SCHEMA)
    state.replace(rows(1), "first")
    state.replace(rows(2), "second")
    assert collect_sorted_numbers(state.read_before("second")) == [1]
    assert collect_sorted_numbers(state.read_before("third")) == [2]


def test_snapshot_table_expires_only_snapshots_it_wrote(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(SnapshotTable, "COPIES_KEPT", 2)
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(rows(0), "earlier")
    state = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for number, tag in enumerate(("earlier", "a", "b", "c"), 1):
        state.replace(rows(number), tag)
    on_disk_df = spark.read.parquet(f"{tmp_path}/rows", recursiveFileLookup=True)
    assert collect_sorted_numbers(on_disk_df) == [0, 3, 4]


def test_folder_topic_assigns_message_ids_and_skips_duplicate_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    batch = create_local_df(
        spark, [(b"A", b"1"), (b"A", b"1")], "msg_key binary, msg_value binary"
    )
    for tag in ("first", "first", "second"):
        topic.publish(batch, tag)
    assert (
        len(set(values(topic.read().dropna(), "message_id")))
        == topic.read().count()
        == 4
    )


def test_uncommitted_publish_is_never_consumed(spark, store, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    batch = encode_quotes(make_quotes_df(spark, {"A": [1, 2, 3]}), "test")
    with dying_after(0):
        topic.publish(batch, "batch")
    await_all(start_ingest(topic.stream(), store))
    assert topic.read().isEmpty() and store.quotes.read().isEmpty()
    topic.publish(batch, "batch")
    await_all(start_ingest(topic.stream(), store))
    assert store.quotes.read().count() == 3


def test_kafka_options(spark):
    topic = KafkaTopic(spark, "broker:9092", options={"kafka.linger.ms": "50"})
    assert (
        topic.reader_options["subscribe"]
        == topic.writer_options["topic"]
        == "market_quotes"
    )
    assert topic.reader_options["startingOffsets"] == "latest"
    assert topic.writer_options["kafka.acks"] == "all"
    assert topic.writer_options["kafka.linger.ms"] == "50"


def test_kafka_records_map_to_messages_and_back(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = create_local_df(
        spark, [(b"A", b"1", part, 5, at(0)) for part in (0, 1)], schema
    )
    null_headers = F.lit(None).cast("array<struct<key string, value binary>>")
    messages = from_kafka_records(records.withColumn("headers", null_headers))
    assert values(messages, "arrived_at") == [at(0)] * 2
    assert messages.dtypes == create_local_df(spark, [], schemas.MESSAGES).dtypes
    assert len(set(values(messages, "message_id"))) == 2
    assert values(to_kafka_records(messages), "key", "value") == [(b"A", b"1")] * 2


def test_example_config_is_valid(spark):
    validated_df = universe_load(spark, "", config=str(EXAMPLE_CONFIG))
    assert set(values(validated_df, "problem")) == {None}
    assert sum(values(validated_df, "weight")) == pytest.approx(1)


def test_config_uses_defaults_for_missing_values(spark, tmp_path):
    path = tmp_path / "config.yaml"
    path.write_text(
        "universe: [{name: A, weight: 1, class: fx}]\nscore: {z_window: 20, other: 1}"
    )
    config = read_config(spark, str(path))
    assert values(config.universe, "*") == [(1, "A", "A", None, 1.0, "fx")]
    assert config.settings == ScoreSettings(z_window=20)
    assert ("GLD", "risk_off") in values(config.basket_members, "*")


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("score: {}", "no 'universe'"),
        ("universe: [{name: ON}]", "must be text"),
        ("universe: []\nbaskets: {crypto: [A]}", "unknown baskets"),
        ("universe: []\nscore: {z_window: -1}", "negative"),
    ],
)
def test_invalid_config_is_rejected(spark, tmp_path, text, complaint):
    (tmp_path / "config.yaml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read_config(spark, str(tmp_path / "config.yaml"))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialized(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR: "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
