"""Tests for ``KafkaTopic`` using a fake source with the Kafka connector's columns and options."""

import json
import uuid
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from marketvane import Store
from marketvane.models.kernels import register_pickle_by_value
from marketvane.operators.messages import decode_messages, encode_quotes
from marketvane.operators.quotes import filter_on_time_quotes
from marketvane.sources.topics import KafkaTopic
from marketvane.streaming.batches import await_all, for_each_batch
from tests.compare import assert_same_rows
from tests.rows import MINUTES_PER_DAY, at, make_quotes_df

register_pickle_by_value(__name__)


class FileBackedTopic(SimpleDataSourceStreamReader, DataSourceWriter):
    """Fake topic stored as JSON Lines files in the directory passed as the broker address."""

    def __init__(self, options, topic: str) -> None:
        self.folder = Path(options["kafka.bootstrap.servers"])
        self.topic = topic

    def write(self, rows):
        records = ((row.key, row.value, row.headers[0].value) for row in rows)
        lines = [json.dumps([value.decode() for value in record]) for record in records]
        (self.folder / f"{self.topic}-{uuid.uuid4()}").write_text("\n".join(lines))
        return WriterCommitMessage()

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        files = sorted(self.folder.glob(f"{self.topic}-*"))
        messages = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        records = [
            (
                key.encode(),
                value.encode(),
                0,
                offset,
                at(MINUTES_PER_DAY),
                [("arrived_at", arrival.encode())],
            )
            for offset, (key, value, arrival) in enumerate(messages)
        ]
        return iter(records[start["offset"] :]), {"offset": len(records)}

    def readBetweenOffsets(self, start, end):
        return self.read(start)[0]


class Connector(DataSource):
    def schema(self):
        return (
            "key binary, value binary, partition int, offset bigint, timestamp timestamp,"
            " headers array<struct<key string, value binary>>"
        )

    def simpleStreamReader(self, schema):
        return FileBackedTopic(self.options, self.options["subscribe"])

    def writer(self, schema, overwrite):
        return FileBackedTopic(self.options, self.options["topic"])


def test_late_published_quotes_keep_original_arrival_time(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    spark.dataSource.register(Connector)
    topic = KafkaTopic(spark, str(tmp_path), connector=Connector.name())
    quotes = make_quotes_df(spark, {"A": [1, 2], "Ø": [3]})

    topic.publish(encode_quotes(quotes.withColumn("arrived_at", quotes.ts), "test"))
    on_time = filter_on_time_quotes(decode_messages(topic.stream()))
    await_all(for_each_batch(on_time, store.quotes.append, store.checkpoint("test")))
    assert_same_rows(store.quotes.read(), quotes)
