"""Read the input tables in a data directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketvane import schemas
from marketvane.frames import ensure_min_partitions
from marketvane.session import configure

INPUT_SCHEMAS = {
    "quote_history": schemas.QUOTE_HISTORY,
    "quote_messages": schemas.MESSAGES,
    "provider_responses": schemas.RESPONSES,
    "universe": schemas.UNIVERSE,
    "basket_members": schemas.BASKET_MEMBERS,
    "weight_changes": schemas.WEIGHT_CHANGES,
    "score_settings": schemas.SCORE_SETTINGS,
}

_BATCH_BYTES_PER_CORE = 512 << 20


class Inputs:
    """Reader for input tables stored as ``NAME.parquet``, each a single file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self.folder = str(data_dir).rstrip("/")

    @property
    def history(self) -> DataFrame:
        """Raw quotes as received, including invalid rows."""
        return self.read("quote_history")

    @property
    def messages(self) -> DataFrame:
        """The topic's backlog, partitioned for parallel parsing."""
        return ensure_min_partitions(self.read("quote_messages"))

    @property
    def responses(self) -> DataFrame:
        """Price provider responses, one per request, partitioned for parallel parsing."""
        return ensure_min_partitions(self.read("provider_responses"))

    @property
    def universe(self) -> DataFrame:
        """The instrument universe."""
        return self.read("universe")

    @property
    def basket_members(self) -> DataFrame:
        """The symbols in the risk-on and risk-off baskets."""
        return self.read("basket_members")

    @property
    def weight_changes(self) -> DataFrame:
        """The change log for the instrument universe."""
        return self.read("weight_changes")

    @property
    def score_settings(self) -> DataFrame:
        """Named profiles of score settings."""
        return self.read("score_settings")

    def stream(self, name: str) -> DataFrame:
        """Read the table ``name`` as a file stream, with no ordering guarantee.

        Micro-batches are capped at a few tasks per core to limit reprocessing after a failure.
        """
        # The braces make the path a glob. Otherwise, the file stream source requires a directory.
        path = f"{self.folder}/{{{name}.parquet}}"
        max_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
