"""Storage for a deployment's tables, streaming checkpoints and reports under one root directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane import schemas
from marketvane.session import configure
from marketvane.sources.bookmark import Bookmark
from marketvane.sources.files import FileSystem
from marketvane.sources.table import SnapshotTable, Table


class Store:
    """The ``quotes``, ``features``, ``regime_contribs`` and ``regime`` tables under ``root``.

    Writes are not atomic across tables. Jobs write ``regime`` last, so a visible
    score always has its features and contributions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.quotes = self.table("quotes", schemas.QUOTES)
        self.features = self.table("features", schemas.FEATURES)
        self.contributions = self.table("regime_contribs", schemas.CONTRIBUTIONS)
        self.regime = self.table("regime", schemas.REGIME)
        self._core = {
            "quotes": self.quotes,
            "features": self.features,
            "regime_contribs": self.contributions,
            "regime": self.regime,
        }

    @property
    def archive(self) -> Table:
        """Quotes moved out of ``quotes`` by the retention job."""
        return self.table("quotes_archive", schemas.QUOTES)

    @property
    def message_rejects(self) -> Table:
        """Raw messages that produced no quote, with the rejection reason."""
        return self.table("message_rejects", schemas.MESSAGE_REJECTS, "arrived_at")

    @property
    def response_rejects(self) -> Table:
        """Raw provider responses that produced no quote, with the rejection reason."""
        return self.table("response_rejects", schemas.RESPONSE_REJECTS, "fetched_at")

    @property
    def topic_position(self) -> str:
        """The path where the consumer records its starting offsets in the topic."""
        return self.checkpoint("topic_position")

    def all_quotes(self, since: datetime | None = None) -> DataFrame:
        """Union current and archived quotes, for jobs that need the full history."""
        return self.quotes.read_since(since).unionByName(self.archive.read_since(since))

    def table(
        self, name: str, schema: str, time_column: str | None = "minute_ts"
    ) -> Table:
        """Return a table in this store, partitioned by the date of ``time_column``."""
        return Table(self.spark, f"{self.root}/{name}", schema, time_column)

    def snapshot(self, name: str, schema: str) -> SnapshotTable:
        """Return a snapshot table, which a stream overwrites in every micro-batch."""
        return SnapshotTable(self.spark, f"{self.root}/{name}", schema)

    def bookmark(
        self, name: str, schema: str, sources: Sequence[Table], *results: Table
    ) -> Bookmark:
        """Open a bookmark that persists rows from ``sources`` between runs of a batch job."""
        return Bookmark(self.snapshot(f"state/{name}", schema), sources, results)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def new_model_path(self, name: str) -> str:
        """Return a timestamped path for a newly fitted model. Earlier versions are retained."""
        return f"{self.root}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"

    def model_paths(self, name: str) -> list[str]:
        """Return the paths of a model's saved versions, oldest first."""
        return FileSystem(self.spark, self.root).matching(
            f"{self.root}/models/{name}/*"
        )

    def create(self) -> Store:
        """Create the four core tables if they do not exist."""
        for table in self._core.values():
            table.create()
        return self

    def register(self) -> Store:
        """Register the four core tables in Spark SQL. Call again to see other sessions' writes."""
        for table in self._core.values():
            table.register()
        return self

    def summary(self) -> DataFrame:
        """Return the row count and the first and last minute of each core table."""
        summary_dfs = [
            table.read().agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.min("minute_ts").alias("first_minute"),
                F.max("minute_ts").alias("last_minute"),
            )
            for name, table in self._core.items()
        ]
        return reduce(DataFrame.unionByName, summary_dfs)
