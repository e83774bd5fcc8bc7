"""A typed Parquet table with support for idempotent writes.

Each write is staged with a regular Spark write, then its date partitions are moved into place::

    regime/trade_date=2025-03-04/0000000000-first/9be2.../part-....parquet
    regime/trade_date=2025-03-04/0000000001-5f1c.../5f1c.../part-....parquet
    regime/trade_date=2025-03-04/0000000001-5f1c.../07ad.../part-....parquet

A partition resolves to its latest version: an overwrite creates a new version, and an append adds
to the current one. Readers skip any write that still has a directory under ``_pending``. As a
result, partial writes are never visible, a table can be overwritten from its own rows, no write
deletes earlier data, and appends and reads only touch the partitions they need.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketvane.frames import get_distinct_dates, create_empty_df
from marketvane.session import MAX_OPEN_FILES
from marketvane.sources.files import FileSystem

PARTITION_COLUMN = "trade_date"

_VIEW_PATH_CONF_PREFIX = "spark.marketvane.view."
_INITIAL_VERSION = f"{0:010d}-first"


class Table:
    """A table with ``schema`` at ``path``, optionally partitioned by the date of ``time_column``.

    Writes accept an optional ``tag`` as an idempotency key. A second write with the same tag is a
    no-op, so micro-batches are safe to retry. Appends may run concurrently; an overwrite requires
    exclusive access to the partitions it replaces.

    Writes rebalance by default to produce a few evenly sized files per partition. Pass
    ``rebalance=False`` for rows read directly from another table, which already have that layout,
    or for a large write unless ``spans_many_days`` is true.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.schema = StructType.fromDDL(schema)
        self.time_column = time_column
        self._files = FileSystem(spark, path)

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        self._files.make_folder(self.path)

    def register(self) -> None:
        """Register the table as a temp view that is refreshed after each write in this session."""
        self.spark.conf.set(_VIEW_PATH_CONF_PREFIX + self.name, self.path)
        self.read().createOrReplaceTempView(self.name)

    def days(self) -> list[date | None]:
        """Return the partition dates in ascending order, or ``[None]`` if unpartitioned."""
        if not self.time_column:
            return [None]
        return self._dates_in(self.path)

    def folders(
        self, days: Iterable[date | None] | None = None
    ) -> dict[date | None, list[str]]:
        """Map each non-empty partition to its Parquet directories, also readable by other tools."""
        pending_ids = self._pending()
        folders_by_day = {
            day: self._writes(self._editions(day, pending_ids)[-1], pending_ids)
            for day in (self.days() if days is None else days)
        }
        return {day: folders for day, folders in folders_by_day.items() if folders}

    def appended_days(self) -> list[date]:
        """Return the dates of partitions appended to since their last overwrite."""
        return [
            day
            for day, folders in self.folders().items()
            if not all(map(_is_overwrite, folders))
        ]

    def has_write(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(self._tagged(tag))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``days``. A missing table reads as empty."""
        return self._scan(
            [folder for folders in self.folders(days).values() for folder in folders]
        )

    def read_since(self, start: datetime | None) -> DataFrame:
        """Read rows at or after ``start``, pruning earlier partitions. None reads all rows."""
        if start is None:
            return self.read()
        start_date = start.astimezone(UTC).date()
        df = self.read(day for day in self.days() if day >= start_date)
        return df.where(F.col(self.time_column) >= start)

    def read_oldest_day(self) -> DataFrame:
        """Read the earliest non-empty partition."""
        return self._first_with_rows(self.days())

    def read_newest_day(self, until: date = date.max) -> DataFrame:
        """Read the latest non-empty partition on or before ``until``."""
        return self._first_with_rows(
            day for day in reversed(self.days()) if day <= until
        )

    def append(
        self, rows: DataFrame, tag: str | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Append ``rows`` and return them as stored. Empty input adds nothing."""
        if committed_id := self._tagged(tag):
            return self._scan(
                self._files.matching(f"{self.path}/*/[0-9]*-*/{committed_id}")
            )
        write_id, days = self._stage(rows, rebalance)
        pending_ids = self._pending()
        folders = [
            self._place(write_id, day, self._editions(day, pending_ids)[-1])
            for day in days
        ]
        self._finish(write_id, tag if days else None)
        return self._scan(folders)

    def replace(
        self, rows: DataFrame, tag: str | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return them as stored."""
        if not self._tagged(tag):
            self._rewrite(rows, self.days(), tag, rebalance)
        return self.read()

    def replace_days(
        self, rows: DataFrame, days: Iterable[date] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``days``."""
        self._rewrite(rows, days, tag=None, rebalance=rebalance)

    def replace_chosen_days(
        self,
        rows: DataFrame,
        select_days: Callable[[DataFrame], list[date]],
        rebalance: bool = True,
    ) -> None:
        """Stage ``rows`` once, then overwrite only the dates ``select_days`` returns for them."""
        write_id, staged_days = self._stage(rows, rebalance)
        staged_df = self._scan(
            [
                f"{self.path}/_pending/{write_id}/{_partition_dir_name(day)}"
                for day in staged_days
            ]
        )
        self._begin_editions(write_id, select_days(staged_df), staged_days, tag=None)

    def superseded(self) -> list[str]:
        """Return the superseded version directories, for a retention policy to delete."""
        pending_ids = self._pending()
        old_versions = (
            version
            for day in self.days()
            for version in self._editions(day, pending_ids)[:-1]
        )
        return list(filter(self._files.exists, old_versions))

    def _rewrite(
        self,
        rows: DataFrame,
        days: Iterable[date | None],
        tag: str | None,
        rebalance: bool,
    ) -> list[str]:
        """Overwrite ``days`` and the partitions in ``rows``, and return the new version paths."""
        write_id, staged_days = self._stage(rows, rebalance)
        return self._begin_editions(write_id, {*days, *staged_days}, staged_days, tag)

    def _begin_editions(
        self,
        write_id: str,
        days: Iterable[date | None],
        staged_days: list[date | None],
        tag: str | None,
    ) -> list[str]:
        pending_ids, versions = self._pending(), []
        for day in days:
            partition_dir, _, latest_version = self._editions(day, pending_ids)[
                -1
            ].rpartition("/")
            versions.append(
                f"{partition_dir}/{int(latest_version.partition('-')[0]) + 1:010d}-{write_id}"
            )
            if day in staged_days:
                self._place(write_id, day, versions[-1])
            else:
                self._files.make_folder(versions[-1])
        self._finish(write_id, tag)
        return versions

    def _stage(self, rows: DataFrame, rebalance: bool) -> tuple[str, list[date | None]]:
        """Stage ``rows`` under ``_pending`` and return the write ID and its partition dates."""
        write_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/_pending/{write_id}"
        typed_df = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if not self.time_column:
            typed_df.write.parquet(f"{staging_dir}/{_partition_dir_name(None)}")
            return write_id, [None]
        dated_df = typed_df.withColumn(PARTITION_COLUMN, F.to_date(self.time_column))
        writer = (
            dated_df.hint("rebalance", PARTITION_COLUMN) if rebalance else dated_df
        ).write
        writer.partitionBy(PARTITION_COLUMN).parquet(staging_dir)
        return write_id, self._dates_in(staging_dir)

    def _place(self, write_id: str, day: date | None, version_dir: str) -> str:
        self._files.move(
            f"{self.path}/_pending/{write_id}/{_partition_dir_name(day)}",
            f"{version_dir}/{write_id}",
        )
        return f"{version_dir}/{write_id}"

    def _finish(self, write_id: str, tag: str | None) -> None:
        """Commit a write, making it visible and recording its tag in a single step."""
        if tag:
            self._files.move(
                f"{self.path}/_pending/{write_id}",
                f"{self._tag_folder(tag)}/{write_id}",
            )
        else:
            self._files.remove(f"{self.path}/_pending/{write_id}")
        if self.spark.conf.get(_VIEW_PATH_CONF_PREFIX + self.name, None) == self.path:
            self.register()

    def _tag_folder(self, tag: str) -> str:
        return f"{self.path}/_tags/tag={tag}"

    def _tagged(self, tag: str | None) -> str | None:
        """Return the ID of the committed write with this tag, if any."""
        return tag and min(self._files.names(self._tag_folder(tag)), default=None)

    def _pending(self) -> set[str]:
        return set(self._files.names(f"{self.path}/_pending"))

    def _editions(self, day: date | None, pending_ids: set[str]) -> list[str]:
        partition_dir = f"{self.path}/{_partition_dir_name(day)}"
        names = sorted({_INITIAL_VERSION, *self._files.names(partition_dir)})
        return [
            f"{partition_dir}/{name}"
            for name in names
            if name.partition("-")[2] not in pending_ids
        ]

    def _writes(self, version_dir: str, pending_ids: set[str]) -> list[str]:
        return [
            f"{version_dir}/{name}"
            for name in self._files.names(version_dir)
            if name not in pending_ids
        ]

    def _dates_in(self, folder: str) -> list[date]:
        name_parts = (name.partition("=") for name in self._files.names(folder))
        return [
            date.fromisoformat(value)
            for key, _, value in name_parts
            if key == PARTITION_COLUMN
        ]

    def _first_with_rows(self, days: Iterable[date]) -> DataFrame:
        return self.read(next(([day] for day in days if self.folders([day])), []))

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class SnapshotTable(Table):
    """A table that a streaming query overwrites in every micro-batch.

    To limit storage, each instance deletes the older versions that it wrote itself.
    """

    COPIES_KEPT = 10

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._own_editions: list[str] = []

    def read_before(self, tag: str) -> DataFrame:
        """Read the version before the write tagged ``tag``, or the latest if it is uncommitted."""
        versions = self._editions(None, self._pending())
        write_id = self._tagged(tag)
        index = next(
            (
                i
                for i, version in enumerate(versions)
                if write_id and version.endswith(write_id)
            ),
            0,
        )
        return self._scan(self._writes(versions[index - 1], set()))

    def replace(
        self, rows: DataFrame, tag: str | None = None, rebalance: bool = True
    ) -> DataFrame:
        if not self._tagged(tag):
            self._own_editions += self._rewrite(rows, [], tag, rebalance)
        if len(self._own_editions) > self.COPIES_KEPT:
            self._files.remove(self._own_editions.pop(0))
        return self.read()


def spans_many_days(rows: DataFrame) -> bool:
    """Return whether one file per task and date would create enough files to justify a shuffle."""
    return len(get_distinct_dates(rows)) >= MAX_OPEN_FILES


def compute_content_tag(rows: DataFrame, *parameters: object) -> str:
    """Return a hash of ``rows`` and ``parameters`` that is independent of row order."""
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(28, 0)"
    )
    fingerprint = tuple(rows.agg(F.count("*"), F.sum(row_hash)).first())
    return hashlib.sha256(repr((fingerprint, parameters)).encode()).hexdigest()[:32]


def compute_input_tag(rows: DataFrame, *parameters: object) -> str:
    """Return a tag that is stable across reruns on the same input, making appends idempotent."""
    return compute_content_tag(rows, sorted(rows.inputFiles()), *parameters)


def _partition_dir_name(day: date | None) -> str:
    return "rows" if day is None else f"{PARTITION_COLUMN}={day}"


def _is_overwrite(folder: str) -> bool:
    """Return whether ``folder`` belongs to the write that created its partition version."""
    version_dir, _, write_id = folder.rpartition("/")
    return version_dir.endswith(write_id)
