"""Bookmarks that let incremental batch jobs read only the date partitions that changed."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.sources.files import FileSystem
from marketvane.sources.table import Table

_METADATA_FILE = "_tables.json"


class Bookmark:
    """Rows selected from ``sources``, saved with the partition versions they were read from.

    A bookmark is only an optimization: without one, a job does a full scan and gets the same
    result. ``results`` are the job's output tables that determined which rows it selected. Open a
    new bookmark for each run.
    """

    def __init__(
        self, state: Table, sources: Sequence[Table], results: Sequence[Table]
    ) -> None:
        self._kept = state
        self._sources = sources
        self._results = results
        self._files = FileSystem(state.spark, state.path)
        metadata_path = self._note_path()
        self.is_saved = metadata_path is not None and self._files.exists(metadata_path)
        metadata = (
            json.loads(self._files.read_text(metadata_path))
            if self.is_saved
            else [{}, {}]
        )
        self._sources_then, self._results_then = metadata
        self._sources_now = _get_partition_versions(sources)

    @property
    def changed_days(self) -> list[date]:
        """Dates of the source partitions that changed since the last save, oldest first."""
        previous = self._sources_then
        current = self._sources_now
        changed_keys = (
            key for key in previous | current if previous.get(key) != current.get(key)
        )
        return sorted(
            {date.fromisoformat(key.rpartition("/")[2]) for key in changed_keys}
        )

    def saved_rows(self) -> DataFrame:
        """Return the rows from the last save."""
        return self._kept.read(None if self.is_saved else [])

    def current_rows(self) -> DataFrame:
        """Union the saved rows of unchanged partitions with all source rows of changed ones.

        A rewrite forces a full scan, as it may have deleted rows that had superseded others.
        """
        days = self.changed_days if self.is_saved and not self._is_rewritten() else None
        dfs = [
            source.read(days).select(self._kept.schema.names)
            for source in self._sources
        ]
        if days is not None:
            dfs.append(self.saved_rows().where(~F.to_date("minute_ts").isin(days)))
        return reduce(DataFrame.union, dfs)

    def save(self, df: DataFrame) -> DataFrame:
        """Save ``df`` with the source partition versions captured when the bookmark was opened."""
        saved_df = self._kept.replace(df)
        metadata_json = json.dumps(
            [self._sources_now, _get_partition_versions(self._results)]
        )
        self._files.write_text(self._note_path(), metadata_json)
        return saved_df

    def _is_rewritten(self) -> bool:
        current = self._sources_now | _get_partition_versions(self._results)
        previous = self._sources_then | self._results_then
        return any(
            key not in current or current[key][0] != previous[key][0]
            for key in previous
        )

    def _note_path(self) -> str | None:
        data_dirs = self._kept.folders().get(None)
        return data_dirs and f"{data_dirs[0]}/{_METADATA_FILE}"


def _get_partition_versions(tables: Sequence[Table]) -> dict[str, list]:
    """Map each ``table/day`` partition to its version name and that version's write count."""
    return {
        f"{table.name}/{day}": [data_dirs[0].split("/")[-2], len(data_dirs)]
        for table in tables
        for day, data_dirs in table.folders().items()
    }
