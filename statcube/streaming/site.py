"""Streaming jobs that process rendered pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from statcube.operators.search import (
    ENTRIES_TYPE,
    explode_entries,
    get_latest_pages,
    with_entries,
)
from statcube.sources.keyed_table import KeyedTable
from statcube.streaming.job import StreamJob, filter_newer_than_stored


class LiveSearchIndex(StreamJob):
    """Maintain a search index over the latest version of each page.

    Each page is stored as one row with nested entries. A deleted page keeps a tombstone row without
    entries, so a late-arriving older version cannot restore it.
    """

    def start(self, pages_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream with the ``site_pages`` schema."""
        return self._start(pages_df.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        """Return one row per index entry, with its source ``page_id``."""
        return explode_entries(self._pages.read(), "page_id")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = filter_newer_than_stored(
            get_latest_pages(batch_df), self._pages, "rendered_at", "page_id"
        )
        self._pages.upsert(with_entries(updates_df), batch_id)

    @property
    def _pages(self) -> KeyedTable:
        schema = (
            "site_id bigint, page_href string, page_id bigint, rendered_at timestamp_ntz,"
            f" entries {ENTRIES_TYPE}"
        )
        return self._table("pages", schema, "site_id", "page_href")
