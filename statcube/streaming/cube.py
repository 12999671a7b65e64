"""Streaming jobs that process harvested cube rows."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from statcube.operators.cube import LATEST_WINS, to_readings
from statcube.operators.indicators import (
    HEADLINE_CELLS,
    INDICATORS,
    pivot_headline_cells,
    compute_latest_indicators,
)
from statcube.operators.joins import broadcast_if_small
from statcube.operators.revisions import (
    CELL_ID_COLUMNS,
    merge_cell_versions,
    get_latest_cells,
)
from statcube.sources.keyed_table import KeyedTable
from statcube.sources.storage import checkpoint
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, SERIES_YEAR_KEY, CubeSpec
from statcube.streaming.job import StreamJob


class LatestCells(StreamJob):
    """Maintain the latest version of each cell. Late rows count but never overwrite newer ones.

    There are too many cells to duplicate in the state store, so each micro-batch is merged with the
    stored cells in the affected partitions.
    """

    def start(self, cube_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream with the ``cube_cells`` schema."""
        return self._start(cube_df.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        """Return one row per cell."""
        return self._cells.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_updates(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return merge_cell_versions(stored_df.unionByName(updates_df))

        self._cells.merge(get_latest_cells(batch_df), merge_updates, batch_id)

    @property
    def _cells(self) -> KeyedTable:
        schema = (
            "table_id bigint, cell_key string, row_ord bigint, harvested_at timestamp_ntz,"
            " v string, times_seen bigint"
        )
        return self._table("cells", schema, *CELL_ID_COLUMNS)


@dataclass(frozen=True)
class CurrentIndicators(StreamJob):
    """Maintain each series' latest-year indicators, using the latest revision of every cell.

    The state store holds four cells per series and year. An update to any year can change the
    baseline, so each affected series is recomputed from its stored years. Other series are skipped.
    """

    spec: CubeSpec = HOUSEHOLD_SIZE

    def start(self, cube_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream with the ``cube_cells`` schema."""
        readings_df = to_readings(cube_df, keep=["harvested_at"])
        yearly_df = pivot_headline_cells(readings_df, self.spec, LATEST_WINS).drop(
            "has_focus"
        )
        return self._start(
            yearly_df.writeStream.outputMode("update").foreachBatch(self._apply)
        )

    def result(self) -> DataFrame:
        """Return one row per series that has at least one count."""
        return self._series.read()

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(updates_df)
        self._years.upsert(updates_df, batch_id)
        series_keys_df = broadcast_if_small(updates_df.select(*SERIES_KEY))
        affected_df = self._years.read_around(updates_df).join(
            series_keys_df, list(SERIES_KEY), "semi"
        )
        self._series.upsert(compute_latest_indicators(affected_df), batch_id)

    @property
    def _years(self) -> KeyedTable:
        table = self._table(
            "years", _build_schema("ref_year int", *HEADLINE_CELLS), *SERIES_YEAR_KEY
        )
        return replace(table, partition_key=SERIES_KEY)

    @property
    def _series(self) -> KeyedTable:
        schema = _build_schema(
            "ref_year int, first_year int", *HEADLINE_CELLS, *INDICATORS
        )
        return self._table("series", schema, *SERIES_KEY)


def _build_schema(years_ddl: str, *amount_columns: str) -> str:
    amounts_ddl = ", ".join(f"{name} double" for name in amount_columns)
    return f"table_id bigint, territory string, {years_ddl}, {amounts_ddl}"
