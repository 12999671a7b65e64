"""Tests for the shuffle cost of loading and upserting cells."""

import pytest
from pyspark.sql import DataFrameWriter

from statcube.jobs import refresh
from statcube.operators import joins
from statcube.sources import keyed_table
from tests.builders import make_cell, table
from tests.shuffles import get_shuffles


@pytest.fixture
def written(monkeypatch) -> list[list[int]]:
    """Record the partition count of each shuffle in the plan of every Parquet write."""
    partition_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        partition_counts.append([shuffle.tasks for shuffle in get_shuffles(writer._df)])
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return partition_counts


def test_load_and_large_upsert_each_shuffle_once(spark, tmp_path, monkeypatch, written):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(keyed_table, "ROWS_PER_TASK", 10)
    cell_table = refresh.get_cell_table(spark, str(tmp_path))
    rows = [
        make_cell(year, "Total", value)
        for year in range(1900, 2000)
        for value in (1, 2)
    ]
    refresh.load_cells(cell_table, table(spark, "cube_cells", rows))
    cell_table.upsert(
        cell_table.read().filter("cell_key LIKE '%|195_|%'").replace("2", "3", "v")
    )
    assert written == [[24], [16]]
    assert dict(cell_table.read().groupBy("v").count().collect()) == {"2": 90, "3": 10}


def test_load_keeps_latest_row_for_hot_key(spark, tmp_path, hot_keys):
    cell_table = refresh.get_cell_table(spark, str(tmp_path))
    rows = [
        make_cell(2023, "Total", None),
        *(make_cell(2024, "Total", value) for value in range(100)),
    ]
    refresh.load_cells(cell_table, table(spark, "cube_cells", rows))
    assert sorted(row.v for row in cell_table.read().collect()) == ["", "99"]
