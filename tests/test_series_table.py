"""Tests that loading and replacing series does not shuffle unchanged stored rows."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from statcube.jobs import refresh
from statcube.operators import joins
from statcube.sources.keyed_table import KeyedTable
from tests.builders import make_cell, table
from tests.compare import assert_same_rows
from tests.shuffles import get_shuffles

SCHEMA = "key int, value string"


@pytest.fixture
def unhashed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ("key",), hashed=False)


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def test_load_and_replace_do_not_shuffle_cube(spark, tmp_path, monkeypatch):
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        shuffles.append(get_shuffles(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    series_table = refresh.get_series_table(spark, str(tmp_path))
    cube = [
        make_cell(year, "Total", 1, table_id=i)
        for i in range(20)
        for year in (2023, 2024)
    ]
    refresh.load_series(series_table, table(spark, "cube_cells", cube))
    updates_df = (
        series_table.read()
        .filter("tabela_id < 10 AND d2n = '2024'")
        .replace("1", "2", "v")
    )
    series_table.replace(updates_df, updates_df)
    assert shuffles == [[], []]
    assert dict(series_table.read().groupBy("v").count().collect()) == {
        "1": 20,
        "2": 10,
    }


def test_rewrites_only_files_containing_changed_keys(spark, unhashed):
    unhashed.overwrite(
        spark.range(0, 40, 1, 4).selectExpr("int(id) AS key", "'a' AS value")
    )
    initial_files = set(unhashed.read().inputFiles())
    unhashed.replace(rows(spark, (7, None)), rows(spark, (7, "b")))
    assert (
        len(initial_files),
        len(initial_files - set(unhashed.read().inputFiles())),
    ) == (4, 1)
    unhashed.upsert(rows(spark, (7, "c"), (40, "c")))
    assert dict(unhashed.read().groupBy("value").count().collect()) == {"a": 39, "c": 2}


@pytest.mark.parametrize("most_broadcast", [joins.MAX_BROADCAST_ROWS, 1, 0])
def test_replace_preserves_null_keys_and_duplicate_rows(
    spark, unhashed, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    unchanged = [
        (None, "a"),
        (None, "a"),
        (1, None),
        (1, None),
        *((k, "a") for k in range(200, 400)),
    ]
    unhashed.overwrite(rows(spark, *unchanged, (2, "a"), (2, "a"), (3, "a")))
    keys_df = rows(
        spark, (None, None), (2, None), *((key, None) for key in range(2, 100))
    )
    for _ in range(2):
        unhashed.replace(keys_df, rows(spark, (2, "b"), (2, "b"), (4, None)))
        assert_same_rows(
            unhashed.read(), rows(spark, *unchanged, (2, "b"), (2, "b"), (4, None))
        )


def test_empty_table_references_no_files(spark, unhashed):
    unhashed.overwrite(rows(spark))
    assert unhashed.is_empty()
    unhashed.replace(rows(spark, (1, None)), rows(spark, (1, "a")))
    assert unhashed.read().collect() == [(1, "a")]
    unhashed.replace(rows(spark, (1, None)), rows(spark))
    assert unhashed.is_empty() and len(unhashed.superseded()) == 2


def test_replace_supports_table_written_with_hash_partitioning(spark, unhashed):
    replace(unhashed, hashed=True).overwrite(
        rows(spark, *((key, "a") for key in range(50)))
    )
    for num_changed in (1, 50, 2):
        updates = [(key, f"b{num_changed}") for key in range(num_changed)]
        expected = dict(unhashed.read().collect()) | dict(updates)
        unhashed.replace(rows(spark, *updates), rows(spark, *updates))
        assert sorted(unhashed.read().collect()) == sorted(expected.items())
