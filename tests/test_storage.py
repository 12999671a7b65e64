"""Tests for the shared folder, releases, and keyed and append-only tables."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from statcube.sources.keyed_table import AppendOnlyTable, KeyedTable
from statcube.sources.releases import materialize, new_release, open_release
from statcube.sources.storage import (
    list_complete_versions,
    publish_parquet,
    get_shared_folder,
)

SCHEMA = "key int, value string"


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), SCHEMA, ("key",))


def rows(keyed: KeyedTable, *pairs):
    return keyed.spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def read_sorted_rows(table: KeyedTable | AppendOnlyTable) -> list:
    return sorted(table.read().collect())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=str, setCheckpointDir=checkpoint_dirs.append
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///work"]


def make_failing_df(keyed: KeyedTable):
    return rows(keyed, (1, "b")).selectExpr(
        "key", "string(raise_error('stopped')) AS value"
    )


def get_input_files(df) -> set[str]:
    return set(df.inputFiles())


def test_failure_between_writes_leaves_previous_release_intact(spark, keyed):
    def publish_release(first_df, second_df) -> None:
        with new_release(spark, keyed.path) as release:
            release.write(first_df, "first", longest="max(length(value))")
            release.write(second_df, "second", as_json=True)

    with pytest.raises(FileNotFoundError):
        open_release(spark, keyed.path)
    publish_release(rows(keyed, (1, "old"), (2, None)), rows(keyed, (1, "old")))
    with pytest.raises(Exception, match="stopped"):
        publish_release(rows(keyed, (1, "new")), make_failing_df(keyed))
    previous_release = open_release(spark, keyed.path)
    assert (
        previous_release.facts["first"]["rows"],
        previous_release.facts["first"]["longest"],
    ) == (2, 3)

    publish_release(rows(keyed), rows(keyed))
    assert [previous_release.read(name).first() for name in ("first", "second")] == [
        (1, "old")
    ] * 2
    empty_df = open_release(spark, keyed.path).read("second")
    assert empty_df.isEmpty() and empty_df.columns == ["key", "value"]


def test_failed_refresh_preserves_materialized_rows(spark, keyed):
    materialize(spark, keyed.path, "rows", lambda: rows(keyed, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        materialize(
            spark, keyed.path, "rows", lambda: make_failing_df(keyed), refresh=True
        )
    assert materialize(
        spark, keyed.path, "rows", lambda: make_failing_df(keyed)
    ).collect() == [(1, "a")]


def test_changes_apply_in_order(keyed):
    assert read_sorted_rows(keyed) == []
    keyed.overwrite(rows(keyed, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    keyed.upsert(rows(keyed, (2, "e"), (4, "f")))
    snapshot_df = keyed.read()
    keyed.replace(rows(keyed, (1, None), (4, None)), rows(keyed, (1, "g"), (1, "g")))
    assert read_sorted_rows(keyed) == [(1, "g"), (1, "g"), (2, "e"), (3, "d")]
    keyed.upsert(rows(keyed, (1, "i"), (2, "h")))
    assert read_sorted_rows(keyed) == [(1, "i"), (2, "h"), (3, "d")]
    assert sorted(snapshot_df.collect()) == [
        (1, "a"),
        (1, "b"),
        (2, "e"),
        (3, "d"),
        (4, "f"),
    ]
    stale_paths = keyed.superseded()
    assert stale_paths and not [
        file
        for file in get_input_files(keyed.read())
        for path in stale_paths
        if path in file
    ]


def test_small_upsert_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    cells = KeyedTable(
        spark, str(tmp_path), "table_id int, cell int, v int", ("table_id", "cell")
    )
    cells.overwrite(spark.range(200).selectExpr("1 table_id", "int(id) cell", "0 v"))
    initial_files = get_input_files(cells.read())
    update_df = spark.sql("SELECT 1 table_id, 7 cell, 1 v")
    affected_files = get_input_files(
        cells.read_around(update_df.selectExpr("1L table_id", "7L cell"))
    )
    cells.upsert(update_df)
    assert (len(initial_files), len(affected_files)) == (
        8,
        1,
    ) and initial_files - get_input_files(cells.read()) == affected_files
    assert cells.read().selectExpr("count(*)", "sum(v)").first() == (200, 1)


def test_upsert_affecting_all_partitions_updates_partition_count(spark, keyed):
    keyed.overwrite(rows(keyed, *((key, "a") for key in range(99))))
    new_session_table = replace(keyed, spark=spark.newSession())
    new_session_table.spark.conf.set("spark.sql.shuffle.partitions", "11")
    new_session_table.upsert(rows(new_session_table, (1, "b")))
    assert len(get_input_files(keyed.read())) == 8
    new_session_table.upsert(
        rows(new_session_table, *((key, "c") for key in range(2, 99)))
    )
    assert len(get_input_files(keyed.read())) == 11
    keyed.upsert(rows(keyed, (2, "d")))
    assert (
        read_sorted_rows(keyed)[:4] == list(enumerate("abdc"))
        and len(read_sorted_rows(keyed)) == 99
    )


def test_success_markers_are_written_even_when_disabled_in_session(spark, keyed):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        keyed.overwrite(rows(keyed, (1, "a")))
        publish_parquet(keyed.read(), f"{keyed.path}/copies/version=3")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert list_complete_versions(spark, f"{keyed.path}/copies") == [3]
    assert read_sorted_rows(keyed) == [(1, "a")]


def test_merge_and_append_are_idempotent_per_batch(spark, keyed):
    def sum_by_key(existing_df, new_df):
        return (
            existing_df.union(new_df)
            .groupBy("key")
            .agg(expr("string(sum(int(value))) AS value"))
        )

    log = AppendOnlyTable(spark, f"{keyed.path}/log", SCHEMA)
    for batch_id in (0, 0, 1, 1, 2):
        keyed.merge(rows(keyed, (1, "1")), sum_by_key, batch_id)
        log.append(rows(keyed, (batch_id, "x")), batch_id)
    assert read_sorted_rows(keyed) == [(1, "3")]
    assert read_sorted_rows(log) == [(key, "x") for key in range(3)]


def test_failed_batch_leaves_table_readable_and_can_be_retried(keyed):
    keyed.upsert(rows(keyed, (1, "a")), 0)
    with pytest.raises(Exception, match="stopped"):
        keyed.merge(
            rows(keyed, (1, "b")), lambda existing_df, new_df: make_failing_df(keyed), 1
        )
    assert read_sorted_rows(keyed) == [(1, "a")]
    keyed.upsert(rows(keyed, (1, "c")), 1)
    assert read_sorted_rows(keyed) == [(1, "c")]
