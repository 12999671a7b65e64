"""Tests that streaming jobs match the batch result despite out-of-order input and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from statcube.operators.search import explode_entries, get_latest_pages, with_entries
from statcube.plans import streams
from statcube.sources.tables import read_table, stream_table
from statcube.streaming.cube import CurrentIndicators, LatestCells
from statcube.streaming.dashboard import CommentaryPairing
from statcube.streaming.harvest import HarvestHealth, ReplyIngest
from statcube.streaming.site import LiveSearchIndex
from tests.builders import FOCUS, make_arrow_table, at, make_cell, table
from tests.compare import assert_same_rows, run_reference_sql

NUM_BATCHES = 3


def write_input_batch(
    input_dir: Path, table_name: str, batch_id: int, arrow_table
) -> None:
    (input_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet"
    )


@pytest.fixture
def replay(spark, sample, tmp_path):
    """Run a job once per batch, deleting the second batch's commit marker to force a replay."""

    def run(job_type, table_names: list[str], *static_inputs):
        job = job_type(spark, str(tmp_path / "job"))
        input_dir = tmp_path / "inbox"
        for batch_id in range(NUM_BATCHES):
            for name in table_names:
                full_table = pq.read_table(f"{sample}/{name}.parquet")
                row_order = random.Random(name).sample(
                    range(len(full_table)), len(full_table)
                )
                write_input_batch(
                    input_dir,
                    name,
                    batch_id,
                    full_table.take(row_order[batch_id::NUM_BATCHES]),
                )
            sources = [
                stream_table(spark, str(input_dir), name) for name in table_names
            ]
            job.start(*sources, *static_inputs).awaitTermination()
            if batch_id == 1:
                for marker in (tmp_path / "job/progress/commits").glob("*1*"):
                    marker.unlink()
        return job

    return run


def assert_matches_reference_sql(job, query_name: str, sample: str) -> None:
    expected = run_reference_sql(query_name, sample)
    assert_same_rows(job.result().select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("job_type", "tables", "name"),
    [
        (LatestCells, ["cube_cells"], "stream_cube_latest"),
        (CurrentIndicators, ["cube_cells"], "stream_indicator_refresh"),
        (HarvestHealth, ["value_replies"], "stream_harvest_health"),
        (
            CommentaryPairing,
            ["selections", "commentary_replies"],
            "stream_commentary_pairing",
        ),
    ],
)
def test_results_are_exactly_once_across_restarts(
    replay, sample, job_type, tables, name
):
    assert_matches_reference_sql(replay(job_type, tables), name, sample)


def test_invalid_replies_are_quarantined_once(replay, sample):
    job = replay(ReplyIngest, ["value_replies"])
    assert_matches_reference_sql(job, "stream_reply_ingest", sample)
    invalid_ids = [
        row["reply_id"]
        for row in run_reference_sql("reply_elements", sample)
        if row["cells"] is None
    ]
    quarantined = job.quarantine().collect()
    assert sorted(row.reply_id for row in quarantined) == sorted(invalid_ids)
    assert {row.reason for row in quarantined} == {"timeout", "bad_status", "bad_body"}


def test_streaming_index_matches_batch_index(spark, replay, sample):
    pages = get_latest_pages(read_table(spark, sample, "site_pages"))
    batch_index = explode_entries(with_entries(pages), "page_id")
    assert_same_rows(replay(LiveSearchIndex, ["site_pages"]).result(), batch_index)
    assert_same_rows(streams.stream_search_index(spark, sample), batch_index)


def test_late_arriving_version_does_not_restore_deleted_page(spark, tmp_path):
    job = LiveSearchIndex(spark, str(tmp_path / "job"), interval="100 milliseconds")
    row_counts = []
    (tmp_path / "site_pages.parquet").mkdir()
    query = job.start(stream_table(spark, str(tmp_path), "site_pages"))
    for minute, html in [(2, "<main>a</main>"), (3, None), (1, "<main>b</main>")]:
        page = {"page_id": minute, "rendered_at": at(minute), "href": "a", "html": html}
        table(spark, "site_pages", [page]).write.parquet(
            f"{tmp_path}/site_pages.parquet", "append"
        )
        query.processAllAvailable()
        row_counts.append(job.result().count())
    query.stop()
    assert row_counts == [1, 0, 0]


def test_backlog_is_fully_processed_in_bounded_batches(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr("statcube.sources.tables._BATCH_BYTES_PER_PARTITION", 1)
    full_table = pq.read_table(f"{sample}/cube_cells.parquet")
    for batch_id, rows in enumerate([full_table.slice(0, 999), full_table.slice(999)]):
        write_input_batch(tmp_path, "cube_cells", batch_id, rows)
    job = LatestCells(spark, str(tmp_path / "job"))
    query = job.start(stream_table(spark, str(tmp_path), "cube_cells"))
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert_matches_reference_sql(job, "stream_cube_latest", sample)


def test_rewrites_only_changed_partitions_when_broadcast_is_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("statcube.operators.joins.MAX_BROADCAST_ROWS", 0)
    job = CurrentIndicators(spark, str(tmp_path / "job"))
    first_batch = [make_cell(2024, FOCUS, 1, place=f"n2/{i}") for i in range(40)]
    for batch_id, cells in enumerate(
        [first_batch, [make_cell(2025, FOCUS, 3, place="n2/0")]]
    ):
        write_input_batch(
            tmp_path, "cube_cells", batch_id, make_arrow_table("cube_cells", cells)
        )
        job.start(stream_table(spark, str(tmp_path), "cube_cells")).awaitTermination()
    assert sorted("version=1" in file for file in job.result().inputFiles()) == [
        False
    ] * 7 + [True]
    changes = dict(job.result().select("territory", "change_abs").collect())
    assert changes == {f"n2/{i}": 0 for i in range(40)} | {"n2/0": 2}


def test_stateful_stream_writes_one_file_per_partition(spark, tmp_path):
    cells = [
        make_cell(year, FOCUS, year, place=f"n2/{i}")
        for i in range(40)
        for year in range(1, 9)
    ]
    edge_cases = [
        cells[0],
        make_cell(9, FOCUS, None),
        make_cell(9, None, 1, place="n3/1"),
        make_cell(None, FOCUS, 1),
    ]
    edge_cases += [make_cell(year, FOCUS, year, table_id=None) for year in (1, 2)]
    write_input_batch(
        tmp_path, "cube_cells", 0, make_arrow_table("cube_cells", cells + edge_cases)
    )
    job = CurrentIndicators(spark, str(tmp_path / "job"))
    job.start(stream_table(spark, str(tmp_path), "cube_cells")).awaitTermination()
    changes = dict(job.result().select("territory", "change_abs").collect())
    assert changes == {f"n2/{i}": 7 for i in range(40)} | {"n1/1": None, "n3/1": None}
    assert len(list((tmp_path / "job/years").rglob("*.parquet"))) == 8
