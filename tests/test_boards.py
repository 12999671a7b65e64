"""Tests for dashboard views from stored boards, using synthetic rows and hand-computed results."""

import re

import pytest

from statcube.jobs.boards import read_boards, write_boards
from statcube.operators.dashboard import build_selection_views
from tests.builders import BANDS, FOCUS, PEER, SHARE, make_cell, make_readings, table
from tests.compare import assert_same_rows

CELLS = [
    make_cell(2024, FOCUS, 10),
    make_cell(2025, FOCUS, "X"),
    make_cell(2025, PEER, 30),
]
CELLS += [
    make_cell(2024, BANDS[0], 70),
    make_cell(2025, "Outra", 5),
    make_cell(2025, "Outra", "0,5", SHARE),
]
CELLS += [make_cell(2025, FOCUS, "2,5", SHARE), make_cell(2025, BANDS[1], 40, SHARE)]
BASE_SELECTION = {
    "ref_year": 2025,
    "metric": "count",
    "start_year": 2024,
    "end_year": 2025,
}
BASE_SELECTION |= {"categories": ["Outra", FOCUS, None, "Nenhuma", PEER, FOCUS]}
SELECTION_OVERRIDES = [{}, {"start_year": 2025, "end_year": 2024}, {"metric": "other"}]
SELECTION_OVERRIDES += [{"ref_year": 2020}, {"territory": None}, {"categories": []}]
SELECTIONS = [BASE_SELECTION | override for override in SELECTION_OVERRIDES]


@pytest.fixture(scope="module")
def territories(spark):
    return table(spark, "territories", [{"territory_name": "País"}])


@pytest.fixture(scope="module")
def boards(spark, territories, tmp_path_factory):
    """Write boards, drop their catalog entries to simulate a later job, and read them back."""
    output_dir = str(tmp_path_factory.mktemp("boards"))
    existing_tables = {entry.name for entry in spark.catalog.listTables()}
    write_boards(make_readings(spark, CELLS), territories, output_dir)
    for name in {entry.name for entry in spark.catalog.listTables()} - existing_tables:
        spark.sql(f"DROP TABLE {name}")
    return read_boards(spark, output_dir)


def test_views_handle_reversed_ranges_unknown_metrics_and_undeclared_categories(
    spark, boards
):
    views_df = boards.views(table(spark, "selections", SELECTIONS))
    baseline, reversed_range, unknown_metric, *empty_views = sorted(views_df.collect())
    assert baseline.trend == unknown_metric.trend == [(2024, 10), (2025, None)]
    assert (
        baseline.distribution
        == reversed_range.distribution
        == [(PEER, 30), (FOCUS, None)]
    )
    assert baseline.comparison == [
        (PEER, 2025, 30),
        (FOCUS, 2024, 10),
        (FOCUS, 2025, None),
        ("Outra", 2025, 5),
    ]
    assert [row.category for row in baseline.detail] == [BANDS[0], PEER, FOCUS]
    assert reversed_range.trend == reversed_range.comparison == []
    assert unknown_metric.distribution == [(FOCUS, 2.5)]
    assert unknown_metric.comparison == [(FOCUS, 2025, 2.5), ("Outra", 2025, 0.5)]
    assert [row[1:] for row in empty_views] == [
        (outcome, *[[]] * 6) for outcome in ("no_data", "no_data", "inactive")
    ]


def test_join_shuffles_selections_but_not_bucketed_boards(spark, boards, capsys):
    boards.views(table(spark, "selections", SELECTIONS)).explain()
    plan = capsys.readouterr().out
    selections_side, boards_side = re.split(r"\n +\+- Sort ", plan)
    assert "Exchange" in selections_side and "Exchange" not in boards_side
    assert plan.count("FileScan") == 1 and "Bucketed: true" in boards_side


def test_hot_series_uses_broadcast_join(spark, boards, territories, hot_keys, capsys):
    selections_df = table(spark, "selections", SELECTIONS)
    views_df = boards.views(selections_df.union(selections_df))
    views_df.explain()
    assert re.search(
        r"BroadcastHashJoin \[table_id.*LeftOuter", capsys.readouterr().out
    )
    assert_same_rows(
        views_df,
        build_selection_views(selections_df, make_readings(spark, CELLS), territories),
    )
