"""Tests for the physical plan properties that determine whether a query scales."""

import re
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from statcube.operators import skew
from statcube.operators.matching import TextIndex
from statcube.operators.postings import find_candidate_positions
from statcube.plans.registry import QUERIES
from statcube.sources.tables import SCHEMAS
from tests.builders import make_cell, write_tables
from tests.shuffles import get_shuffles

RESULT_COLUMNS_TEXT = (
    Path(__file__).with_name("result_columns.txt").read_text(encoding="utf-8")
)
EXPECTED_COLUMNS = dict(
    line.split(": ", 1) for line in RESULT_COLUMNS_TEXT.splitlines()
)


@pytest.fixture
def plan(spark, sample, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("cube_observations", 1),
        ("measure_pairs", 1),
        ("band_matrix", 1),
        ("cell_revision_history", 1),
        ("values_decode", 1),
        ("indicator_snapshot", 2),
        ("detail_table", 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(plan, name, shuffles):
    nodes = operators(plan(name))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, shuffles)
    assert not [node for node in nodes if "Python" in node or "Arrow" in node]


@pytest.mark.parametrize("name", ["summary_document", "total_reconciliation"])
def test_plan_has_no_cube_rescan_windows_or_python_udfs(plan, name):
    assert not re.search("cube_cells|Window|Python|Arrow", plan(name))


def test_post_listing_uses_window_group_limit_for_top_k(plan):
    assert operators(plan("post_listing")).count("WindowGroupLimit") == 2


def test_literal_search_uses_no_python_udfs(spark, capsys):
    texts_df = spark.sql("SELECT 1L AS site_id, 1 AS id, 'abc' AS needle")
    TextIndex.build(texts_df, ["id"], ["needle"]).matches(
        texts_df, [1], ["id"]
    ).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_searches_are_broadcast_and_postings_are_not_shuffled(spark, capsys):
    texts_df = spark.sql("SELECT 1L AS site_id, 0 AS edits, 'abc' AS needle")
    index = TextIndex.build(texts_df, ["needle"], ["needle"])
    find_candidate_positions(index.postings, index.grams, texts_df).explain("formatted")
    plan_text = capsys.readouterr().out
    assert "Exchange" not in operators(plan_text) and "BroadcastHashJoin" in operators(
        plan_text
    )
    assert "(site_id,1)" in re.search(r"PushedFilters: .*", plan_text)[0]


def test_non_band_categories_are_filtered_to_those_requested(plan):
    assert re.search(
        r"Left keys \[1\]: \[xxhash64\(.*category", plan("dashboard_views")
    )


@pytest.mark.parametrize(
    "name",
    [
        "request_manifest_sliced",
        "values_fetch",
        "export_run_report",
        "harvest_completeness",
    ],
)
def test_unbounded_tables_are_not_auto_broadcast(plan, name):
    assert "BroadcastExchange" not in plan(name)


def test_label_filters_and_column_pruning_are_pushed_down(plan):
    plan_text = plan("focus_trend_fit")
    assert (
        "EqualTo(d4n,6 moradores ou mais)"
        in re.search(r"PushedFilters: .*", plan_text)[0]
    )
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1]
    )
    assert columns == ["row_ord", "tabela_id", "nc", "v", "d1c", "d2n", "d3n", "d4n"]


@pytest.mark.parametrize("name", ["values_fetch", "export_run_report"])
def test_value_bodies_are_parsed_once(plan, name):
    assert (
        plan(name).count("from_json(ArrayType(ArrayType(StructType(StructField(NC") == 1
    )


@pytest.mark.parametrize(
    "name", ["commentary_markdown", "descriptor_normalize", "cube_slice"]
)
def test_filters_do_not_reevaluate_parsing_expressions(plan, name):
    assert not re.search(
        r"^Condition : .*(from_json|regexp_extract)", plan(name), re.MULTILINE
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_views",
        "selection_as_of",
        "site_search",
        "listing_browse",
        "band_raking",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_single_partition(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan(name))


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_empty_results_with_expected_schema(
    result_of, no_rows, name
):
    result = result_of(name, no_rows)
    assert result.num_rows == 0
    if name in EXPECTED_COLUMNS:
        expected_schema = StructType.fromDDL(EXPECTED_COLUMNS[name])
        assert (
            from_arrow_schema(result.schema, True).simpleString()
            == expected_schema.simpleString()
        )


@pytest.mark.parametrize("name", ["cube_observations", "number_formats"])
def test_shuffle_partition_count_scales_with_row_count(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    cells = [
        make_cell(year, "Total", value)
        for year in range(1900, 2000)
        for value in (1, 2)
    ]
    result_df = QUERIES[name](spark, write_tables(tmp_path, cube_cells=cells))
    assert [shuffle.tasks for shuffle in get_shuffles(result_df)] == [20]
    assert [row.amount for row in result_df.collect()] == [1] * 100
