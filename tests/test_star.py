"""Tests for the star schema and its breakdowns, using synthetic rows and hand-computed results."""

import json
import re

import pytest

from statcube.jobs.facts import build_star_schema, read_star_schema
from statcube.operators import joins, star
from statcube.operators.descriptors import describe_tables
from statcube.sources.tables import CUBE_COLUMNS
from tests.builders import at, table
from tests.compare import assert_same_rows
from tests.shuffles import get_shuffles


def make_classification(classification_id: int, *categories: tuple[int, str]) -> dict:
    category_records = [
        {"Id": category_id, "Nome": name} for category_id, name in categories
    ]
    return {
        "Id": classification_id,
        "Nome": f"C{classification_id}",
        "Categorias": category_records,
    }


VARIABLES = [
    {"Id": 5, "Nome": "Pessoas", "UnidadeMedida": "Mil"},
    {"Id": 5, "Nome": "Repetida"},
]
SEX = make_classification(
    2, (0, "TOTAL"), (1, "Homens"), (2, "Mulheres"), (1, "Repetida"), (3, "Outro")
)
AREA = make_classification(7, (1, "Urbana"), (0, "Total"))
DESCRIPTORS = {
    1: {"Variaveis": VARIABLES, "Classificacoes": [SEX, make_classification(9), AREA]},
    2: {"Variaveis": VARIABLES},
    3: {"Variaveis": VARIABLES, "Classificacoes": [AREA] * 7},
}


def make_fact(sex="1", area="1", value="10", year="2024", **overrides) -> dict:
    codes = {"nc": "1", "d1c": "1", "d2c": year, "d3c": "5", "d4c": sex, "d6c": area}
    return {"tabela_id": 1, "d2n": year, "v": value} | codes | overrides


def load(spark, rows: list[dict], output_dir):
    replies = [
        {"table_id": i, "body": json.dumps(body)} for i, body in DESCRIPTORS.items()
    ]
    descriptors = describe_tables(table(spark, "descriptor_replies", replies))
    return build_star_schema(
        table(spark, "cube_cells", rows), descriptors, str(output_dir)
    )


CELLS = [
    make_fact(value="1.234,5", harvested_at=at(50)),
    make_fact(value="older, though later in the source", d5c=""),
    make_fact(sex="0", value="X", year="2016/2017"),
    make_fact(None, None, tabela_id=2, d2c=None),
    make_fact(tabela_id=3, d5c="1", d7c="1", d8c="1", d9c="0"),
    make_fact(nc="", tabela_id=4),
    make_fact(d1c=None, sex="99"),
    make_fact(tabela_id=4),
    make_fact(sex="01", d3c="6"),
    make_fact(area=""),
    make_fact(d5c="1", d7c="1"),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    return load(spark, CELLS, tmp_path_factory.mktemp("star"))


def test_cells_are_deduplicated_and_assigned_first_matching_outcome(loaded):
    assert sorted(loaded.cells().select("row_ord", "outcome").collect()) == [
        *((row_ord, "loaded") for row_ord in (1, 3, 4, 5)),
        *((row_ord, "no_territory") for row_ord in (6, 7)),
        (8, "no_descriptor"),
        *((row_ord, "undeclared") for row_ord in (9, 10, 11)),
    ]
    rejected_df = (
        loaded.cells().filter("outcome <> 'loaded'").select(*star.FACT_COLUMNS)
    )
    assert {value for row in rejected_df.collect() for value in row} == {None}


def test_code_lookup_is_positional_and_uses_first_match(loaded):
    facts = {row.row_ord: row[3:] for row in loaded.facts.collect()}
    people = (5, "Pessoas", "Mil")
    urban = (7, 1, "Urbana")
    assert facts == {
        1: ("n1/1", "2024", 2024, *people, [(2, 1, "Homens"), urban], False, 1234.5),
        3: ("n1/1", "2016/2017", None, *people, [(2, 0, "TOTAL"), urban], True, None),
        4: ("n1/1", "", 2024, *people, [], False, 10),
        5: ("n1/1", "2024", 2024, *people, [*[urban] * 5, (7, 0, "Total")], True, 10),
    }


def test_quarantine_keeps_source_rows_and_lists_failed_lookups(spark, loaded):
    source_columns = ["row_ord", "harvested_at", *CUBE_COLUMNS]
    rejected_df = table(spark, "cube_cells", CELLS).filter("row_ord > 5")
    assert_same_rows(loaded.quarantine.select(source_columns), rejected_df)
    failed_lookups = dict(
        loaded.quarantine.select("row_ord", "undeclared").dropna().collect()
    )
    assert failed_lookups == {9: ["d3c", "d4c"], 10: ["d6c"], 11: ["d5c", "d7c"]}


def test_dimension_tables_have_one_row_per_code(loaded):
    assert sorted(loaded.variables.collect()) == [
        (i, 5, "Pessoas", "Mil", 1) for i in (1, 2, 3)
    ]
    assert sorted(loaded.classifications.filter("table_id = 1").collect()) == [
        (1, 1, 2, "C2", 5),
        (1, 2, 9, "C9", 0),
        (1, 3, 7, "C7", 2),
    ]
    sex_categories = loaded.categories.filter("classification_id = 2").collect()
    assert sorted(row[3:] for row in sex_categories) == [
        (0, "TOTAL", True, 1),
        (1, "Homens", False, 2),
        (2, "Mulheres", False, 3),
        (3, "Outro", False, 5),
    ]


def test_skewed_table_id_is_salted_when_broadcast_is_disabled(
    spark, loaded, hot_keys, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    cube = table(
        spark, "cube_cells", CELLS + [make_fact(d1c=f"x{i}") for i in range(60)]
    )
    cells = star.resolve_cells(cube, loaded.tables, loaded.variables, loaded.categories)
    cells.explain()
    plan = capsys.readouterr().out
    assert (
        re.search(r"hashpartitioning\(table_id.*_salt", plan)
        and "Broadcast" not in plan
    )
    assert_same_rows(
        cells.filter("row_ord <= 11").select(loaded.cells().columns), loaded.cells()
    )


def test_breakdowns_use_published_totals_after_reload(spark, tmp_path):
    load(spark, [], tmp_path)
    assert read_star_schema(spark, str(tmp_path)).cells().isEmpty()
    rows = [
        make_fact("0", value="50"),
        make_fact("1", value="20"),
        make_fact("2", value="20"),
    ]
    rows += [
        make_fact("3", value="5"),
        make_fact("1", "0", "0"),
        make_fact("0", "0", "80"),
    ]
    rows += [
        make_fact("1", value="16", year="2016"),
        make_fact("1", value="1", year="2016.0"),
    ]
    rows += [make_fact("2", value="X", year="2016"), make_fact("2", year="sem ano")]
    facts = load(spark, rows, tmp_path).facts
    breakdown_df = star.build_classification_breakdown(facts).join(
        facts["cell_key", "row_ord"], "cell_key"
    )
    metric_columns = [
        "total",
        "pct_of_total",
        "amount_rank",
        "first_year",
        "change_pct",
    ]
    assert sorted(
        breakdown_df.select("row_ord", "dimension_no", *metric_columns).collect()
    ) == [
        (1, 2, 80, 62.5, 1, 2024, 0),
        (2, 1, 50, 40, 1, 2016, 25),
        (2, 2, 0, None, 1, 2016, 25),
        (3, 1, 50, 40, 1, 2016, None),
        (3, 2, None, None, 1, 2016, None),
        (4, 1, 50, 10, 3, 2024, 0),
        (4, 2, None, None, 1, 2024, 0),
        (5, 1, 80, 0, 1, 2024, None),
        *((7, dimension, None, None, 1, 2016, 0) for dimension in (1, 2)),
        *((8, dimension, None, None, 1, 2016, -93.75) for dimension in (1, 2)),
        *((9, dimension, None, None, None, 2016, None) for dimension in (1, 2)),
    ]
    latest_df = facts.filter("ref_year = 2024")
    subsets = [
        star.filter_facts_by_classifications(latest_df, ids).collect()
        for ids in ([], [2], [7], [7, 2])
    ]
    assert [sorted(row.row_ord for row in subset) for subset in subsets] == [
        [6],
        [5],
        [1],
        [2, 3, 4],
    ]


def test_cells_are_shuffled_once_when_members_exceed_broadcast_limit(
    spark, loaded, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    cube = table(spark, "cube_cells", CELLS)
    cells = star.resolve_cells(cube, loaded.tables, loaded.variables, loaded.categories)
    shuffled_columns = [
        shuffle.columns
        for shuffle in get_shuffles(cells)
        if "row_ord" in shuffle.columns
    ]
    assert len(shuffled_columns) == 1 and "tabela_nome" not in shuffled_columns[0]
    rejected_df = cells.filter("row IS NOT NULL").select(
        *loaded.quarantine.columns[:4], "row.*"
    )
    assert_same_rows(rejected_df, loaded.quarantine)


def test_codes_can_contain_key_delimiter(spark, loaded):
    rows = [
        make_fact(d1c="1|2"),
        make_fact(nc="1|1", d1c="2"),
        make_fact(d2c="2024|x"),
        make_fact(d3c="x|5"),
        make_fact(),
    ]
    cube = table(spark, "cube_cells", rows)
    cells = star.resolve_cells(cube, loaded.tables, loaded.variables, loaded.categories)
    assert sorted(
        cells.select("row_ord", "territory", "undeclared", "row.d3c").collect()
    ) == [
        (2, "n1|1/2", None, None),
        (4, None, ["d3c"], "x|5"),
        (5, "n1/1", None, None),
    ]


def test_breakdown_shuffles_facts_once(loaded):
    assert len(get_shuffles(star.build_classification_breakdown(loaded.facts))) == 1


def test_skew_handling_does_not_change_breakdown(spark, tmp_path, request):
    rows = [
        make_fact(s, a, f"{s}{a}{y}", f"202{y}")
        for s in "0123"
        for a in "01"
        for y in "234"
    ]
    facts = load(spark, [*rows, make_fact(d1c="2")], tmp_path).facts
    baseline_df = star.build_classification_breakdown(facts)
    request.getfixturevalue("hot_keys")
    skew_aware_df = star.build_classification_breakdown(facts)
    assert len(get_shuffles(skew_aware_df)) > 1
    assert_same_rows(skew_aware_df, baseline_df)
