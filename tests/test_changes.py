"""Tests for structure and indicator changes, using synthetic rows and hand-computed results."""

import json

from statcube.operators import structure
from statcube.operators.impact import compute_refresh_impact
from tests.builders import FOCUS, PEER, at, make_cell, table


def make_descriptor_json(
    periods: list, unit: str = "Mil", categories: tuple = ((1, "a"), (2, "b"))
) -> str:
    entries = [{"Id": category_id, "Nome": name} for category_id, name in categories]
    return json.dumps(
        {
            "Periodos": [{"Codigo": code, "Nome": f"ano {code}"} for code in periods],
            "Variaveis": [{"Id": 5, "Nome": "V", "UnidadeMedida": unit}],
            "Classificacoes": (
                [{"Id": 60, "Nome": "C", "Categorias": entries}] if entries else []
            ),
        }
    )


def test_compares_each_version_with_previous_valid_version_per_endpoint(
    spark, hot_keys
):
    updated_descriptor = make_descriptor_json([2025], "%", ((1, "A"), (1, "a")))
    responses = [
        {"body": updated_descriptor, "fetched_at": at(30)},
        {"body": make_descriptor_json([2024, 2025])},
        {"body": make_descriptor_json(["2025", 2024])},
        {"body": make_descriptor_json([1999])[:-1]},
        {"body": make_descriptor_json([1999]), "http_status": 500},
        {"body": "{}", "endpoint": "fallback"},
        {"body": make_descriptor_json([2025], "%", ()), "fetched_at": at(30)},
        {"reply_id": 1, "body": updated_descriptor, "fetched_at": at(30)},
    ]
    rows = [
        make_cell(2024, "1", 0, "5", d5c="1"),
        make_cell(2024, "9", 0, "6", d9c="1"),
        make_cell(2025, "", 0),
    ]
    cube_df = table(
        spark, "cube_cells", [*rows, rows[0], make_cell(2024, "2", 0, table_id=2)]
    )
    changes_df = structure.detect_structure_changes(
        table(spark, "descriptor_replies", responses)
    )
    result = structure.with_stored_row_counts(changes_df, cube_df).drop(
        "table_id", "fetched_at"
    )
    assert sorted(result.collect()) == [
        (1, "category", "60/1", "renamed", "a", "A", 3),
        (1, "category", "60/2", "removed", "b", None, 0),
        (1, "period", "2024", "removed", "ano 2024", None, 3),
        (1, "unit", "5", "renamed", "Mil", "%", 2),
        (7, "category", "60/1", "removed", "A", None, 3),
        (7, "classification", "60", "removed", "C", None, 4),
    ]


def test_refresh_impact_reports_added_withdrawn_revised_and_rebased_indicators(spark):
    stored_cells = [
        make_cell(year, FOCUS, n)
        for year, n in {2016: 10, 2017: 12, 2018: 7, 2019: 30}.items()
    ]
    stored_cells += [
        make_cell(2016, FOCUS, 4, place="n2/1"),
        make_cell(2016, PEER, 9, table_id=2),
    ]
    new_cells = [
        make_cell(2016, FOCUS, 20),
        make_cell(2016, FOCUS, 99),
        make_cell(2017, FOCUS, "12.0000001"),
    ]
    new_cells += [make_cell(2019, FOCUS, "X"), make_cell(2022, PEER, 1)]
    # Regional cells returned by a country-level request. The region's stored row wins on conflict.
    new_cells += [
        make_cell(2016, FOCUS, 77, place="n2/1"),
        make_cell(2016, "Total", 8, place="n2/1"),
    ]
    exported_df = table(spark, "cube_cells", new_cells).selectExpr(
        "'n1/1' territory",
        "0 chunk_no",
        "int(row_ord) cell_no",
        "* EXCEPT (row_ord, harvested_at)",
    )
    replaced_df = spark.sql("SELECT 1L AS table_id, 'n1/1' AS territory")
    impact_df = compute_refresh_impact(
        table(spark, "cube_cells", stored_cells), exported_df, replaced_df
    ).selectExpr(
        "* EXCEPT (table_id, old_value, new_value)",
        "round(old_value, 4)",
        "round(new_value, 4)",
    )
    assert sorted(impact_df.collect()) == [
        ("n1/1", 2016, "six_plus", "revised", False, 10, 20),
        ("n1/1", 2017, "change_abs", "rebased", True, 2, -8),
        ("n1/1", 2017, "change_pct", "rebased", True, 20, -40),
        ("n1/1", 2018, "change_abs", "withdrawn", False, -3, None),
        ("n1/1", 2018, "change_pct", "withdrawn", False, -30, None),
        ("n1/1", 2018, "six_plus", "withdrawn", False, 7, None),
        ("n1/1", 2019, "change_abs", "revised", False, 20, None),
        ("n1/1", 2019, "change_pct", "revised", False, 200, None),
        ("n1/1", 2019, "six_plus", "revised", False, 30, None),
        ("n1/1", 2022, "five", "added", False, None, 1),
        ("n2/1", 2016, "total", "revised", False, None, 8),
    ]
