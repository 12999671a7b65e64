"""Query tests on small synthetic datasets with hand-computed expected results."""

import pytest

from statcube.functions.text import MARK_CLOSE, MARK_OPEN
from statcube.plans.registry import QUERIES
from tests.builders import BANDS, FOCUS, PEER, SHARE, at, make_cell, tree, write_tables

TERRITORY_TREE = tree(
    {"n1/1": None, "n2/1": "n1/1", "n2/2": "n1/1", "n3/1": "n2/1", "n3/2": "n2/1"}
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects the selected columns as sorted tuples."""

    def run_query(name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = QUERIES[name](
            spark, write_tables(tmp_path, **{"territories": TERRITORY_TREE} | tables)
        )
        return list(
            map(
                tuple, result_df.select(columns.split()).sort(columns.split()).collect()
            )
        )

    return run_query


def test_rollup_sums_most_granular_published_counts(run):
    counts = {"n1/1": 100, "n2/1": 50, "n2/2": 7, "n3/1": 20, "n3/2": "X", "n9/9": 1000}
    cells = [
        make_cell(2024, FOCUS, value, place=territory)
        for territory, value in counts.items()
    ]
    columns = "territory source_count rolled_amount max_depth"
    assert run("territory_rollup", columns, cube_cells=cells) == [
        ("n1/1", 2, 27, 2),
        ("n2/1", 1, 20, 1),
    ]


def test_tied_territories_share_rank_and_skip_next_rank(run):
    shares_by_year = {2022: [1, 2, 3, 6], 2025: [5, 5, 4, "X"]}
    cells = [
        make_cell(year, FOCUS, value, measure, place=f"n2/{i}")
        for year, values in shares_by_year.items()
        for i, value in enumerate(values)
        for measure in ("Domicílios", SHARE)
    ]
    territories = tree({f"n2/{i}": None for i in range(4)})
    columns = "ref_year territory share_rank peer_count peer_median rank_change"
    assert run(
        "territory_ranking", columns, cube_cells=cells, territories=territories
    ) == [
        *[(2022, f"n2/{i}", 4 - i, 4, 2.5, None) for i in range(4)],
        (2025, "n2/0", 1, 3, 5, 3),
        (2025, "n2/1", 1, 3, 5, 2),
        (2025, "n2/2", 3, 3, 5, -1),
    ]


def test_benchmark_parent_metrics_are_null_without_parent_values(run):
    metrics = {
        "n1/1": (200, 4),
        "n2/1": (0, "X"),
        "n2/2": (50, 5),
        "n3/1": (9, 1),
        "n9/9": (1, 6),
    }
    cells = [
        make_cell(2024, FOCUS, count, place=territory)
        for territory, (count, _) in metrics.items()
    ]
    cells += [
        make_cell(2024, FOCUS, share, SHARE, territory)
        for territory, (_, share) in metrics.items()
    ]
    columns = "territory parent_territory parent_gap country_gap parent_weight_pct"
    assert run("territory_benchmark", columns, cube_cells=cells) == [
        ("n1/1", None, None, 0, None),
        ("n2/2", "n1/1", 1, 1, 25),
        ("n3/1", "n2/1", None, -3, None),
        ("n9/9", None, None, 2, None),
    ]


def test_category_sum_must_match_total_within_rounding_tolerance(run):
    counts_by_year = {2021: (10, 5, "6,5"), 2022: (10, 5, "6,6"), 2023: (0, 5, "X")}
    cells = [
        make_cell(y, c, v)
        for y, vs in counts_by_year.items()
        for c, v in zip(["Total", PEER, FOCUS], vs)
    ]
    cells += [make_cell(2021, PEER, 48, SHARE), make_cell(2023, PEER, 1, SHARE)]
    cells += [make_cell(2024, "Total", 1), make_cell(2025, PEER, 1)]
    columns = "ref_year member_sum difference verdict max_share_gap"
    assert run("total_reconciliation", columns, cube_cells=cells) == [
        (2021, 11.5, 1.5, "ok", 2),
        (2022, 11.6, 1.6, "mismatch", None),
        (2023, None, None, "incomplete", None),
    ]


def test_parent_is_reconciled_only_when_all_children_report(run):
    counts_by_year = {
        2021: (10, 4, "4,5"),
        2022: (10, 4, 4),
        2023: (10, 4),
        2024: (10, "X"),
        2025: (10,),
    }
    territories = ["n1/1", "n2/1", "n2/2"]
    cells = [
        make_cell(y, FOCUS, v, place=t)
        for y, vs in counts_by_year.items()
        for t, v in zip(territories, vs)
    ]
    columns = "ref_year child_count reporting_count child_sum difference verdict"
    assert run("territory_reconciliation", columns, cube_cells=cells) == [
        (2021, 2, 2, 8.5, -1.5, "ok"),
        (2022, 2, 2, 8, -2, "mismatch"),
        (2023, 2, 1, 4, None, "incomplete"),
        (2024, 2, 0, None, None, "incomplete"),
    ]


def make_cell_versions(*versions: tuple[int, str]) -> list[dict]:
    return [
        make_cell(2024, FOCUS, value, harvested_at=at(minute))
        for minute, value in versions
    ]


def test_new_version_starts_only_when_amount_changes(run):
    cells = make_cell_versions(
        (5, "8"), (1, "7,30"), (2, "7.3"), (3, "X"), (4, "..."), (5, "7.3")
    )
    columns = "version_no amount previous_amount valid_from valid_to row_count"
    assert run("cell_revision_history", columns, cube_cells=cells) == [
        (1, 7.3, None, at(1), at(3), 2),
        (2, None, 7.3, at(3), at(5), 2),
        (3, 8, None, at(5), at(5), 1),
        (4, 7.3, 8, at(5), None, 1),
    ]


def test_as_of_join_includes_version_harvested_at_selection_time(run):
    cells = make_cell_versions((9, "7"), (2, "6"), (2, "7,0"), (5, "X"))
    selections = [
        {"ref_year": 2024, "selected_at": at(minute)} for minute in (1, 2, 6)
    ] + [{}]
    columns = "selection_id then_row_ord then_amount now_row_ord now_amount revised"
    assert run("selection_as_of", columns, cube_cells=cells, selections=selections) == [
        (1, None, None, 1, 7, None),
        (2, 3, 7, 1, 7, False),
        (3, 4, None, 1, 7, True),
        (4, None, None, None, None, None),
    ]


def test_outlier_detection_requires_five_years_and_nonzero_deviation(run):
    shares = [[1, 2, 3, 4, 5, 33.5], [1, 2, 3, 90, "X"], [2, 2, 2, 2, 90]]
    cells = [
        make_cell(2012 + i, band, value, SHARE)
        for band, values in zip(BANDS, shares)
        for i, value in enumerate(values)
    ]
    columns = "category ref_year median_amount median_deviation z_score"
    assert run("share_outliers", columns, cube_cells=cells) == [
        (BANDS[0], 2017, 3.5, 1.5, pytest.approx(13.49))
    ]


def test_interpolates_only_between_published_years(run):
    values_by_year = {2018: "X", 2019: 10, 2021: "..", 2023: 2, 2024: None}
    cells = [make_cell(year, FOCUS, value) for year, value in values_by_year.items()]
    cells += [make_cell(2012, FOCUS, 3, SHARE)]
    assert run(
        "gap_interpolation", "metric ref_year amount interpolated", cube_cells=cells
    ) == [
        ("count", 2019, 10, False),
        ("count", 2020, 8, True),
        ("count", 2021, 6, True),
        ("count", 2022, 4, True),
        ("count", 2023, 2, False),
        ("share", 2012, 3, False),
    ]


def test_period_change_skips_suppressed_years_and_handles_zero_baseline(run):
    values_by_year = {2019: 4, 2020: "X", 2021: 9, 2022: 0, 2023: 5, 2024: -5}
    cells = [make_cell(year, PEER, value) for year, value in values_by_year.items()]
    columns = "ref_year previous_year change_abs change_pct annual_pct"
    assert run("period_change", columns, cube_cells=cells) == [
        (2019, None, None, None, None),
        (2021, 2019, 5, 125, 50),
        (2022, 2021, -9, -100, -100),
        (2023, 2022, 5, None, None),
        (2024, 2023, -10, -200, None),
    ]


def test_snippet_truncation_at_length_boundaries(run):
    highlighted = f"{MARK_OPEN}Casa{MARK_CLOSE}"
    padding = "z" * (234 - len(highlighted))
    expected_snippets = {
        f"a {'b' * 47}Casa": f"a {'b' * 47}{highlighted}",
        f"a {'b' * 48}Casa": f"{'b' * 48}{highlighted}",
        f"{'b' * 60}Casa casa": f"{'b' * 60}{highlighted} casa",
        f"Casa{padding},fim": f"{highlighted}{padding}…",
        f"Casa{padding[1:]},fim": f"{highlighted}{padding[1:]},fim",
        f"Casa{padding[1:]},fim:x": f"{highlighted}{padding[1:]},fim…",
        "outro": "outro",
        None: None,
    }
    entries = [
        {"href": "a", "title": "casa", "entry_text": text} for text in expected_snippets
    ]
    requests = [{"kind": "search", "query_text": "CASA"}]
    columns = "hit_pos snippet"
    actual = run(
        "search_snippets", columns, search_entries=entries, site_requests=requests
    )
    assert actual == list(enumerate(expected_snippets.values(), start=1))
