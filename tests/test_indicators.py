"""Tests for indicators and reports, validated against published figures for Brazil."""

from dataclasses import replace

import pytest

from statcube.operators import cube, dashboard, indicators, reports
from statcube.spec import HOUSEHOLD_SIZE, CubeSpec, DimensionRoles
from tests.builders import (
    BANDS,
    FOCUS,
    PEER,
    SHARE,
    make_cell,
    make_readings,
    table,
    make_year_cells,
)
from tests.compare import assert_same_rows, collect_rows

# Households with six or more residents: (year, count in thousands, share in percent).
TREND = [
    (2016, 3653, 5.5),
    (2017, 3551, 5.3),
    (2018, 3381, 4.9),
    (2019, 3205, 4.6),
    (2022, 2973, 4.1),
    (2023, 2538, 3.3),
    (2024, 2305, 3.0),
    (2025, 2225, 2.8),
]
COUNTS_2025 = [15633, 23955, 20044, 12851, 4597, 2225, 79305]
SHARES_2025 = [19.7, 30.2, 25.3, 16.2, 5.8, 2.8]


@pytest.fixture(scope="module")
def published(spark):
    cells = make_year_cells(2025, COUNTS_2025) + make_year_cells(
        2025, SHARES_2025, measure=SHARE
    )
    for year, count, share in TREND[:-1]:
        cells += [make_cell(year, FOCUS, count), make_cell(year, FOCUS, share, SHARE)]
    return make_readings(spark, cells)


def test_summary_matches_published_figures(published):
    (summary,) = collect_rows(indicators.summary_document(published))
    assert summary["latest_year"] == 2025
    assert summary["focus"] == "Domicílios com 6 moradores ou mais"
    assert list(summary["cards"].values()) == [
        2225,
        2.8,
        -1428,
        -39.1,
        48.4,
        32.6,
        -2372,
    ]
    assert [
        tuple(point.values()) for point in summary["trend_large_households"]
    ] == TREND
    assert [row["valor"] for row in summary["comparison_latest"]] == [4597, 2225, 79305]
    assert [tuple(row.values()) for row in summary["category_distribution_latest"]] == [
        (BANDS[i], COUNTS_2025[i], SHARES_2025[i]) for i in (1, 2, 0, 3, 4, 5)
    ]


def test_default_dashboard_view(spark, published):
    territories_df = table(spark, "territories", [{"territory_name": "o Brasil"}])
    (view,) = collect_rows(dashboard.build_default_views(published, territories_df))
    card_values = [card["shown"] for card in view["cards"]]
    assert card_values == ["2.225", "2,8%", "-1.428", "-39,1%", "32,6%", "-2.372"]
    assert view["story"][0].startswith(
        "Em 2025, o Brasil registrou 2.225 mil domicílios"
    )
    change_text = "Desde 2016, esse contingente caiu -1.428 mil, equivalente a -39,1%."
    assert view["story"][2] == change_text
    assert list(view["detail"][5].values()) == [FOCUS, "2.225", "2,8%", "Grupo focal"]


def test_snapshot_and_summary_use_different_baselines(spark):
    readings_df = make_readings(
        spark,
        [
            make_cell(2015, PEER, 9),
            make_cell(2016, FOCUS, 4),
            make_cell(2017, FOCUS, 5),
        ],
    )
    snapshot = (
        indicators.indicator_snapshot(readings_df).filter("ref_year = 2017").first()
    )
    assert (snapshot.first_year, snapshot.change_abs) == (2015, None)
    assert (
        indicators.summary_document(readings_df)
        .first()
        .cards.change_since_first_year_pct
        == 25
    )


def test_deduplication_keeps_first_reading_even_if_suppressed(spark):
    readings_df = make_readings(
        spark, [make_cell(2016, FOCUS, "X"), make_cell(2016, FOCUS, 4)]
    )
    assert indicators.indicator_snapshot(readings_df).first().six_plus is None


def test_overflow_and_division_by_zero_return_null(spark):
    cells = [
        make_cell(2016, FOCUS, "1e-300"),
        make_cell(2017, FOCUS, "1e300"),
        make_cell(2017, PEER, 0),
    ]
    row = (
        indicators.indicator_snapshot(make_readings(spark, cells))
        .filter("ref_year = 2017")
        .first()
    )
    assert (row.change_pct, row.ratio_vs_five, row.share_inside_five_plus) == (
        None,
        None,
        100,
    )


def test_snapshot_is_the_same_for_raw_and_deduplicated_readings(published):
    assert_same_rows(
        indicators.indicator_snapshot(cube.deduplicate_readings(published)),
        indicators.indicator_snapshot(published),
    )


def test_custom_cube_needs_only_spec_roles_and_templates(spark):
    bands = ("small", "mid", "l'large")
    spec = CubeSpec(
        "Firms", "Percent", bands, "small", "mid", "All", default_bands=bands[:1]
    )
    firm_counts = zip(bands, (30, 20, 5), strict=True)
    rows = [
        make_cell(2020, None, count, "Firms", d5n=band) for band, count in firm_counts
    ]
    readings_df = cube.to_readings(
        table(spark, "cube_cells", rows), DimensionRoles(category=5)
    )
    templates = reports.DashboardTemplates(
        (("Ratio", "{ratio_vs_five:decimal}"),), ("{place}",), "Ratio", "*"
    )
    view = dashboard.build_default_views(
        readings_df, table(spark, "territories", []), spec, templates
    ).first()
    assert (view.cards[0].shown, view.story) == ("150,0", ["n1/1"])
    detail = [(row.count_text, row.note) for row in view.detail]
    assert detail == [("30", "*"), ("20", ""), ("5", "")]


def test_slices_compose(published):
    sliced_df = (
        published.transform(cube.select_measure, "count")
        .transform(cube.slice_periods, 2024, 2025)
        .transform(cube.slice_categories, [FOCUS, "Total"])
        .transform(cube.exclude_total)
    )
    assert sorted(row.amount for row in sliced_df.collect()) == [2225, 2305]
    assert cube.slice_periods(published, 2016).count() == 2
    assert cube.slice_categories(published, []).isEmpty()


def test_invalid_arguments_raise_value_error(published):
    with pytest.raises(ValueError, match="metric"):
        cube.select_measure(published, "counts")
    with pytest.raises(ValueError, match="among the bands"):
        replace(HOUSEHOLD_SIZE, focus="7 moradores")
