"""Tests for analyses with no SQL equivalent, using brute force, marginal totals or held-out data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from statcube.operators import audit, territories
from statcube.operators.clusters import cluster_profiles
from statcube.operators.forecast import forecast_shares
from statcube.operators.neighbours import find_nearest_profiles
from statcube.operators.profiles import build_size_profiles
from statcube.operators.raking import fit_margins, rake_bands
from statcube.operators.recovery import recover_missing_cells
from statcube.plans import analysis
from statcube.plans.inputs import load_readings
from statcube.sources.tables import read_table
from tests.builders import (
    BANDS,
    FOCUS,
    SHARE,
    make_cell,
    make_readings,
    table,
    tree,
    make_year_cells,
)
from tests.compare import assert_same_rows, collect_rows, run_reference_sql

CATEGORIES = [*BANDS, "Total"]
PROFILE_SCHEMA = (
    "table_id bigint, territory string, ref_year int, profile array<double>"
)


def group_rows(rows, *names) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in collect_rows(rows):
        groups[tuple(row[name] for name in names)].append(row)
    return groups


@pytest.fixture(scope="module")
def counts(sample) -> dict[tuple, list]:
    """Return the six band counts and the total, keyed by table, territory and year."""
    rows = (list(row.values()) for row in run_reference_sql("band_matrix", sample))
    return {tuple(row[:3]): row[3:10] for row in rows}


@pytest.fixture(scope="module")
def children(spark, sample) -> dict[str, list[str]]:
    rows_by_parent = group_rows(
        read_table(spark, sample, "territories"), "parent_territory"
    )
    return {
        parent: [row["territory"] for row in rows]
        for (parent,), rows in rows_by_parent.items()
    }


@pytest.fixture(scope="module")
def profiles(counts) -> dict[tuple, np.ndarray]:
    complete = {key: c[:6] for key, c in sorted(counts.items()) if None not in c[:6]}
    return {
        k[:2]: np.array(c) / sum(c) * 100
        for k, c in complete.items()
        if min(c) >= 0 < sum(c)
    }


def test_recovery_matches_iterative_reference_solver(spark, sample, counts, children):
    cell_values = {
        (*key, i): value for key, row in counts.items() for i, value in enumerate(row)
    }
    equations = [((*key, 6), [(*key, i) for i in range(6)]) for key in counts]
    for table_id, territory, year in counts:
        child_keys = [(table_id, child, year) for child in children.get(territory, [])]
        if child_keys and all(key in counts for key in child_keys):
            equations += [
                ((table_id, territory, year, i), [(*k, i) for k in child_keys])
                for i in range(7)
            ]
    solved_round = {key: None for key, value in cell_values.items() if value is None}
    for round_no in range(1, len(solved_round) + 1):
        candidates = defaultdict(list)
        for total, parts in equations:
            unknown = [key for key in [total, *parts] if cell_values[key] is None]
            if len(unknown) == 1:
                known_sum = sum(cell_values[key] or 0 for key in parts)
                candidates[unknown[0]].append(
                    known_sum if unknown == [total] else cell_values[total] - known_sum
                )
        if not candidates:
            break
        cell_values |= {
            key: round(max(min(estimates), 0.0), 6)
            for key, estimates in candidates.items()
        }
        solved_round |= dict.fromkeys(candidates, round_no)
    result = analysis.missing_cell_recovery(spark, sample)
    expected = [
        (*key[:3], CATEGORIES[key[3]], cell_values[key], n)
        for key, n in solved_round.items()
    ]
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in expected]
    )


def test_recovery_propagates_through_long_chain_and_clamps_at_zero(spark):
    chain = {f"n2/{i}": f"n2/{i + 1}" for i in range(10)}
    cells = make_year_cells(2020, [1, 1, 1, 1, 1, "X", 9], place="n2/0")
    for territory in chain.values():
        cells += make_year_cells(2020, [1, 1, 1, 1, 1], place=territory)
    cells += make_year_cells(2020, [5, 5, 5, 5, 5, None, 20], place="n5/5")
    cells += make_year_cells(2020, [5, 5, 5, 5, None, None, 20], place="n5/6")
    result = recover_missing_cells(
        make_readings(spark, cells), table(spark, "territories", tree(chain))
    )
    actual = {
        r.territory: (r.estimate, r.round_no)
        for r in result.collect()
        if r.category == FOCUS
    }
    expected_chain = {f"n2/{i}": (4, i + 1) for i in range(11)}
    assert actual == expected_chain | {"n5/5": (0, 1), "n5/6": (None, None)}


def test_raking_fits_both_margins_by_scaling_rows_and_columns(
    spark, sample, counts, children
):
    def all_positive(key, num_values):
        return all((value or 0) > 0 for value in counts.get(key, [None])[:num_values])

    raked_df = analysis.band_raking(spark, sample)
    sibling_groups = group_rows(raked_df, "table_id", "parent_territory", "ref_year")
    assert set(sibling_groups) == {
        (table_id, parent, year)
        for table_id, parent, year in counts
        if parent in children and all_positive((table_id, parent, year), 6)
        if all(all_positive((table_id, child, year), 7) for child in children[parent])
    }
    for (table_id, parent, year), rows in sibling_groups.items():
        rows.sort(key=lambda row: (row["territory"], row["category"]))
        published = np.array(
            [counts[table_id, child, year] for child in sorted(children[parent])]
        )
        bands = np.array(counts[table_id, parent, year][:6])
        totals = published[:, 6]
        adjusted = np.array([row["adjusted"] for row in rows]).reshape(-1, 6)
        factors = adjusted / published[:, :6]
        assert [row["amount"] for row in rows] == list(published[:, :6].ravel())
        assert adjusted.sum(axis=0) == pytest.approx(bands, rel=1e-11)
        assert adjusted.sum(axis=1) == pytest.approx(
            totals * bands.sum() / totals.sum(), rel=1e-11
        )
        rank_one_factors = np.outer(factors[:, 0], factors[0]) / factors[0, 0]
        assert factors == pytest.approx(rank_one_factors, rel=1e-11)


def test_raking_preserves_consistent_groups_and_skips_incomplete_groups(spark):
    cells = []
    for year, last_band in ((2020, 1), (2021, 0), (2022, "X")):
        cells += make_year_cells(year, [3, 3, 3, 3, 3, 3])
        cells += make_year_cells(year, [1, 2, 1, 2, 1, 2, 9], place="n2/1")
        cells += make_year_cells(year, [2, 1, 2, 1, 2, last_band, 9], place="n2/2")
    territories_df = table(
        spark, "territories", tree({"n1/1": "n1/1", "n2/1": "n1/1", "n2/2": "n1/1"})
    )
    rows = rake_bands(make_readings(spark, cells), territories_df).collect()
    assert [(row.ref_year, row.adjusted - row.amount) for row in rows] == [
        (2020, 0)
    ] * 12


@pytest.mark.parametrize("tiny", [1e-3, 1e-9, 1e-30])
def test_raking_converges_for_nearly_decomposable_matrix(tiny):
    problem = {
        "counts": [[1.0, 1.0], [tiny, 1.0]],
        "rows": [1.0, 1.0],
        "columns": [1.0, 1.0],
    }
    fitted = np.array(fit_margins(problem))
    assert [*fitted.sum(axis=0), *fitted.sum(axis=1)] == pytest.approx(
        [1] * 4, abs=1e-12
    )
    with pytest.raises(ArithmeticError, match="no fit"):
        fit_margins(problem, max_sweeps=1)


def test_raking_converges_for_counts_of_any_magnitude():
    rng = np.random.default_rng(0)
    for num_children in [1, 2, 3, 5, 40] * 60:
        shapes = (num_children, 6), num_children, 6
        counts, rows, columns = (10 ** rng.uniform(-9, 6, shape) for shape in shapes)
        fitted = np.array(
            fit_margins({"counts": counts, "rows": rows, "columns": columns})
        )
        assert fitted.sum(axis=0) / columns == pytest.approx([1] * 6, abs=1e-12)


def test_clustering_raises_when_not_converged(spark):
    df = spark.createDataFrame([(1, "n1/1", 2020, [50.0, 50.0])], PROFILE_SCHEMA)
    with pytest.raises(ArithmeticError, match="not settled"):
        cluster_profiles(df, max_passes=1)


def test_resolves_ancestors_of_deep_chain_ending_in_cycle(spark):
    parents = {f"n1/{i}": f"n1/{i + 1}" for i in range(20)} | {
        "n1/20": "n1/14",
        "n2/1": "n9/9",
    }
    ancestors = dict(
        territories.resolve_ancestors(
            table(spark, "territories", tree(parents))
        ).collect()
    )
    assert ancestors["n1/0"] == [f"n1/{i}" for i in range(1, 21)]
    assert ancestors["n1/18"] == [f"n1/{i}" for i in (19, 20, 14, 15, 16, 17)]
    assert ancestors["n2/1"] == []


def neighbour_recall(result, profiles: dict[tuple, np.ndarray]) -> float:
    neighbours = group_rows(result, "table_id", "territory")
    hits = []
    profiles_by_table = defaultdict(list)
    for (table_id, _), profile in profiles.items():
        profiles_by_table[table_id].append(profile)
    profiles_by_table = {
        table_id: np.array(members) for table_id, members in profiles_by_table.items()
    }
    for key, profile in profiles.items():
        nearest = np.sort(np.linalg.norm(profiles_by_table[key[0]] - profile, axis=1))[
            1:6
        ]
        rows = sorted(
            neighbours[key], key=lambda row: (row["distance"], row["neighbour"])
        )
        assert [row["pos"] for row in rows] == list(range(1, len(nearest) + 1))
        assert len({row["neighbour"] for row in rows} - {key[1]}) == len(nearest)
        for row in rows:
            exact_distance = math.dist(profile, profiles[key[0], row["neighbour"]])
            assert math.isclose(row["distance"], exact_distance, abs_tol=1e-9)
            hits.append(exact_distance <= nearest[-1] + 1e-9)
    return np.mean(hits)


def test_neighbours_in_small_tables_are_exact(spark, sample, profiles):
    assert neighbour_recall(analysis.similar_territories(spark, sample), profiles) == 1


def test_neighbour_recall_is_high_for_multi_block_table(spark):
    points = np.random.default_rng(3).dirichlet([9, 14, 12, 8, 4, 2], 6000) * 100
    points[:1200] = points[0]
    profiles = {(min(i // 5990, 1), f"n6/{i}"): point for i, point in enumerate(points)}
    profiles[2, "n1/1"] = points[0]
    df = spark.createDataFrame(
        [(*k, 2020, p.tolist()) for k, p in profiles.items()], PROFILE_SCHEMA
    )
    assert neighbour_recall(find_nearest_profiles(df), profiles) > 0.98


def test_profiles_use_latest_valid_year(spark):
    amounts_by_year = {
        2019: [1] * 6,
        2020: [5, 5, 0, 0, 0, 0],
        2021: [0] * 6,
        2022: [9, 1, 1, 1, 1, -1],
    }
    amounts_by_year[2023] = [1, 1, 1, 1, 1, "X"]
    cells = [
        row
        for year, amounts in amounts_by_year.items()
        for row in make_year_cells(year, amounts)
    ]
    (row,) = build_size_profiles(make_readings(spark, cells)).collect()
    assert (row.ref_year, row.profile) == (2020, [50, 50, 0, 0, 0, 0])


def test_clusters_are_compact_converged_and_deterministic(spark, sample, profiles):
    rows = collect_rows(analysis.size_profile_clusters(spark, sample))
    points = np.array([profiles[row["table_id"], row["territory"]] for row in rows])
    labels = np.array([row["cluster_no"] for row in rows]) - 1
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert len(rows) == len(profiles)
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert list(centroids[:, -1]) == sorted(centroids[:, -1])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.995
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    rerun_df = cluster_profiles(
        build_size_profiles(load_readings(spark, sample)).repartition(5)
    )
    assert group_rows(rerun_df, "table_id", "territory") == group_rows(
        rows, "table_id", "territory"
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4, 9])
def test_similar_and_duplicate_profiles_use_as_many_clusters_as_possible(
    spark, distinct
):
    points = [
        [55 - i / 100, 0.0, 0.0, 0.0, 0.0, 45 + i / 100] for i in range(distinct)
    ] * 3
    df = spark.createDataFrame(
        [(1, f"n6/{i}", 2020, p) for i, p in enumerate(points)], PROFILE_SCHEMA
    )
    assignments = {
        (row.profile[-1], row.cluster_no) for row in cluster_profiles(df).collect()
    }
    labels = [label for _, label in sorted(assignments)]
    assert len(labels) == distinct and labels == sorted(labels)
    assert set(labels) == set(range(1, min(distinct, 4) + 1))


def test_forecasts_of_edge_case_series_are_valid_percentages(spark):
    series = [
        [0] * 5,
        [-3] * 5,
        [50, 70, 90, 99, 1],
        ["1e308", "1e-308"] * 3,
        [1, 2, 3, 4],
    ]
    cells = [
        make_cell(1 + 1999 * i, FOCUS, amount, SHARE, table_id=table_id)
        for table_id, amounts in enumerate(series)
        for i, amount in enumerate(amounts)
    ]
    predicted = [
        row.predicted for row in forecast_shares(make_readings(spark, cells)).collect()
    ]
    assert len(predicted) == 4 and all(0 <= value <= 100 for value in predicted)


def test_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    rng = random.Random(5)
    cells = [
        make_cell(i // 20_000, FOCUS, 1, place=f"n6/{i % 20_000}")
        for i in range(60_000)
    ]
    cells += [
        make_cell(2020, FOCUS, 1, table_id=2, d5c=code) for code in (None, "", "1")
    ]
    estimates_df = audit.estimate_cardinality(table(spark, "cube_cells", cells))
    large, small = sorted(estimates_df.collect())
    assert tuple(small) == (2, 3, 1, 2)
    assert tuple(large) == (
        1,
        60_000,
        pytest.approx(20_000, 0.05),
        pytest.approx(60_000, 0.05),
    )
    duplicated_df = table(
        spark, "cube_cells", rng.sample(cells, len(cells)) + cells[:999]
    )
    assert sorted(audit.estimate_cardinality(duplicated_df).collect())[0][1:] == (
        60_999,
        *large[2:],
    )
