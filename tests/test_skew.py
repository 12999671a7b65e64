"""Tests that splitting hot keys changes the query plan but not the results."""

from itertools import groupby

import pytest

from statcube.operators import joins
from statcube.operators.skew import KeyLoad, with_row_numbers, salted_join
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: half share one key, a quarter have a null key, most values are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 50 END AS key"
    return spark.range(2000).selectExpr(
        "id", key_expr, "IF(id % 701 < 3, id, NULL) AS value"
    )


def test_uniform_keys_are_not_reported_as_skewed(spark, hot_keys):
    assert KeyLoad.measure(spark.range(50_000), ["id"]).is_even
    assert KeyLoad.measure(spark.range(0), ["id"]).is_even


def test_hot_key_gets_more_splits_than_its_share_of_tasks(lopsided, hot_keys):
    assert max(KeyLoad.measure(lopsided, ["key"]).pieces) >= 8


def test_range_partitioned_scan_matches_sequential_scan(lopsided, hot_keys):
    expected = []
    sorted_rows = sorted(
        collect_rows(lopsided), key=lambda row: (str(row["key"]), row["id"])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row["key"]):
        rows, prev_non_null = list(group), None
        values = [row["value"] for row in rows]
        last_non_null = next(
            (value for value in reversed(values) if value is not None), None
        )
        for pos, row in enumerate(rows, start=1):
            window_values = {
                "earlier": prev_non_null,
                "following": [*values, None][pos],
                "final": last_non_null,
            }
            expected.append(row | {"pos": pos, "group_size": len(rows)} | window_values)
            prev_non_null = prev_non_null if row["value"] is None else row["value"]
    assert_same_rows(
        with_row_numbers(lopsided, ["key"], ["id"], carry="value"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, hot_keys, how):
    right_df = spark.range(40).selectExpr("int(id % 20) AS key", "id AS partner")
    salted_df = salted_join(lopsided, right_df, ["key"], "id", how)
    assert_same_rows(salted_df, lopsided.join(right_df, "key", how))


def test_salted_join_rejects_unsupported_join_type(lopsided):
    with pytest.raises(ValueError, match="full"):
        salted_join(lopsided, lopsided, ["key"], "id", "full")


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_broadcasts_only_when_row_count_is_within_limit(
    spark, monkeypatch, capsys, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    large_df = spark.range(100)
    small_df = spark.range(3).selectExpr("int(id) AS id")
    large_df.join(joins.broadcast_if_small(small_df), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    assert joins.prefilter_by_keys(large_df, small_df, ["id"]).count() == (
        3 if broadcast else 100
    )
