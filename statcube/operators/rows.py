"""Deduplication to one row per key.

These operators use aggregations rather than window functions: with map-side partial aggregation,
even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_cols`` values for each key."""
    return _select_row_per_key(df, key_cols, order_cols, "min_by")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_cols`` values for each key."""
    return _select_row_per_key(df, key_cols, order_cols, "max_by")


def _select_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols_sql = ", ".join(
        f"`{name}`" for name in df.columns if name not in key_cols
    )
    agg_expr = expr(
        f"{agg_func}(struct({value_cols_sql}), struct({', '.join(order_cols)})) AS picked"
    )
    return df.groupBy(*key_cols).agg(agg_expr).select(*key_cols, "picked.*")
