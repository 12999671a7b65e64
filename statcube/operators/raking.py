"""Raking (iterative proportional fitting) of sibling territories' band counts to both marginals."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from statcube.functions.arrow import map_values
from statcube.functions.sql import literal_list, named_columns, struct_expr
from statcube.operators.cube import band_columns, compute_band_counts
from statcube.operators.territories import (
    build_hierarchy_links,
    explode_hierarchy_roles,
)
from statcube.spec import HOUSEHOLD_SIZE, CubeSpec

_TOLERANCE = 1e-13


def rake_bands(
    readings: DataFrame, territories: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Adjust child territories' counts to sum to their parent's bands and to their own totals.

    A parent and its children are raked only if all required counts are positive. Each group is
    collected into one row, whose size grows with the number of children, so the iterations of the
    fit need no shuffle.
    """
    band_cols = band_columns(spec)
    positive_df = compute_band_counts(readings, spec).filter(
        " AND ".join(f"{band} > 0" for band in band_cols)
    )
    roles_df = explode_hierarchy_roles(
        positive_df.join(build_hierarchy_links(territories), "territory")
    )
    counts_sql = f"array({', '.join(band_cols)})"
    child_sql = struct_expr(territory="territory", counts=counts_sql, total="total")
    parent_groups_df = roles_df.groupBy("table_id", "ref_year", "head").agg(
        *named_columns(
            parent_counts=f"max({counts_sql}) FILTER (WHERE is_head)",
            child_count="max(child_count) FILTER (WHERE is_head)",
            children=f"sort_array(collect_list({child_sql}) FILTER (WHERE NOT is_head AND total > 0))",
        )
    )
    fit_input = struct(
        *named_columns(
            counts="children.counts", rows="children.total", columns="parent_counts"
        )
    )
    fitted_df = parent_groups_df.filter("size(children) = child_count").withColumn(
        "fitted", map_values(fit_margins, fit_input, "array<array<double>>")
    )
    cells_df = fitted_df.selectExpr(
        "table_id",
        "ref_year",
        "head",
        "inline(arrays_zip(children, fitted)) AS (child, row)",
    ).selectExpr("*", "posexplode(row) AS (band, adjusted)")
    return cells_df.selectExpr(
        "table_id",
        "child.territory",
        "ref_year",
        f"array({literal_list(spec.bands)})[band] AS category",
        "head AS parent_territory",
        "child.counts[band] AS amount",
        "adjusted",
    )


def fit_margins(family: dict, max_sweeps: int = 10_000) -> list[list[float]]:
    """Proportionally fit positive ``counts`` to the ``columns`` and rescaled ``rows`` marginals.

    Plain iterative proportional fitting converges slowly when some counts are near zero, so each
    iteration is followed by a Newton step on the band scaling factors. Raises ``ArithmeticError``
    if the fit does not converge within ``max_sweeps`` iterations.
    """
    counts, row_totals, col_totals = (
        np.array(family[name]) for name in ("counts", "rows", "columns")
    )
    scale = col_totals.max()
    counts = counts / counts.max()
    row_totals = row_totals / row_totals.max()
    col_totals = col_totals / scale
    row_totals = (row_totals * (col_totals.sum() / row_totals.sum()))[:, None]
    for _ in range(max_sweeps):
        counts *= col_totals / counts.sum(axis=0)
        counts *= row_totals / counts.sum(axis=1, keepdims=True)
        col_sums = counts.sum(axis=0)
        if np.abs(col_totals / col_sums - 1).max() <= _TOLERANCE:
            return (counts * scale).tolist()
        jacobian = np.eye(len(col_sums)) - (counts / col_sums).T @ (counts / row_totals)
        step = np.linalg.lstsq(jacobian + col_totals, col_totals / col_sums - 1)[0]
        counts *= np.exp(step / max(1, np.ptp(step)))
        counts *= row_totals / counts.sum(axis=1, keepdims=True)
    raise ArithmeticError(f"no fit to the margins after {max_sweeps} sweeps: {family}")
