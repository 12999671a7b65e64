"""Time series analyses. Years are irregularly spaced, so calculations use the actual gap length.

Every window partition and array here holds at most one row per calendar year.
"""

from pyspark.sql import DataFrame

from statcube.functions.numbers import percent_change, snap_to_zero
from statcube.functions.sql import named_columns
from statcube.operators.cube import Slice, select_non_null_amounts
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, CubeSpec

_CATEGORY_PARTITION = f"PARTITION BY {', '.join(SERIES_KEY)}, category"

# Scale factor and standard threshold of the modified z-score (Iglewicz and Hoaglin, 1993).
_MODIFIED_Z_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def period_change(readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE) -> DataFrame:
    """Compute each count's total and annualised change since the previous year with a value."""
    over_years = f"OVER ({_CATEGORY_PARTITION} ORDER BY ref_year)"
    counts = select_non_null_amounts(readings, spec, Slice("count")).selectExpr(
        "*",
        f"lag(ref_year) {over_years} AS previous_year",
        f"lag(amount) {over_years} AS previous",
    )
    annual_growth_sql = (
        "(pow(amount / previous, 1 / (ref_year - previous_year)) - 1) * 100"
    )
    change_columns = named_columns(
        change_abs="amount - previous",
        change_pct=percent_change("amount", "previous"),
        annual_pct=f"IF(previous > 0 AND amount >= 0, {annual_growth_sql}, NULL)",
    )
    return counts.select(
        *SERIES_KEY, "category", "ref_year", "amount", "previous_year", *change_columns
    )


def interpolate_gaps(readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE) -> DataFrame:
    """Return the focus band's yearly count and share, filling gaps by linear interpolation."""
    count_slice, share_slice = (
        Slice(metric, categories=[spec.focus]) for metric in ("count", "share")
    )
    over_years = (
        f"OVER (PARTITION BY {', '.join(SERIES_KEY)}, measure_name ORDER BY ref_year)"
    )
    intervals = select_non_null_amounts(
        readings, spec, count_slice, share_slice
    ).selectExpr(
        "*",
        f"coalesce(lead(ref_year) {over_years} - ref_year, 1) AS span",
        f"lead(amount) {over_years} - amount AS rise",
    )
    return intervals.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS step"
    ).selectExpr(
        *SERIES_KEY,
        f"IF({count_slice.condition(spec)}, 'count', 'share') AS metric",
        "ref_year + step AS ref_year",
        "IF(step = 0, amount, amount + rise * step / span) AS amount",
        "step > 0 AS interpolated",
    )


def share_outliers(
    readings: DataFrame,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    min_points: int = 5,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Return band shares whose absolute modified z-score in their series exceeds ``threshold``."""
    over_series = f"OVER ({_CATEGORY_PARTITION})"
    shares = (
        select_non_null_amounts(readings, spec, Slice("share", categories=spec.bands))
        .select(*SERIES_KEY, "category", "ref_year", "amount")
        .selectExpr(
            "*",
            f"median(amount) {over_series} AS median_amount",
            f"count(*) {over_series} AS points",
        )
        .filter(f"points >= {min_points:d}")
        .selectExpr(
            "*",
            f"median(abs(amount - median_amount)) {over_series} AS median_deviation",
        )
    )
    z_score_sql = (
        f"try_divide({_MODIFIED_Z_SCALE}D * (amount - median_amount), median_deviation)"
    )
    scored = shares.selectExpr("* EXCEPT (points)", f"{z_score_sql} AS z_score")
    return scored.filter(f"median_deviation >= 1e-9 AND abs(z_score) > {threshold!r}D")


def collect_focus_share_points(
    readings: DataFrame, spec: CubeSpec, min_points: int
) -> DataFrame:
    """Collect each series' non-null focus shares into a ``points`` array sorted by year.

    Series with fewer than ``min_points`` points are dropped.
    """
    shares = select_non_null_amounts(
        readings, spec, Slice("share", categories=[spec.focus])
    )
    series = shares.groupBy(*SERIES_KEY).agg(
        *named_columns(points="sort_array(collect_list(struct(ref_year, amount)))")
    )
    return series.filter(f"size(points) >= {min_points:d}")


def focus_trend_fit(readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE) -> DataFrame:
    """Fit a least-squares line to each series' focus shares and project it one year ahead."""
    dx = "(p.ref_year - mean_year)"
    dy = "(p.amount - mean_share)"
    fitted = (
        collect_focus_share_points(readings, spec, min_points=3)
        .select(
            "*",
            *named_columns(
                mean_year=_mean_sql("p.ref_year"), mean_share=_mean_sql("p.amount")
            ),
        )
        .selectExpr(
            "*",
            f"{_mean_sql(f'{dx} * p.amount')} / {_mean_sql(f'{dx} * {dx}')} AS slope",
            "element_at(points, -1).ref_year + 1 AS next_year",
        )
    )
    fit_columns = named_columns(
        point_count="size(points)",
        slope=snap_to_zero("slope", 1e-6),
        next_year="next_year",
        projected_share=snap_to_zero(
            "mean_share + slope * (next_year - mean_year)", 1e-6
        ),
        rmse=snap_to_zero(f"sqrt({_mean_sql(f'pow({dy} - slope * {dx}, 2)')})", 1e-6),
    )
    return fitted.select(*SERIES_KEY, *fit_columns)


def _mean_sql(expr: str) -> str:
    """Return SQL for the mean of ``expr`` over the elements ``p`` of the ``points`` array."""
    return f"(aggregate(points, 0D, (total, p) -> total + {expr}) / size(points))"
