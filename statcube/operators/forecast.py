"""Forecast the next published share of the focus band.

Shares change by a roughly constant factor per year, with occasional publication errors. The model
takes a robust estimate of each series' growth rate, shrinks it towards the mean rate of all series,
extrapolates the last few points at that rate and predicts their median. The shrinkage weight and
the number of points are tuned by grid search, validating on the last known point of every series.
"""

from itertools import product

from pyspark.sql import DataFrame

from statcube.functions.numbers import array_median, clamp
from statcube.functions.sql import let, named_columns, struct_expr
from statcube.operators.time_series import collect_focus_share_points
from statcube.sources.storage import checkpoint
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, CubeSpec

_OWN_RATE_WEIGHTS = (0.0, 0.5, 0.75, 1.0)
_CARRIED_POINTS = (1, 3, 5)
# Annual log growth beyond this limit indicates a publication error rather than a trend.
_MAX_RATE = 0.2


def forecast_shares(readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE) -> DataFrame:
    """Hold out the latest share of each series with at least five, and predict it from the rest.

    ``baseline`` is the naive forecast, i.e. the previous share. Sums use decimals so that the
    fitted model does not depend on row order.
    """
    holdout = checkpoint(
        _hold_out_last_point(collect_focus_share_points(readings, spec, min_points=5))
    )
    global_rate = holdout.selectExpr(
        "double(avg(CAST(rate AS decimal(12, 10))))"
    ).first()[0]
    prediction = _prediction_sql(global_rate or 0.0)

    param_grid = ", ".join(
        struct_expr(own_weight=f"{weight}D", carried=str(num_points))
        for weight, num_points in product(_OWN_RATE_WEIGHTS, _CARRIED_POINTS)
    )
    abs_error = f"CAST(abs({prediction} - {clamp('actual', 0, 100)}) AS decimal(8, 5))"
    validation_errors = (
        _hold_out_last_point(holdout)
        .selectExpr("*", f"inline(array({param_grid}))")
        .groupBy("own_weight", "carried")
        .agg(*named_columns(error=f"sum({abs_error})"))
        .select("error", "own_weight", "carried")
    )
    _, best_weight, best_num_points = min(
        validation_errors.collect(), default=(0, 1.0, 1)
    )

    model_inputs = holdout.select(
        "*", *named_columns(own_weight=f"{best_weight}D", carried=str(best_num_points))
    )
    forecast_columns = named_columns(
        baseline="element_at(points, -1).amount", predicted=prediction
    )
    return model_inputs.select(*SERIES_KEY, "ref_year", "actual", *forecast_columns)


def _hold_out_last_point(series: DataFrame) -> DataFrame:
    """Hold out each series' last point and estimate the growth ``rate`` from the remaining points.

    The rate is the median over pairs of points half the series apart, which makes it robust to a
    single outlier.
    """
    half_size = "int(size(up) / 2)"
    pairwise_rates = f"""zip_with(slice(up, 1, {half_size}), slice(up, size(up) - {half_size} + 1, {half_size}),
        (a, b) -> (ln(b.amount) - ln(a.amount)) / (b.ref_year - a.ref_year))"""
    rate = let("up", "filter(points, p -> p.amount > 0)", array_median(pairwise_rates))
    return series.selectExpr(
        *SERIES_KEY,
        "element_at(points, -1).ref_year AS ref_year",
        "element_at(points, -1).amount AS actual",
        "slice(points, 1, size(points) - 1) AS points",
    ).selectExpr("*", f"{rate} AS rate")


def _prediction_sql(global_rate: float) -> str:
    global_rate_sql = f"{global_rate!r}D"
    series_rate = clamp(f"coalesce(rate, {global_rate_sql})", -_MAX_RATE, _MAX_RATE)
    blended_rate = (
        f"(own_weight * {series_rate} + (1 - own_weight) * {global_rate_sql})"
    )
    extrapolated = f"""transform(slice(reverse(points), 1, carried),
        p -> nanvl(p.amount * exp({blended_rate} * (ref_year - p.ref_year)), 0))"""
    return clamp(array_median(extrapolated), 0, 100)
