"""Queries that validate, compare and model series across years and territories."""

from pyspark.sql import DataFrame, SparkSession

from statcube.operators import forecast, reconciliation, territories, time_series
from statcube.operators.clusters import cluster_profiles
from statcube.operators.neighbours import find_nearest_profiles
from statcube.operators.profiles import build_size_profiles
from statcube.operators.raking import rake_bands
from statcube.operators.recovery import recover_missing_cells
from statcube.plans.inputs import load_readings
from statcube.sources.tables import read_table


def period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each count's change since its previous published year, annualised across gaps."""
    return time_series.period_change(load_readings(spark, folder))


def gap_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the focus band's series to yearly, interpolating unpublished and suppressed years."""
    return time_series.interpolate_gaps(load_readings(spark, folder))


def share_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect shares that are outliers within their series and are likely publication errors."""
    return time_series.share_outliers(load_readings(spark, folder))


def focus_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each series' share of large households and project it one year ahead."""
    return time_series.focus_trend_fit(load_readings(spark, folder))


def share_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train a forecast on all series and evaluate it on each one's latest large-household share."""
    return forecast.forecast_shares(load_readings(spark, folder))


def total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that categories sum to their total and that shares are consistent with counts."""
    return reconciliation.total_reconciliation(load_readings(spark, folder))


def territory_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each territory's counts equal the sum over its direct children."""
    return reconciliation.territory_reconciliation(
        *_load_readings_and_territories(spark, folder)
    )


def territory_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank territories within each level by share of large households, with rank changes."""
    return territories.territory_ranking(*_load_readings_and_territories(spark, folder))


def territory_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each territory's share of large households with its parent's and the country's."""
    return territories.territory_benchmark(
        *_load_readings_and_territories(spark, folder)
    )


def territory_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the finest-grained published counts through the territory hierarchy."""
    return territories.territory_rollup(*_load_readings_and_territories(spark, folder))


def approx_share_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each band's share quantiles per level and year, over all tables and territories."""
    return territories.compute_share_quantiles(
        *_load_readings_and_territories(spark, folder)
    )


def missing_cell_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Derive missing and suppressed counts from published totals where possible."""
    return recover_missing_cells(*_load_readings_and_territories(spark, folder))


def band_raking(spark: SparkSession, folder: str) -> DataFrame:
    """Rake sibling territories' counts to match their own totals and their parent's band counts."""
    return rake_bands(*_load_readings_and_territories(spark, folder))


def similar_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Find each territory's five nearest neighbours in its table by household size distribution."""
    return find_nearest_profiles(build_size_profiles(load_readings(spark, folder)))


def size_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group all series into four clusters by household size distribution."""
    return cluster_profiles(build_size_profiles(load_readings(spark, folder)))


def _load_readings_and_territories(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load_readings(spark, folder), read_table(spark, folder, "territories")
