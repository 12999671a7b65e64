"""Write and read the precomputed tables that serve dashboard selections without the cube."""

from pyspark.sql import DataFrame, SparkSession

from statcube.operators.dashboard import (
    DashboardTables,
    build_non_band_categories,
    build_series_boards,
)
from statcube.operators.reports import with_place_name
from statcube.sources.bucketed import read_bucketed, write_bucketed
from statcube.sources.releases import new_release, open_release
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, CubeSpec


def write_boards(
    readings_df: DataFrame,
    territories: DataFrame,
    folder: str,
    spec: CubeSpec = HOUSEHOLD_SIZE,
) -> DashboardTables:
    """Pre-aggregate the cube for all possible selections and publish the tables in ``folder``."""
    series_df = with_place_name(build_series_boards(readings_df, spec), territories)
    with new_release(readings_df.sparkSession, folder) as release:
        write_bucketed(release, series_df, "series", SERIES_KEY)
        write_bucketed(
            release,
            build_non_band_categories(readings_df, spec),
            "others",
            [*SERIES_KEY, "category"],
        )
    return read_boards(readings_df.sparkSession, folder, spec)


def read_boards(
    spark: SparkSession, folder: str, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DashboardTables:
    """Read the dashboard tables last published by :func:`write_boards` in any Spark session."""
    release = open_release(spark, folder)
    return DashboardTables(
        read_bucketed(release, "series"), read_bucketed(release, "others"), spec
    )
