"""Queries that read, audit and maintain the stored cube."""

from pyspark.sql import DataFrame, SparkSession

from statcube.jobs import facts, refresh, workbooks
from statcube.operators import audit, cube, reports, revisions, star
from statcube.operators.cube import Slice
from statcube.operators.descriptors import describe_tables
from statcube.plans.inputs import load_readings
from statcube.sources.storage import work_folder
from statcube.sources.tables import read_table
from statcube.spec import HOUSEHOLD_SIZE

STANDARD_SLICES = {
    "default_view": Slice("count", (2016, 2025), HOUSEHOLD_SIZE.default_bands),
    "focus_shares": Slice("share", categories=[HOUSEHOLD_SIZE.focus]),
    "members_2023": Slice("count", (2023, 2023), with_total=False),
}


def cube_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations with parsed years and values, deduplicated to the first row per cell."""
    return cube.deduplicate_readings(load_readings(spark, folder))


def cube_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Select the standard slices of each series by measure, year range and category."""
    return cube.select_named_slices(load_readings(spark, folder), STANDARD_SLICES)


def measure_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each household count with its published share."""
    return cube.pair_measures(load_readings(spark, folder))


def band_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot household counts by size for each series and year, with a lower bound on mean size."""
    return cube.band_matrix(load_readings(spark, folder))


def period_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the years and bands available to the dashboard filters for each series."""
    return cube.summarize_series_domain(load_readings(spark, folder))


def number_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each observation for publication."""
    return reports.format_amounts(cube_observations(spark, folder))


def value_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the numeric, suppressed, empty and unparseable values in each table."""
    return audit.profile_value_quality(read_table(spark, folder, "cube_cells"))


def duplicate_cell_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find cells where deduplicating to the first row discards a conflicting value."""
    return audit.find_cell_conflicts(read_table(spark, folder, "cube_cells"))


def cube_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cube coverage by source, subject and territory level, with subtotals."""
    return audit.summarize_coverage(read_table(spark, folder, "cube_cells"))


def approx_cube_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct territories and cells per table, to size merges and detect duplicates."""
    return audit.estimate_cardinality(read_table(spark, folder, "cube_cells"))


def cell_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell's historical values with their validity intervals."""
    return revisions.build_revision_history(read_table(spark, folder, "cube_cells"))


def cube_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cube with one row per cell, upsert the downloaded cells and read it back."""
    table = refresh.get_cell_table(spark, work_folder(spark, "cells"))
    refresh.load_cells(table, read_table(spark, folder, "cube_cells"))
    refresh.upsert_responses(table, read_table(spark, folder, "value_replies"))
    return table.read()


def cube_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cube into a star schema and read all cells back from its facts and quarantine."""
    return _load_star_schema(spark, folder).cells()


def classification_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each table by classification, with amount, share of total, rank and change."""
    return star.build_classification_breakdown(_load_star_schema(spark, folder).facts)


def workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one workbook per cube table, then read each back and summarize its contents."""
    output_dir = work_folder(spark, "workbooks")
    workbooks.write_table_workbooks(read_table(spark, folder, "cube_cells"), output_dir)
    return workbooks.verify_table_workbooks(spark, output_dir)


def dashboard_load(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cube as workbooks and derive each series' years and bands from those files."""
    output_dir = work_folder(spark, "dashboard")
    workbooks.write_dashboard_workbooks(
        read_table(spark, folder, "cube_cells"), output_dir
    )
    return cube.summarize_series_domain(
        workbooks.read_dashboard_workbooks(spark, output_dir)
    )


def _load_star_schema(spark: SparkSession, folder: str) -> facts.StarSchema:
    descriptors = describe_tables(read_table(spark, folder, "descriptor_replies"))
    stored_cells = read_table(spark, folder, "cube_cells")
    return facts.build_star_schema(
        stored_cells, descriptors, work_folder(spark, "star")
    )
