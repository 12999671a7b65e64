"""Load the stored cube into a star schema."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from statcube.operators import star
from statcube.operators.revisions import CELL_ID_COLUMNS
from statcube.sources.releases import new_release, open_release
from statcube.sources.storage import staged
from statcube.sources.tables import CUBE_COLUMNS


@dataclass(frozen=True)
class StarSchema:
    """Each cube cell is in either ``facts`` or ``quarantine``; the rest are dimension tables."""

    facts: DataFrame
    quarantine: DataFrame
    tables: DataFrame
    variables: DataFrame
    classifications: DataFrame
    categories: DataFrame

    def cells(self) -> DataFrame:
        """Return one row per cell with its ``outcome``; fact columns are null if quarantined."""
        loaded = self.facts.selectExpr(
            *CELL_ID_COLUMNS, "row_ord", "'loaded' AS outcome", *star.FACT_COLUMNS
        )
        rejected = self.quarantine.select(*CELL_ID_COLUMNS, "row_ord", "outcome")
        return loaded.unionByName(rejected, allowMissingColumns=True)


def build_star_schema(
    cube: DataFrame, descriptors: DataFrame, folder: str
) -> StarSchema:
    """Rebuild the star schema in ``folder`` from a cube and its normalised descriptors.

    All six datasets are published atomically, so facts never reference another load's dimensions.
    The quarantine keeps each cell's full cube row, so it can be reloaded after a descriptor fix.
    """
    cube = cube.select("row_ord", "harvested_at", *CUBE_COLUMNS)
    descriptors = staged(descriptors, "descriptors")
    with new_release(cube.sparkSession, folder) as release:
        tables = release.write(star.build_table_list(descriptors), "tables")
        variables = release.write(star.build_variable_list(descriptors), "variables")
        categories = release.write(star.build_category_list(descriptors), "categories")
        release.write(star.build_classification_list(descriptors), "classifications")

        cells = staged(star.resolve_cells(cube, tables, variables, categories), "cells")
        loaded = cells.filter("outcome = 'loaded'")
        rejected = cells.filter("outcome <> 'loaded'")
        release.write(
            loaded.select(*CELL_ID_COLUMNS, "row_ord", *star.FACT_COLUMNS), "facts"
        )
        release.write(
            rejected.select(*CELL_ID_COLUMNS, "outcome", "undeclared", "row.*"),
            "quarantine",
        )
    return read_star_schema(cube.sparkSession, folder)


def read_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    """Read the latest star schema published in ``folder`` by :func:`build_star_schema`."""
    release = open_release(spark, folder)
    return StarSchema(*(release.read(dataset.name) for dataset in fields(StarSchema)))
