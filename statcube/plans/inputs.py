"""Input loaders shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from statcube.operators.cube import to_readings
from statcube.sources.tables import read_table


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored cube and parse its rows into readings."""
    return to_readings(read_table(spark, folder, "cube_cells"))
