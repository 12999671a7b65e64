"""Series profiles: the percentage distribution of each series across bands."""

from pyspark.sql import DataFrame

from statcube.functions.numbers import finite
from statcube.operators.cube import band_columns, compute_band_counts
from statcube.operators.rows import latest_per_key
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, SERIES_YEAR_KEY, CubeSpec


def build_size_profiles(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return each series' ``profile`` for the latest year with a valid count in every band."""
    bands = band_columns(spec)
    yearly_counts = compute_band_counts(readings, spec).selectExpr(
        "*", f"{finite(' + '.join(bands))} AS whole"
    )
    valid_counts = yearly_counts.filter(
        " AND ".join(["whole > 0", *(f"{band} >= 0" for band in bands)])
    )
    percentages = ", ".join(f"{band} / whole * 100" for band in bands)
    profiles = valid_counts.selectExpr(
        *SERIES_YEAR_KEY, f"array({percentages}) AS profile"
    )
    return latest_per_key(profiles, SERIES_KEY, ["ref_year"])
