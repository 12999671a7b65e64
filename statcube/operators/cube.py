"""Transform the raw long-format cube into typed observations, slices and pivots.

A *reading* is a parsed cube row; a cell that was harvested twice has two. An *observation* is the
first reading of a cell in source order. Operators that take readings deduplicate within their own
aggregation, which saves a shuffle, and return the same result when given observations.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from statcube.functions.numbers import finite, parse_amount, parse_year
from statcube.functions.sql import (
    index_of,
    literal,
    literal_list,
    named_columns,
    evaluate_once,
)
from statcube.operators.skew import apply_by_key
from statcube.sources.tables import CODE_COLUMNS, CUBE_COLUMNS
from statcube.spec import (
    DEFAULT_ROLES,
    HOUSEHOLD_SIZE,
    SERIES_KEY,
    SERIES_YEAR_KEY,
    CubeSpec,
    DimensionRoles,
)

# The codes that identify a cell within its table, across all nine dimensions.
CELL_CODES = ", ".join(f"coalesce({name}, '')" for name in CODE_COLUMNS)
CELL_KEY = f"concat_ws('|', {CELL_CODES})"

# Deduplication rules: SQL templates that pick one amount from the readings matching a condition.
FIRST_WINS = "min_by(amount, IF({}, row_ord, NULL))"
LATEST_WINS = "max_by(amount, IF({}, struct(harvested_at, row_ord), NULL))"


def conform_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then the cube columns; missing or null strings become ``''``."""
    source_columns = {name.lower(): f"`{name}`" for name in df.columns}
    table_id, *string_columns = CUBE_COLUMNS
    return df.selectExpr(
        *keep,
        f"try_cast({source_columns.get(table_id, 'NULL')} AS bigint) AS {table_id}",
        *(
            f"coalesce(string({source_columns.get(name, 'NULL')}), '') AS {name}"
            for name in string_columns
        ),
    )


def union_tables(dfs: Iterable[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Union cube extracts with different schemas by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, (conform_schema(df, keep) for df in dfs))


def to_readings(
    cube: DataFrame, roles: DimensionRoles = DEFAULT_ROLES, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the cube's rows, dropping those without a territory or a year.

    Labels are left unchanged, nulls included, so that filters on them are pushed down to the
    Parquet scan. ``keep`` lists additional columns or expressions to pass through.
    """
    territory_column = f"d{roles.territory}c"
    year = evaluate_once(ref_year=parse_year(f"d{roles.period}n"))
    valid_rows = cube.select("*", year).filter(
        f"ref_year IS NOT NULL AND nc <> '' AND {territory_column} <> ''"
    )
    return valid_rows.selectExpr(
        "tabela_id AS table_id",
        f"concat('n', nc, '/', {territory_column}) AS territory",
        "ref_year",
        f"d{roles.measure}n AS measure_name",
        f"d{roles.category}n AS category",
        f"{parse_amount('v')} AS amount",
        "row_ord",
        *keep,
    )


def deduplicate_readings(readings: DataFrame, **aggregates: str) -> DataFrame:
    """Keep the first reading of each cell, even if its amount is null; null labels become ``''``.

    ``aggregates`` adds columns computed over all readings of the cell. The readings are counted
    first, so that the number of rows per task stays bounded regardless of the cube's size.
    """
    labels = {
        name: expr(f"coalesce({name}, '')") for name in ("measure_name", "category")
    }
    cell_key = [*SERIES_YEAR_KEY, *labels]
    agg_columns = named_columns(
        amount="min_by(amount, row_ord)", row_ord="min(row_ord)", **aggregates
    )
    return apply_by_key(
        readings.withColumns(labels),
        cell_key,
        lambda df: df.groupBy(*cell_key).agg(*agg_columns),
    )


@dataclass(frozen=True)
class Slice:
    """A filter on the cube. Fields left at their defaults match all rows; years are inclusive."""

    metric: str | None = None
    years: tuple[int, int] | None = None
    categories: Sequence[str] | None = None
    with_total: bool = True

    def condition(self, spec: CubeSpec = HOUSEHOLD_SIZE) -> str:
        """Return the SQL predicate that selects this slice from readings or observations."""
        predicates = ["true"]
        if self.metric is not None:
            predicates.append(f"measure_name = {literal(spec.measure(self.metric))}")
        if self.years is not None:
            predicates.append("ref_year BETWEEN {:d} AND {:d}".format(*self.years))
        if self.categories is not None:
            predicates.append(
                f"category IN ({literal_list(self.categories) or 'NULL'})"
            )
        if not self.with_total:
            predicates.append(f"category IS DISTINCT FROM {literal(spec.total)}")
        return f"({' AND '.join(predicates)})"


def select_measure(
    readings: DataFrame, metric: str, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Filter to a single metric, either counts or shares."""
    return readings.filter(Slice(metric).condition(spec))


def slice_periods(readings: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Filter to a single year, or to the years from ``start`` to ``end`` inclusive."""
    return readings.filter(
        Slice(years=(start, start if end is None else end)).condition()
    )


def slice_categories(readings: DataFrame, members: Sequence[str]) -> DataFrame:
    """Filter to the listed categories."""
    return readings.filter(Slice(categories=members).condition())


def exclude_total(readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE) -> DataFrame:
    """Drop the total and keep every other category, including those not declared in the spec."""
    return readings.filter(Slice(with_total=False).condition(spec))


def filter_slices(readings: DataFrame, spec: CubeSpec, *slices: Slice) -> DataFrame:
    """Filter to the rows that match any of the slices."""
    return readings.filter(
        " OR ".join(cube_slice.condition(spec) for cube_slice in slices)
    )


def select_named_slices(
    readings: DataFrame, slices: Mapping[str, Slice], spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return the observations of several slices in one scan, with one row per matching slice."""
    slice_names = ", ".join(
        f"IF({s.condition(spec)}, {literal(name)}, NULL)" for name, s in slices.items()
    )
    labelled = deduplicate_readings(
        filter_slices(readings, spec, *slices.values())
    ).selectExpr(
        f"explode(array({slice_names})) AS slice_name",
        *SERIES_YEAR_KEY,
        "category",
        "amount",
    )
    return labelled.filter("slice_name IS NOT NULL")


def select_non_null_amounts(
    readings: DataFrame, spec: CubeSpec, *slices: Slice
) -> DataFrame:
    """Return the observations in the given slices that have a non-null amount."""
    return deduplicate_readings(filter_slices(readings, spec, *slices)).filter(
        "amount IS NOT NULL"
    )


def pivot_measures(readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE) -> DataFrame:
    """Pivot to one row per series, year and category that has a published count or share."""
    count_slice = Slice("count")
    share_slice = Slice("share")
    cells = filter_slices(readings, spec, count_slice, share_slice).withColumns(
        {
            "category": expr("coalesce(category, '')"),
            "is_count": expr(count_slice.condition(spec)),
        }
    )
    return cells.groupBy(*SERIES_YEAR_KEY, "category").agg(
        *named_columns(
            count_amount=FIRST_WINS.format("is_count"),
            share_amount=FIRST_WINS.format("NOT is_count"),
            has_count="bool_or(is_count)",
            has_share="bool_or(NOT is_count)",
        )
    )


def pair_measures(readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE) -> DataFrame:
    """Pair each count with its share; ``has_share`` distinguishes suppressed from missing."""
    return pivot_measures(readings, spec).filter("has_count").drop("has_count")


def pivot_cells(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE, dedup_rule: str = FIRST_WINS
) -> DataFrame:
    """Deduplicate and pivot readings to one wide row per series and year in a single aggregation.

    ``count_i`` and ``share_i`` hold the values of band ``i`` (zero-based), and ``total`` holds the
    total count. ``counted`` and ``shared`` are bitmasks: bit ``i`` is set if band ``i`` has a count
    or share reading respectively, even a suppressed one. Higher bits represent the other
    categories. Spark prunes any aggregates that are not selected downstream.
    """
    count_slice = Slice("count")
    share_slice = Slice("share")
    cells = filter_slices(readings, spec, count_slice, share_slice).selectExpr(
        "*",
        f"{count_slice.condition(spec)} AS is_count",
        f"coalesce({index_of('category', spec.members)}, {len(spec.members)}) AS member",
    )
    band_indices = range(len(spec.bands))
    return cells.groupBy(*SERIES_YEAR_KEY).agg(
        *named_columns(
            **{
                f"count_{i}": dedup_rule.format(f"is_count AND member = {i}")
                for i in band_indices
            },
            **{
                f"share_{i}": dedup_rule.format(f"NOT is_count AND member = {i}")
                for i in band_indices
            },
            total=dedup_rule.format(f"is_count AND member = {len(band_indices)}"),
            counted="bit_or(IF(is_count, shiftleft(1L, member), 0))",
            shared="bit_or(IF(is_count, 0, shiftleft(1L, member)))",
        )
    )


def band_columns(spec: CubeSpec, metric: str = "count") -> list[str]:
    """Return the :func:`pivot_cells` column names for a metric, in band order."""
    return [f"{metric}_{i}" for i in range(len(spec.bands))]


def compute_band_counts(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return the band and total counts for each series and year with a count for any band."""
    pivoted = pivot_cells(
        filter_slices(readings, spec, Slice("count", categories=spec.members)), spec
    )
    has_any_band = f"counted & {2 ** len(spec.bands) - 1} <> 0"
    return pivoted.filter(has_any_band).select(
        *SERIES_YEAR_KEY, *band_columns(spec), "total"
    )


def band_matrix(readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE) -> DataFrame:
    """Return one count column per household size, plus the minimum mean size.

    The mean is a minimum because the open-ended last band is valued at its lower bound.
    """
    columns_by_size = dict(enumerate(band_columns(spec), start=1))
    residents = " + ".join(
        f"{size} * {column}" for size, column in columns_by_size.items()
    )
    mean_size = finite(
        f"try_divide({residents}, {' + '.join(columns_by_size.values())})"
    )
    return compute_band_counts(readings, spec).selectExpr(
        *SERIES_YEAR_KEY,
        *(f"{column} AS size_{size}" for size, column in columns_by_size.items()),
        "total",
        f"IF(least(0, {', '.join(columns_by_size.values())}) = 0, {mean_size}, NULL) AS min_mean_size",
    )


def summarize_series_domain(
    readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Summarize the years, bands and row counts available to a dashboard for each series."""
    band_index = f"IF(has_count, {index_of('category', spec.bands)}, NULL)"
    band_labels = f"array({literal_list(spec.bands)})"
    agg_columns = named_columns(
        ref_years="sort_array(collect_set(IF(has_count, ref_year, NULL)))",
        first_year="min(IF(has_count, ref_year, NULL))",
        latest_year="max(IF(has_count, ref_year, NULL))",
        categories=f"transform(sort_array(collect_set({band_index})), i -> {band_labels}[i])",
        count_rows="count_if(has_count)",
        share_rows="count_if(has_share)",
        null_amounts="count_if(has_count AND count_amount IS NULL)"
        " + count_if(has_share AND share_amount IS NULL)",
    )
    return (
        pivot_measures(readings, spec)
        .groupBy(*SERIES_KEY)
        .agg(*agg_columns)
        .filter("count_rows > 0")
    )
