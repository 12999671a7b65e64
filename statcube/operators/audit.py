"""Data profiling and data quality checks for the stored cube."""

from pyspark.sql import DataFrame

from statcube.functions.numbers import SUPPRESSION_MARKERS, parse_amount, parse_year
from statcube.functions.sql import literal, named_columns
from statcube.functions.text import normalize_label
from statcube.operators.cube import CELL_CODES, to_readings
from statcube.spec import SERIES_YEAR_KEY

# A sketch of 2**13 hashes is exact up to that many distinct values, with a 1.1% error above that.
_SKETCH_BITS = 13


def profile_value_quality(cube: DataFrame) -> DataFrame:
    """Count rows by table and value kind: ``number``, suppression marker, ``empty`` or ``junk``."""
    marker_cases = " ".join(
        f"WHEN {literal(marker)} THEN {literal(marker)}"
        for marker in SUPPRESSION_MARKERS
    )
    normalized_value = normalize_label("coalesce(v, '')")
    value_kind = f"nvl2(amount, 'number', CASE {normalized_value} WHEN '' THEN 'empty' {marker_cases} ELSE 'junk' END)"
    values = cube.selectExpr(
        "tabela_id AS table_id", "v", f"{parse_amount('v')} AS amount"
    )
    return values.groupBy("table_id", *named_columns(value_kind=value_kind)).agg(
        *named_columns(
            row_count="count(*)", min_amount="min(amount)", max_amount="max(amount)"
        )
    )


def find_cell_conflicts(cube: DataFrame) -> DataFrame:
    """Find observations with conflicting readings, where deduplication discards a different amount.

    ``further_dimensions`` is true if the readings differ in a dimension after the category, which
    makes them different cells rather than revisions.
    """
    extra_dimensions = [f"d{i}c" for i in range(5, 10)]
    key_cols = [*SERIES_YEAR_KEY, "measure_name", "category"]
    # Compare the codes by hash so that the aggregation buffer has a fixed width.
    codes_sql = ", ".join(f"coalesce({name}, '')" for name in extra_dimensions)
    readings = to_readings(cube, keep=[f"xxhash64({codes_sql}) AS codes"])
    per_amount = (
        readings.fillna("", ["measure_name", "category"])
        .groupBy(*key_cols, "amount")
        .agg(
            *named_columns(
                copies="count(*)",
                row_ord="min(row_ord)",
                low="min(codes)",
                high="max(codes)",
            )
        )
    )
    per_cell = per_amount.groupBy(*key_cols).agg(
        *named_columns(
            copies="sum(copies)",
            amount_count="count(*)",
            kept_row_ord="min(row_ord)",
            kept_amount="min_by(amount, row_ord)",
            min_amount="min(amount)",
            max_amount="max(amount)",
            further_dimensions="min(low) <> max(high)",
        )
    )
    return per_cell.filter("amount_count > 1")


def summarize_coverage(cube: DataFrame) -> DataFrame:
    """Roll up row, table and territory counts and years by source, subject and territory level.

    ``grain`` is the number of active grouping columns; rolled-up columns contain ``*``. The cube is
    pre-aggregated to one row per series, so the rollup and distinct counts expand only those rows.
    """
    rollup_cols = ["pesquisa", "assunto", "nc"]
    parsed = cube.fillna("", [*rollup_cols, "d1c"]).selectExpr(
        "*", f"{parse_amount('v')} AS amount", f"{parse_year('d2n')} AS year"
    )
    series = parsed.groupBy(*rollup_cols, "tabela_id", "d1c").agg(
        *named_columns(
            cells="count(*)", numbers="count(amount)", low="min(year)", high="max(year)"
        )
    )
    metrics = {
        "row_count": "sum(cells)",
        "numeric_rows": "sum(numbers)",
        "table_count": "count(DISTINCT tabela_id)",
        "territory_count": "count(DISTINCT level, d1c)",
        "first_year": "min(low)",
        "latest_year": "max(high)",
    }
    grain = f"{len(rollup_cols)} - bit_count(grouping_id())"
    grouped = series.selectExpr("*", "nc AS level").rollup(*rollup_cols)
    totals = grouped.agg(*named_columns(grain=grain, **metrics))
    return totals.select("grain", *rollup_cols, *metrics).fillna("*", rollup_cols)


def estimate_cardinality(cube: DataFrame) -> DataFrame:
    """Return each table's row count and approximate distinct counts of territories and cells.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    estimate_template = (
        f"theta_sketch_estimate(theta_sketch_agg(xxhash64({{}}), {_SKETCH_BITS}))"
    )
    return cube.groupBy(*named_columns(table_id="tabela_id")).agg(
        *named_columns(
            row_count="count(*)",
            territory_estimate=estimate_template.format(
                "coalesce(nc, ''), coalesce(d1c, '')"
            ),
            cell_estimate=estimate_template.format(CELL_CODES),
        )
    )
