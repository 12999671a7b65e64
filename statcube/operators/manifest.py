"""Build download request manifests from table descriptors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from statcube.functions.sql import literal_list, named_columns
from statcube.operators.joins import broadcast_if_small, hint_shuffle_join
from statcube.operators.skew import salted_join
from statcube.sources.storage import checkpoint
from statcube.spec import COUNTRY_TERRITORY, SERIES_KEY

# Approximate maximum number of cells the service returns per request.
TARGET_CELLS = 100_000

_PERIODS = "IF(size(periodos) = 0, array('all'), periodos.codigo)"


def build_series_requests(
    tables: DataFrame,
    territories: Sequence[str] = (COUNTRY_TERRITORY,),
    also: DataFrame | None = None,
) -> DataFrame:
    """Pair each table with all ``territories`` and with its table-specific ones in ``also``."""
    common = (
        f"array_distinct(CAST(array({literal_list(territories)}) AS array<string>))"
    )
    if also is None:
        return tables.selectExpr("*", f"explode({common}) AS territory")
    table_territories = also.selectExpr(
        "table_id", f"explode(array_append({common}, territory)) AS own"
    )
    return tables.join(
        hint_shuffle_join(table_territories.distinct()), "table_id", "left"
    ).selectExpr(
        "* EXCEPT (own)", f"explode(nvl2(own, array(own), {common})) AS territory"
    )


def estimate_cell_counts(descriptors: DataFrame) -> DataFrame:
    """Add ``periods``, ``period_cells`` and ``table_cells``; counts are null on bigint overflow."""
    period_cells = """aggregate(classificacoes, bigint(greatest(size(variaveis), 1)),
        (cells, c) -> try_multiply(cells, greatest(size(c.categorias), 1)))"""
    estimates = descriptors.select(
        "*", *named_columns(periods=_PERIODS, period_cells=period_cells)
    )
    return estimates.selectExpr(
        "*", "try_multiply(period_cells, array_size(periods)) AS table_cells"
    )


def request_manifest(series: DataFrame, target_cells: int = TARGET_CELLS) -> DataFrame:
    """Split each series, joined with its descriptor, by period into requests near the target size.

    A single period is never split, so a request can be ``over_target``. A series without a
    descriptor yields one row with a null ``chunk_no`` and a ``skip_reason``. The descriptor's text
    columns are passed through.
    """
    num_chunks = (
        f"coalesce((table_cells - 1) div {target_cells:d} + 1, array_size(periods))"
    )
    estimates = estimate_cell_counts(series).selectExpr(
        "*", f"int((array_size(periods) - 1) div {num_chunks} + 1) AS step"
    )
    chunks = "transform(sequence(1, array_size(periods), step), at -> slice(periods, at, step))"
    requests = estimates.selectExpr(
        "*", f"posexplode_outer({chunks}) AS (chunk_no, chunk)"
    ).selectExpr(
        "*",
        "false AS sliced",
        f"{_request_path_sql('chunk')} AS request_path",
        "try_multiply(period_cells, array_size(chunk)) AS estimated_cells",
    )
    return requests.selectExpr(
        "* EXCEPT (variaveis, classificacoes, periodos, periods, period_cells, step, chunk)",
        f"coalesce(estimated_cells > {target_cells:d}, true) AS over_target",
        "IF(chunk_no IS NULL, 'no_descriptor', NULL) AS skip_reason",
    )


def request_manifest_sliced(
    series: DataFrame, territories: DataFrame | None = None
) -> DataFrame:
    """Build one request per series, joined with its descriptor, for the categories in ``filters``.

    A filter without categories would select nothing and is flagged by ``empty_selector``. Requests
    that the service would reject get a ``skip_reason``: a missing descriptor, a territory that is
    not in ``territories`` (if provided), or an empty selector.
    """
    if territories is None:
        series = series.selectExpr("*", "true AS is_known")
    else:
        known_territories = territories.selectExpr(
            "territory", "true AS is_known"
        ).distinct()
        series = series.join(
            broadcast_if_small(known_territories, counted_as=territories),
            "territory",
            "left",
        )
    skip_reason = """CASE WHEN periodos IS NULL THEN 'no_descriptor'
        WHEN is_known IS NULL THEN 'unknown_territory'
        WHEN empty_selector THEN 'empty_selector' END"""
    first_filter = "get(filter(filters, f -> f.classification_id = c.id), 0)"
    category_ids = "array_join(CAST(f.category_ids AS array<string>), ',')"
    selectors = f"""transform(
        transform(classificacoes, c -> {first_filter}),
        f -> IF(f IS NULL, 'all', coalesce({category_ids}, '')))"""
    return series.selectExpr("*", f"{selectors} AS selectors").selectExpr(
        "* EXCEPT (variaveis, classificacoes, periodos, filters, selectors, is_known)",
        "IF(periodos IS NULL, NULL, 0) AS chunk_no",
        "true AS sliced",
        f"{_request_path_sql(_PERIODS, 'selectors[i]')} AS request_path",
        "array_contains(selectors, '') AS empty_selector",
        f"{skip_reason} AS skip_reason",
    )


def plan_refresh(cube: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Build one incremental request per stored series for the descriptor periods it is missing.

    The cube is first aggregated to one row per series with the set of its period codes.
    """
    stored_series = (
        cube.filter("nc <> '' AND d1c <> ''")
        .groupBy(
            *named_columns(table_id="tabela_id", territory="concat('n', nc, '/', d1c)")
        )
        .agg(
            *named_columns(
                held="collect_set(d2c)", last_harvested_at="max(harvested_at)"
            )
        )
    )
    table_metadata = checkpoint(
        descriptors.select("table_id", "periodos", "classificacoes")
    )
    series = salted_join(
        checkpoint(stored_series), table_metadata, ["table_id"], "territory"
    )
    with_new_periods = series.selectExpr(
        "*", "array_except(periodos.codigo, held) AS new_periods"
    )
    return with_new_periods.filter("size(new_periods) > 0").selectExpr(
        *SERIES_KEY,
        "new_periods",
        f"{_request_path_sql('new_periods')} AS request_path",
        "last_harvested_at",
    )


def _request_path_sql(periods: str, selector: str = "'all'") -> str:
    """Return SQL for the request path; ``selector`` picks the categories of classification ``i``."""
    classifications = (
        f"transform(classificacoes, (c, i) -> concat('/c', c.id, '/', {selector}))"
    )
    return f"""concat('t/', table_id, '/', territory, '/p/', array_join({periods}, ','),
        '/v/allxp', array_join({classifications}, ''))"""
