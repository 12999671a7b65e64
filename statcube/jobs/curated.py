"""Export selected categories of the curated tables as workbooks and a JSON summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statcube.functions.sql import named_columns
from statcube.functions.text import sheet_name
from statcube.jobs.export import download_series, write_export
from statcube.jobs.workbooks import write_aliased_workbooks
from statcube.operators.cube import to_readings
from statcube.operators.indicators import summary_document
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.manifest import request_manifest_sliced
from statcube.sources.releases import find_latest_release, new_release, open_release
from statcube.sources.service import Service
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, SOURCE_LABEL, CubeSpec


class IncompleteExportError(RuntimeError):
    """A curated table could not be downloaded, so nothing was published."""


def export_curated(
    service: Service,
    curated: DataFrame,
    folder: str,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    source: str = SOURCE_LABEL,
    strict: bool = True,
    territories: DataFrame | None = None,
) -> DataFrame:
    """Atomically publish ``data``, ``workbooks`` and ``summary`` for the curated tables.

    ``curated`` has the ``curated_tables`` schema. If ``strict``, any failed table raises
    :class:`IncompleteExportError` and leaves the previous outputs unchanged. If ``territories`` is
    given, summaries include territory names, and tables for unlisted territories are not requested.
    Returns one row per curated table with its outcome, cell count and latest year.
    """
    spark = curated.sparkSession
    series_df = curated.selectExpr(*SERIES_KEY, "sheet_alias AS table_name", "filters")
    build_manifest = partial(request_manifest_sliced, territories=territories)
    export = download_series(service, series_df, build_manifest, source)
    if strict and (failure := export.failures().first()):
        raise IncompleteExportError(f"table {failure.table_id}: {failure.error_text}")

    with new_release(spark, folder) as release:
        cells_df = write_export(release, export).cells
        # Each curated table is fetched in a single request, so cell_no gives the source order.
        cube_df = cells_df.selectExpr(
            "* EXCEPT (territory)", "bigint(cell_no) AS row_ord"
        )
        alias_expr = sheet_name("coalesce(nullif(tabela_nome, ''), string(tabela_id))")
        write_aliased_workbooks(cube_df, f"{release.location}/workbooks", alias_expr)
        summary_df = summary_document(to_readings(cube_df), spec, source, territories)
        summary_df = release.write(summary_df, "summary", as_json=True)

    latest_year_df = summary_df.groupBy("table_id").agg(
        *named_columns(latest_year="max(latest_year)")
    )
    return export.ledger.join(
        hint_shuffle_join(latest_year_df), "table_id", "left"
    ).selectExpr(
        *SERIES_KEY, "coalesce(reason, 'ok') AS outcome", "cell_count", "latest_year"
    )


def load_summary(
    service: Service,
    curated: DataFrame,
    folder: str,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    strict: bool = True,
    territories: DataFrame | None = None,
) -> DataFrame:
    """Return the published summary, running the curated export first if none exists."""
    if not find_latest_release(curated.sparkSession, folder):
        export_curated(
            service, curated, folder, spec, strict=strict, territories=territories
        )
    return read_summary(curated.sparkSession, folder)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary from the latest release in ``folder``."""
    return open_release(spark, folder).read("summary")


def get_workbook_folder(spark: SparkSession, folder: str) -> str:
    """Return the path to the workbooks of the latest release in ``folder``."""
    return f"{open_release(spark, folder).location}/workbooks"
