"""Export every catalog table into one long-format cube, in a single run or in batches."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from statcube.functions.sql import named_columns
from statcube.jobs.catalog import load_catalog
from statcube.operators import harvest
from statcube.operators.catalog import BASE_URL, limit_catalog
from statcube.operators.descriptors import describe_tables
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.manifest import request_manifest, build_series_requests
from statcube.operators.replies import REQUEST_KEY, decode_requests
from statcube.sources.releases import Release, new_release, open_release
from statcube.sources.service import Service
from statcube.sources.storage import (
    checkpoint,
    list_complete_versions,
    create_empty_df,
    publish_parquet,
    staged,
    next_version,
)
from statcube.sources.tables import CUBE_SCHEMA
from statcube.spec import COUNTRY_TERRITORY, SERIES_KEY, SOURCE_LABEL

CATALOG_FILENAME = "catalog.json"
DATA_SCHEMA = f"territory string, chunk_no int, cell_no int, {CUBE_SCHEMA}"

_LINEAGE_COLUMNS = (
    "table_name",
    "nome",
    "assunto",
    "pesquisa",
    "periodo_disponibilidade",
)
_REQUEST_METADATA_COLUMNS = [*REQUEST_KEY, "skip_reason", *_LINEAGE_COLUMNS]


@dataclass(frozen=True)
class ExportScope:
    """The tables and territories to export.

    Every table, or the first ``limit`` tables, is requested for all ``territories`` and for its
    matching rows in ``extra_series`` (``table_id``, ``territory``). ``source`` labels the exported
    rows, and ``base_url`` is used to resolve the catalog's relative links.
    """

    territories: Sequence[str] = (COUNTRY_TERRITORY,)
    extra_series: DataFrame | None = None
    limit: int | None = None
    refresh_catalog: bool = False
    source: str = SOURCE_LABEL
    base_url: str = BASE_URL


@dataclass(frozen=True)
class Export:
    """The exported ``cells``, and a ``ledger`` with one row per requested table and territory.

    ``counted`` holds the ledger totals if they were collected at write time.
    """

    cells: DataFrame
    ledger: DataFrame
    counted: dict[str, int] | None = None

    def replaced_series(self) -> DataFrame:
        """Return the keys of successfully exported series, including those with no cells."""
        return self.ledger.filter("reason IS NULL").select(*SERIES_KEY)

    def failures(self) -> DataFrame:
        """Return the discarded series, each with its first failure reason."""
        return harvest.build_failure_log(self.ledger)

    def report(self) -> DataFrame:
        """Return the counts of requested, exported and failed tables per territory."""
        return harvest.build_run_report(self.ledger)

    def totals(self) -> dict[str, int]:
        """Return the report's counts aggregated over all territories."""
        return (
            self.counted
            or self.ledger.select(named_columns(**harvest.LEDGER_TOTALS))
            .first()
            .asDict()
        )


class CountMismatchError(RuntimeError):
    """The number of cells written does not match the ledger, so nothing was published."""


def download_series(
    service: Service,
    series: DataFrame,
    plan_requests: Callable[[DataFrame], DataFrame] = request_manifest,
    source: str = SOURCE_LABEL,
) -> Export:
    """Describe, plan, fetch, validate and decode ``series`` (table id, table name, territory)."""
    descriptors = describe_tables(service.descriptor_replies(series))
    requests = checkpoint(
        plan_requests(series.join(hint_shuffle_join(descriptors), "table_id", "left"))
    )
    responses = service.value_replies(requests.filter("skip_reason IS NULL"))
    decoded = staged(
        decode_requests(requests.select(_REQUEST_METADATA_COLUMNS), responses),
        "decoded",
    )
    ledger = checkpoint(
        harvest.build_series_ledger(decoded.filter("cell_no IS NULL OR cell_no = 1"))
    )
    return Export(harvest.select_harvested_cells(decoded, ledger, source), ledger)


def write_export(release: Release, export: Export) -> Export:
    """Write ``data`` and ``ledger`` to a release and reconcile their write-time cell counts."""
    release.write(export.cells, "data")
    release.write(export.ledger, "ledger", **harvest.LEDGER_TOTALS)
    written = release.facts["data"]["rows"]
    expected = release.facts["ledger"]["cells_exported"]
    if written != expected:
        raise CountMismatchError(
            f"{written} cells were written, but the ledger has {expected}"
        )
    return _read_release_export(release)


def read_export(spark: SparkSession, folder: str) -> Export:
    """Read the latest export published in ``folder``."""
    return _read_release_export(open_release(spark, folder))


def export_tables(
    spark: SparkSession, service: Service, folder: str, scope: ExportScope
) -> Export:
    """Overwrite ``catalog``, ``data``, ``ledger``, ``failures`` and ``report`` in a single release.

    The full catalog is cached next to the releases as ``catalog.json`` and reused by later runs.
    """
    tables = _load_tables_in_scope(spark, service, folder, scope)
    series = build_series_requests(tables, scope.territories, scope.extra_series)
    downloaded = download_series(service, series, source=scope.source)
    with new_release(spark, folder) as release:
        export = write_export(release, downloaded)
        release.write(tables, "catalog")
        release.write(export.failures(), "failures")
        release.write(export.report(), "report", as_json=True)
    return export


def export_in_batches(
    spark: SparkSession,
    service: Service,
    folder: str,
    scope: ExportScope,
    batches: int = 10,
    stop_after: int | None = None,
) -> Export:
    """Run an export that can be interrupted at any point and resumed on the same ``folder``.

    Pending tables are split into ``batches`` id ranges. Each batch writes its cells and then its
    ledger, and only batches with a complete ledger are read, so each table is committed exactly
    once and partial writes are never visible. ``stop_after`` ends the run after that many batches.
    The ledger's ``run_no`` identifies the run that completed each series.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    tables = _load_tables_in_scope(spark, service, folder, scope)
    completed = read_batches(spark, folder).ledger
    run_no = (completed.agg(F.max("run_no")).first()[0] or 0) + 1
    series = build_series_requests(tables, scope.territories, scope.extra_series)
    pending = checkpoint(
        series.join(hint_shuffle_join(completed), list(SERIES_KEY), "anti")
    )
    for min_id, max_id in _split_id_ranges(pending, batches)[:stop_after]:
        export = download_series(
            service,
            pending.filter(col("table_id").between(min_id, max_id)),
            source=scope.source,
        )
        batch_path = (
            f"{folder}/batches/version={next_version(spark, f'{folder}/batches')}"
        )
        publish_parquet(export.cells, f"{batch_path}/data")
        publish_parquet(
            export.ledger.withColumn("run_no", lit(run_no)), f"{batch_path}/ledger"
        )
    return read_batches(spark, folder)


def read_batches(spark: SparkSession, folder: str) -> Export:
    """Read all batches completed by :func:`export_in_batches` in ``folder`` as one export."""
    return _read_versions(
        spark, folder, list_complete_versions(spark, f"{folder}/batches", "ledger")
    )


def read_exports_by_batch(spark: SparkSession, folder: str) -> dict[str, Export]:
    """Read each completed batch as a separate export, keyed by a globally unique batch id."""
    versions = list_complete_versions(spark, f"{folder}/batches", "ledger")
    batches = (_read_versions(spark, folder, [version]) for version in versions)
    # The ids are unique because Spark includes a random id in every output file name.
    return {
        uuid.uuid5(uuid.NAMESPACE_URL, min(b.ledger.inputFiles())).hex: b
        for b in batches
    }


def _read_release_export(release: Release) -> Export:
    totals = {name: release.facts["ledger"][name] for name in harvest.LEDGER_TOTALS}
    return Export(release.read("data"), release.read("ledger"), totals)


def _read_versions(spark: SparkSession, folder: str, versions: list[int]) -> Export:
    def read_dataset(name: str, schema: str) -> DataFrame:
        paths = [f"{folder}/batches/version={version}/{name}" for version in versions]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    return Export(
        read_dataset("data", DATA_SCHEMA),
        read_dataset("ledger", f"{harvest.LEDGER_SCHEMA}, run_no int"),
    )


def _load_tables_in_scope(
    spark: SparkSession, service: Service, folder: str, scope: ExportScope
) -> DataFrame:
    catalog_path = f"{folder}/{CATALOG_FILENAME}"
    catalog = load_catalog(
        spark, service, catalog_path, scope.refresh_catalog, scope.base_url
    )
    return limit_catalog(catalog.tables, scope.limit)


def _split_id_ranges(series: DataFrame, max_ranges: int) -> list[tuple[int, int]]:
    """Split all table ids into at most ``max_ranges`` contiguous ranges with similar table counts."""
    quantiles = ", ".join(f"{i / max_ranges}D" for i in range(1, max_ranges + 1))
    table_ids = series.select("table_id").distinct()
    min_id, max_id, split_points = table_ids.selectExpr(
        "min(table_id)",
        "max(table_id)",
        f"percentile_approx(table_id, array({quantiles}))",
    ).first()
    if min_id is None:
        return []
    upper_bounds = sorted(
        {point for point in split_points[:-1] if min_id <= point < max_id} | {max_id}
    )
    return [
        (prev_end + 1, end) for prev_end, end in pairwise([min_id - 1, *upper_bounds])
    ]
