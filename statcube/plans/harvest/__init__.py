"""Queries that harvest tables from the statistics service or replay its recorded responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statcube.jobs import curated, export, refresh
from statcube.jobs.catalog import load_catalog, refresh_catalog
from statcube.jobs.error_log import write_error_log
from statcube.jobs.recording import record_harvest
from statcube.operators import (
    attempts,
    catalog,
    cube,
    descriptors,
    harvest,
    manifest,
    replies,
    structure,
)
from statcube.operators.joins import hint_shuffle_join
from statcube.sources.journal import RetryPolicy
from statcube.sources.service import (
    Endpoints,
    Fetch,
    LiveService,
    RecordedService,
    http_connection,
)
from statcube.sources.storage import checkpoint, work_folder
from statcube.sources.tables import read_table
from statcube.spec import SERIES_KEY

TRIAL_TABLE_LIMIT = 10
HARVESTED_HOST = "https://servico.example"


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored table catalog from the fetched pages and read it back."""
    location = work_folder(spark, "catalog")
    return refresh_catalog(spark, RecordedService(spark, folder), location).tables


def catalog_cached_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables for a trial run, read from the catalog cached by an earlier call."""
    service = RecordedService(spark, folder)
    location = work_folder(spark, "catalog")
    load_catalog(spark, service, location)
    cached_catalog = load_catalog(spark, service, location)
    trial_tables = catalog.limit_catalog(cached_catalog.tables, TRIAL_TABLE_LIMIT)
    # A top-k result is a single sorted partition, so the generated IDs are consecutive ranks.
    return trial_tables.selectExpr(
        "int(monotonically_increasing_id()) + 1 AS pos",
        "*",
        f"{cached_catalog.report()['count']}L AS catalog_size",
    )


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables added, removed or renamed by a catalog refresh."""
    return catalog.catalog_changes(read_table(spark, folder, "catalog_pages"))


def descriptor_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each table's descriptor response and the endpoint that returned it, if any."""
    return descriptors.resolve_descriptors(
        read_table(spark, folder, "descriptor_replies")
    )


def descriptor_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each table's descriptor to a typed, nested schema, regardless of source format."""
    return descriptors.normalize_descriptors(descriptor_resolve(spark, folder))


def category_code_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build a code list of all categories, flagging name conflicts between tables."""
    return descriptors.build_category_code_list(descriptor_normalize(spark, folder))


def table_structure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each descriptor's changes to its table's structure, with affected row counts."""
    changes = structure.detect_structure_changes(
        read_table(spark, folder, "descriptor_replies")
    )
    return structure.with_stored_row_counts(
        changes, read_table(spark, folder, "cube_cells")
    )


def cell_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each table's cells per territory from its descriptor, to size a harvest upfront."""
    estimates = manifest.estimate_cell_counts(descriptor_normalize(spark, folder))
    return estimates.selectExpr(
        "table_id",
        "periodo_disponibilidade",
        "size(periods) AS period_count",
        "table_cells",
    )


def request_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build download requests for each table with a descriptor, chunked by period to limit size."""
    requests = _build_manifest(spark, folder, descriptor_normalize(spark, folder))
    return requests.select(
        *SERIES_KEY,
        "chunk_no",
        "request_path",
        "table_cells",
        "estimated_cells",
        "over_target",
    )


def request_manifest_sliced(spark: SparkSession, folder: str) -> DataFrame:
    """Build one request per curated table, restricted to its selected categories."""
    tables = read_table(spark, folder, "curated_tables")
    series = tables.join(
        hint_shuffle_join(descriptor_normalize(spark, folder)), "table_id"
    )
    requests = manifest.request_manifest_sliced(series)
    return requests.select(*SERIES_KEY, "request_path", "empty_selector")


def refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan an incremental harvest that requests only the periods missing from the stored cube."""
    stored_cells = read_table(spark, folder, "cube_cells")
    return manifest.plan_refresh(stored_cells, descriptor_normalize(spark, folder))


def values_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each planned request."""
    results = _load_request_results(spark, folder, descriptor_normalize(spark, folder))
    return results.select(
        *SERIES_KEY,
        "chunk_no",
        "outcome",
        "reply_id",
        "http_status",
        "attempts",
        "cell_count",
    )


def values_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all usable value responses into cells with the service's fixed schema."""
    return replies.decode_cells(read_table(spark, folder, "value_replies"))


def union_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Union stored and downloaded cells into one long-format table, tagging each row's origin."""
    stored_cells = read_table(spark, folder, "cube_cells").withColumn(
        "origin", lit("stored")
    )
    downloaded_cells = values_decode(spark, folder).selectExpr(
        "table_id AS tabela_id", "'downloaded' AS origin", "*"
    )
    return cube.union_tables([stored_cells, downloaded_cells], keep=["origin"])


def payload_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields the service returns per table, including those dropped by decoding."""
    return replies.profile_field_drift(read_table(spark, folder, "value_replies"))


def harvest_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check successful requests against descriptors for missing, duplicate and undeclared cells."""
    descriptors_df = checkpoint(descriptor_normalize(spark, folder))
    responses = read_table(spark, folder, "value_replies").filter("NOT sliced")
    return replies.check_completeness(
        _load_request_results(spark, folder, descriptors_df), responses, descriptors_df
    )


def export_failure_log(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables a full export would discard per territory, with the first failure reason."""
    return harvest.build_failure_log(_build_dry_run_ledger(spark, folder))


def harvest_error_log(
    spark: SparkSession, folder: str, host: str = HARVESTED_HOST
) -> DataFrame:
    """Log failed fetches from all stages, with the underlying error and whether a retry worked."""
    fetches = RecordedService(spark, folder).fetches()
    return write_error_log(fetches, host, work_folder(spark, "errors")).errors


def harvest_request_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize requests that failed at least once, with attempts and any unresolved error."""
    history = attempts.build_fetch_history(*RecordedService(spark, folder).fetches())
    return attempts.summarize_failed_requests(history)


def export_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requested, exported and failed tables per territory for a full export."""
    return harvest.build_run_report(_build_dry_run_ledger(spark, folder))


def export_all(spark: SparkSession, folder: str) -> DataFrame:
    """Export every catalog table into one long-format cube and read its cells back."""
    return export.export_tables(spark, *_prepare_recorded_export(spark, folder)).cells


def export_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a full export halfway, resume it, and report which run completed each table."""
    service, output_dir, scope = _prepare_recorded_export(spark, folder)
    export.export_in_batches(spark, service, output_dir, scope, batches=2, stop_after=1)
    ledger = export.export_in_batches(
        spark, service, output_dir, scope, batches=1
    ).ledger
    return ledger.selectExpr(
        *SERIES_KEY,
        "nvl2(reason, 'failed', 'exported') AS outcome",
        "cell_count",
        "run_no",
    )


def export_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Export the curated tables as workbooks with a summary, and report on each table."""
    return _run_curated_job(curated.export_curated, spark, folder)


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the curated tables' published summary, exporting first since it does not exist yet."""
    return _run_curated_job(curated.load_summary, spark, folder)


def cube_replace_series(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite newly exported series in the stored cube and report row counts before and after."""
    table = refresh.get_series_table(spark, work_folder(spark, "cube"))
    refresh.load_series(table, read_table(spark, folder, "cube_cells"))
    export_result = export.export_tables(
        spark, *_prepare_recorded_export(spark, folder)
    )
    return refresh.replace_series(table, export_result)


def refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the indicators that publishing a new export would add, withdraw, revise or rebase."""
    export_result = export.export_tables(
        spark, *_prepare_recorded_export(spark, folder)
    )
    stored_cells = read_table(spark, folder, "cube_cells")
    return refresh.report_impact(
        stored_cells, export_result, work_folder(spark, "impact")
    )


def harvest_live(
    spark: SparkSession,
    folder: str,
    endpoints: Endpoints | None = None,
    connect: Callable[[], Fetch] = http_connection,
    backoff: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Re-download the known catalog pages and their tables, returning one row per attempt."""
    urls = read_table(spark, folder, "catalog_pages")
    recording_dir = work_folder(spark, "replies")
    service = LiveService(
        urls, recording_dir, endpoints or Endpoints(), connect, backoff=backoff
    )
    return record_harvest(
        service,
        read_table(spark, folder, "curated_tables"),
        read_table(spark, folder, "territories"),
    )


def _run_curated_job(
    job: Callable[..., DataFrame], spark: SparkSession, folder: str
) -> DataFrame:
    service = RecordedService(spark, folder)
    tables = read_table(spark, folder, "curated_tables")
    territories = read_table(spark, folder, "territories")
    return job(
        service,
        tables,
        work_folder(spark, "curated"),
        strict=False,
        territories=territories,
    )


def _prepare_recorded_export(
    spark: SparkSession, folder: str
) -> tuple[RecordedService, str, export.ExportScope]:
    """Return the service, a new output folder and the scope for exporting all recorded series."""
    service = RecordedService(spark, folder)
    scope = export.ExportScope(extra_series=service.recorded_series())
    return service, work_folder(spark, "export"), scope


def _build_manifest(spark: SparkSession, folder: str, tables: DataFrame) -> DataFrame:
    recorded_series = RecordedService(spark, folder).recorded_series()
    return manifest.request_manifest(
        manifest.build_series_requests(tables, also=recorded_series)
    )


def _load_request_results(
    spark: SparkSession, folder: str, tables: DataFrame
) -> DataFrame:
    unsliced_responses = read_table(
        spark, folder, "value_replies", "error string"
    ).filter("NOT sliced")
    return replies.resolve_request_results(
        _build_manifest(spark, folder, tables), unsliced_responses
    )


def _build_dry_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger a full export would produce, without decoding or writing any cells."""
    tables = catalog.extract_catalog(read_table(spark, folder, "catalog_pages"))
    tables_with_descriptors = tables.join(
        hint_shuffle_join(descriptor_normalize(spark, folder)), "table_id", "left"
    )
    return harvest.build_series_ledger(
        _load_request_results(spark, folder, tables_with_descriptors)
    )
