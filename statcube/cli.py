"""Run the library's jobs and queries from the command line."""

import argparse
import json
import pkgutil
from collections.abc import Callable, Sequence
from urllib.parse import urljoin

from pyspark.sql import DataFrame, SparkSession

from statcube.jobs import boards, curated, export, facts, refresh, site, workbooks
from statcube.jobs.catalog import refresh_catalog
from statcube.jobs.error_log import write_error_log
from statcube.operators import commentary, search
from statcube.operators.catalog import BASE_URL
from statcube.operators.descriptors import describe_tables
from statcube.plans.inputs import load_readings
from statcube.plans.registry import QUERIES
from statcube.sources.journal import RetryPolicy
from statcube.sources.releases import find_latest_release
from statcube.sources.reply_store import ResponseCache
from statcube.sources.service import Endpoints, LiveService, RecordedService, Service
from statcube.sources.storage import exists, work_folder
from statcube.sources.tables import read_table
from statcube.spec import COUNTRY_TERRITORY, SOURCE_LABEL

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as JSON."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("statcube").getOrCreate()
    report = options.run(spark, options) or {}
    if release := find_latest_release(spark, options.output):
        report["release"] = release.location
    print(json.dumps({"output": options.output} | report, ensure_ascii=False))


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and write its result."""
    _write(QUERIES[options.name](spark, options.tables), options)


def _run_catalog(spark: SparkSession, options: Options) -> dict:
    """Refresh the stored catalog of tables."""
    location = f"{options.output}/{export.CATALOG_FILENAME}"
    return refresh_catalog(
        spark, _create_service(spark, options), location, _resolve_base_url(options)
    ).report()


def _run_export_all(spark: SparkSession, options: Options) -> dict:
    """Export every table in the catalog into one long-format cube."""
    scope = export.ExportScope(
        territories=options.territory or [COUNTRY_TERRITORY],
        limit=options.limit,
        refresh_catalog=options.refresh_catalog,
        source=options.source,
        base_url=_resolve_base_url(options),
    )
    job_args = (spark, _create_service(spark, options), options.output, scope)
    if options.batches:
        export_result = export.export_in_batches(*job_args, batches=options.batches)
    else:
        export_result = export.export_tables(*job_args)
    if options.append_to:
        batch_exports = (
            export.read_exports_by_batch(spark, options.output)
            if options.batches
            else {None: export_result}
        )
        for batch_name, batch_export in batch_exports.items():
            refresh.append_export(batch_export, options.append_to, batch_name)
    return export_result.totals()


def _run_export_curated(spark: SparkSession, options: Options) -> dict:
    """Export the curated tables as workbooks and publish their summary."""
    has_territories = exists(spark, f"{options.tables}/territories.parquet")
    outcomes_df = curated.export_curated(
        _create_service(spark, options),
        read_table(spark, options.tables, "curated_tables"),
        options.output,
        source=options.source,
        strict=not options.keep_going,
        territories=(
            read_table(spark, options.tables, "territories")
            if has_territories
            else None
        ),
    )
    count_exprs = ("count(*) AS tables", "count_if(outcome <> 'ok') AS errors")
    return (
        outcomes_df.selectExpr(*count_exprs, "max(latest_year) AS latest_year")
        .first()
        .asDict()
    )


def _run_errors(spark: SparkSession, options: Options) -> dict:
    """Log every failed fetch of a recorded ingestion run."""
    fetches_df = RecordedService(spark, options.tables).fetches()
    errors_df = write_error_log(
        fetches_df, options.host.rstrip("/"), options.output
    ).errors
    return (
        errors_df.selectExpr("count(*) AS failed", "count_if(recovered) AS mended")
        .first()
        .asDict()
    )


def _run_impact(spark: SparkSession, options: Options) -> dict:
    """Report how a new export would change the dashboard's indicators."""
    cube_df = read_table(spark, options.tables, "cube_cells")
    changes_df = refresh.report_impact(
        cube_df, export.read_export(spark, options.export), options.output
    )
    return dict(changes_df.groupBy("change_kind").count().collect())


def _facts(spark: SparkSession, options: Options) -> dict:
    """Load the stored cube into a star schema."""
    descriptors_df = describe_tables(
        read_table(spark, options.tables, "descriptor_replies")
    )
    cube_df = read_table(spark, options.tables, "cube_cells")
    star_schema = facts.build_star_schema(cube_df, descriptors_df, options.output)
    return {
        "facts": star_schema.facts.count(),
        "quarantined": star_schema.quarantine.count(),
    }


def _run_boards(spark: SparkSession, options: Options) -> None:
    """Write the precomputed tables (boards) that serve dashboard selections."""
    territories_df = read_table(spark, options.tables, "territories")
    boards.write_boards(
        load_readings(spark, options.tables), territories_df, options.output
    )


def _run_views(spark: SparkSession, options: Options) -> None:
    """Build the views for dashboard selections from the precomputed tables."""
    selections_df = read_table(spark, options.tables, "selections")
    _write(boards.read_boards(spark, options.boards).views(selections_df), options)


def _run_workbooks(spark: SparkSession, options: Options) -> dict:
    """Write the stored cube as one workbook per table."""
    cube_df = read_table(spark, options.tables, "cube_cells")
    return {
        "workbooks": workbooks.write_table_workbooks(cube_df, options.output).count()
    }


def _run_commentary(spark: SparkSession, options: Options) -> None:
    """Generate LLM commentary for the selections that request it."""
    client_factory = options.model and pkgutil.resolve_name(options.model)
    cache_dir = options.reply_store or work_folder(spark, "replies")
    cache = client_factory and ResponseCache(
        cache_dir, client_factory, options.connections, options.model
    )
    model = commentary.make_client_model(cache) if cache else None
    requests_df = commentary.build_commentary_requests(
        read_table(spark, options.tables, "selections"),
        load_readings(spark, options.tables),
    )
    _write(commentary.generate_commentary(requests_df, model), options)


def _run_listings(spark: SparkSession, options: Options) -> None:
    """Publish the blogs' listing index."""
    sources = options.site_folder or read_table(spark, options.tables, "post_files")
    site.build_listings(spark, sources, options.output)


def _run_search_index(spark: SparkSession, options: Options) -> None:
    """Publish the blogs' search index."""
    site.build_search_index(
        read_table(spark, options.tables, "site_pages"), options.output
    )


def _run_postings(spark: SparkSession, options: Options) -> None:
    """Write the inverted index (postings) of the blogs' search entries."""
    site.write_postings(
        read_table(spark, options.tables, "search_entries"), options.output
    )


def _run_search(spark: SparkSession, options: Options) -> None:
    """Run search requests against the stored postings."""
    requests_df = read_table(spark, options.tables, "site_requests")
    _write(
        search.search_results(requests_df, site.read_postings(spark, options.postings)),
        options,
    )


def _create_service(spark: SparkSession, options: Options) -> Service:
    if not options.catalog_url:
        return RecordedService(spark, options.tables)
    urls_df = spark.createDataFrame(
        [(url,) for url in options.catalog_url], "url string"
    )
    endpoints = Endpoints(
        options.descriptor_url, options.fallback_url, options.values_url
    )
    request_options = {
        "connections": options.connections,
        "backoff": RetryPolicy(options.attempts),
    }
    return LiveService(urls_df, options.tables, endpoints, **request_options)


def _resolve_base_url(options: Options) -> str:
    """Return the base URL for relative links, defaulting to the first catalog page's host."""
    page_url = options.catalog_url[0] if options.catalog_url else BASE_URL
    return (options.base_url or urljoin(page_url, "/")).rstrip("/")


def _write(df: DataFrame, options: Options) -> None:
    """Write ``df`` as JSON or Parquet. Fail if the folder exists, as it may contain user data."""
    if options.json:
        df.write.json(options.output, ignoreNullFields=False)
    else:
        df.write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("statcube", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, downloads: bool = False, writes_rows: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--tables", default=".", help="folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        if downloads:
            add_live_option = subparser.add_argument_group(
                "live service (else --tables is replayed)"
            ).add_argument
            add_live_option(
                "--catalog-url",
                action="append",
                help="page that links to tables; repeatable",
            )
            add_live_option(
                "--base-url",
                help="host of relative links; default that of --catalog-url",
            )
            add_live_option(
                "--descriptor-url",
                default=Endpoints.descriptor,
                help="{} is the table id",
            )
            add_live_option(
                "--fallback-url",
                default=Endpoints.fallback_descriptor,
                help="{} is the table id",
            )
            add_live_option(
                "--values-url", default=Endpoints.values, help="{} is the request path"
            )
            add_live_option(
                "--connections", type=int, default=8, help="requests in flight at once"
            )
            add_live_option(
                "--attempts",
                type=int,
                default=RetryPolicy.attempts,
                help="tries for each request",
            )
        if writes_rows:
            subparser.add_argument(
                "--json", action="store_true", help="write JSON lines, not Parquet"
            )
        return subparser.add_argument

    add_option = add_command("query", _run_query, writes_rows=True)
    add_option("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))

    add_command("catalog", _run_catalog, downloads=True)

    add_option = add_command("export-all", _run_export_all, downloads=True)
    add_option(
        "--territory", action="append", help=f"repeatable; default {COUNTRY_TERRITORY}"
    )
    add_option("--limit", type=int, help="only the first tables, for a trial")
    add_option(
        "--refresh-catalog", action="store_true", help="do not reuse the stored catalog"
    )
    add_option(
        "--batches",
        type=int,
        help="commit in this many batches, so that a restart resumes",
    )
    add_option(
        "--append-to",
        metavar="TABLES",
        help="also add the cells to this folder's stored cube",
    )
    add_option("--source", default=SOURCE_LABEL, help="label for the rows' source")

    add_option = add_command("export-curated", _run_export_curated, downloads=True)
    add_option(
        "--keep-going", action="store_true", help="publish even if some tables fail"
    )
    add_option("--source", default=SOURCE_LABEL, help="label for the rows' source")

    add_command("errors", _run_errors)(
        "--host", default=BASE_URL, help="host of relative links"
    )
    add_command("impact", _run_impact)(
        "--export", required=True, help="output folder of export-all"
    )
    add_command("facts", _facts)
    add_command("workbooks", _run_workbooks)

    add_command("boards", _run_boards)
    add_command("views", _run_views, writes_rows=True)(
        "--boards", required=True, help="output folder of boards"
    )

    add_option = add_command("commentary", _run_commentary, writes_rows=True)
    add_option("--model", help="module:function that connects to the model")
    add_option("--connections", type=int, default=8, help="requests in flight at once")
    add_option(
        "--reply-store", help="folder that keeps the model's replies from run to run"
    )

    add_command("listings", _run_listings)(
        "--site-folder", help="read one site's source files instead"
    )
    add_command("search-index", _run_search_index)
    add_command("postings", _run_postings)
    add_option = add_command("search", _run_search, writes_rows=True)
    add_option("--postings", required=True, help="output folder of postings")
    return parser
