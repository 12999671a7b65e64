"""Record responses from the live service so that exports and audits can be replayed offline."""

from pyspark.sql import DataFrame

from statcube.operators.catalog import extract_catalog
from statcube.operators.descriptors import describe_tables
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.manifest import (
    request_manifest,
    request_manifest_sliced,
    build_series_requests,
)
from statcube.operators.replies import REQUEST_KEY
from statcube.sources.service import LiveService
from statcube.sources.storage import checkpoint


def record_harvest(
    service: LiveService, curated_tables: DataFrame, territories: DataFrame
) -> DataFrame:
    """Download catalog pages, descriptors and values, and return one row per attempt.

    Catalog tables are requested in full at country level, and curated tables only for their slice.
    Requests that the service would reject are not sent, and their rows have only a ``skip_reason``.
    """
    tables = checkpoint(extract_catalog(service.catalog_pages()).select("table_id"))
    responses = service.descriptor_replies(
        tables.union(curated_tables.select("table_id"))
    )
    descriptors = hint_shuffle_join(checkpoint(describe_tables(responses)))

    full_requests = request_manifest(
        build_series_requests(tables.join(descriptors, "table_id", "left"))
    )
    sliced_requests = request_manifest_sliced(
        curated_tables.join(descriptors, "table_id", "left"), territories
    )
    columns = [*REQUEST_KEY, "request_path", "skip_reason"]
    requests = checkpoint(
        full_requests.select(columns).union(sliced_requests.select(columns))
    )
    service.value_replies(requests.filter("skip_reason IS NULL"))
    skipped = requests.filter("skip_reason IS NOT NULL").drop("request_path")
    return service.log().unionByName(skipped, allowMissingColumns=True)
