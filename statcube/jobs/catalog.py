"""Load and refresh the stored catalog of tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statcube.operators.catalog import BASE_URL, extract_catalog
from statcube.sources.releases import materialize
from statcube.sources.service import Service

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredCatalog:
    """A catalog loaded from ``location``."""

    location: str
    tables: DataFrame

    def report(self) -> dict:
        """Return the catalog's row count and location."""
        return {"count": self.tables.count(), "location": self.location}


def load_catalog(
    spark: SparkSession,
    service: Service,
    location: str,
    refresh: bool = False,
    base_url: str = BASE_URL,
) -> StoredCatalog:
    """Load the catalog at ``location``, stored as JSON lines ordered by table id.

    The service is called only if no complete catalog exists yet or ``refresh`` is set. A failed
    refresh leaves the previous catalog in place.
    """

    def build_catalog() -> DataFrame:
        return extract_catalog(service.catalog_pages(), base_url=base_url).orderBy(
            "table_id"
        )

    return StoredCatalog(
        location, materialize(spark, location, "tables", build_catalog, refresh)
    )


def refresh_catalog(
    spark: SparkSession, service: Service, location: str, base_url: str = BASE_URL
) -> StoredCatalog:
    """Rebuild the catalog at ``location`` and log its report."""
    catalog = load_catalog(spark, service, location, refresh=True, base_url=base_url)
    _LOG.info("stored %(count)d tables at %(location)s", catalog.report())
    return catalog
