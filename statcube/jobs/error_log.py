"""Write the error log for a harvest's failed fetches."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from statcube.operators import attempts
from statcube.operators.catalog import extract_catalog
from statcube.sources.releases import new_release
from statcube.sources.service import FetchRecords
from statcube.sources.storage import checkpoint, staged


class ErrorLog(NamedTuple):
    """``errors`` has one row per failed fetch; ``requests`` has one per request with a failure."""

    errors: DataFrame
    requests: DataFrame


def write_error_log(fetches: FetchRecords, base_url: str, folder: str) -> ErrorLog:
    """Overwrite the error log in ``folder``, resolving relative catalog links against ``base_url``.

    Each response body is parsed once. Both datasets keep their schema when there are no failures.
    """
    history = staged(attempts.build_fetch_history(*fetches), "fetches")
    catalog = checkpoint(extract_catalog(fetches.pages, base_url=base_url))
    with new_release(history.sparkSession, folder) as release:
        return ErrorLog(
            release.write(attempts.build_error_log(history, catalog), "errors"),
            release.write(attempts.summarize_failed_requests(history), "requests"),
        )
