"""Unified fetch history for the three harvest stages: catalog, descriptor and values."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from statcube.functions.sql import literal, named_columns, evaluate_once
from statcube.functions.strict_json import is_json_object_response
from statcube.operators.replies import REQUEST_KEY, count_cells_sql
from statcube.operators.skew import KeyLoad, lookup_join, salted_join


class _Stage(NamedTuple):
    """A stage's column names, request key, body validation rule and validation error message."""

    name: str
    fetch_id: str
    body: str
    request: Sequence[str]
    is_usable: str
    complaint: str


_STAGES = (
    _Stage(
        "catalog", "page_id", "html", ["url"], "html IS NOT NULL", "there was no page"
    ),
    _Stage(
        "descriptor",
        "reply_id",
        "body",
        ["table_id", "endpoint"],
        is_json_object_response("http_status", "body"),
        "the body is not one JSON object",
    ),
    _Stage(
        "values",
        "reply_id",
        "body",
        REQUEST_KEY,
        f"{count_cells_sql()} IS NOT NULL",
        "the body is not one JSON array of objects",
    ),
)
_REQUEST_KEY = ("stage", "request")


def build_fetch_history(
    pages: DataFrame, descriptors: DataFrame, values: DataFrame
) -> DataFrame:
    """Return every recorded fetch with its ``request`` and, if it failed, its error kind and text.

    Response bodies are validated as they are read and then dropped, except that the body of an HTTP
    error is kept as ``service_text``. If there was no response, ``error_text`` includes the
    connection error from the optional ``error`` column; a cause is never inferred. Rows are not
    deduplicated.
    """
    catalog_fetches, descriptor_fetches, value_fetches = map(
        _classify_fetches, (pages, descriptors, values), _STAGES
    )
    return catalog_fetches.union(descriptor_fetches).union(value_fetches)


def build_error_log(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the deduplicated failed fetches in ``history``, with table URLs from ``catalog``.

    Both inputs should be materialized. A failure is ``recovered`` if the latest fetch of the same
    request succeeded.
    """
    is_recovered = "max_by(error_kind IS NULL, struct(fetched_at, fetch_id))"
    request_status = history.groupBy(*_REQUEST_KEY).agg(
        *named_columns(recovered=is_recovered)
    )
    failures = history.filter("error_kind IS NOT NULL")
    key_load = KeyLoad.measure(failures, _REQUEST_KEY)
    deduplicated = failures.dropDuplicates(["stage", "fetch_id"])
    with_status = salted_join(
        deduplicated, request_status, _REQUEST_KEY, "fetch_id", load=key_load
    )
    table_urls = catalog.select("table_id", "table_url")
    return lookup_join(
        with_status, table_urls, ["table_id"], "fetch_id", "left", failures
    ).select(
        "stage",
        "fetch_id",
        "fetched_at",
        "table_id",
        "table_url",
        "http_status",
        "error_kind",
        "service_text",
        "error_text",
        "recovered",
    )


def summarize_failed_requests(history: DataFrame) -> DataFrame:
    """Summarize the attempts, failures and timestamps of each request that failed at least once.

    ``standing_error`` is the error kind of the latest fetch. If it is not null, a later harvest
    still needs to retry the request.
    """
    aggregations = named_columns(
        attempts="count(*)",
        failures="count(error_kind)",
        first_failed_at="min(nvl2(error_kind, fetched_at, NULL))",
        last_fetched_at="max(fetched_at)",
        standing_error="max_by(error_kind, struct(fetched_at, fetch_id))",
    )
    fetches = history.select(
        *_REQUEST_KEY, "table_id", "fetch_id", "fetched_at", "error_kind"
    )
    requests = fetches.distinct().groupBy(*_REQUEST_KEY, "table_id").agg(*aggregations)
    return requests.filter("failures > 0")


def _classify_fetches(fetches: DataFrame, stage: _Stage) -> DataFrame:
    error_kind = f"""CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'bad_status'
        WHEN NOT ({stage.is_usable}) THEN 'bad_body'
    END"""
    connection_error = "nullif(error, '')" if "error" in fetches.columns else "NULL"
    error_text = f"""CASE error_kind
        WHEN 'no_answer' THEN concat_ws(': ', 'no answer came', {connection_error})
        WHEN 'bad_status' THEN concat('refused with HTTP ', http_status)
        WHEN 'bad_body' THEN concat('HTTP ', http_status, ', but ', {literal(stage.complaint)})
    END"""
    return fetches.select("*", evaluate_once(error_kind=error_kind)).selectExpr(
        f"{literal(stage.name)} AS stage",
        f"{stage.fetch_id} AS fetch_id",
        "fetched_at",
        "table_id" if "table_id" in stage.request else "bigint(NULL) AS table_id",
        f"to_json(struct({', '.join(stage.request)})) AS request",
        "http_status",
        "error_kind",
        f"IF(error_kind = 'bad_status', {stage.body}, NULL) AS service_text",
        f"{error_text} AS error_text",
    )
