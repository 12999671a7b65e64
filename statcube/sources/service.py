"""Live and replay clients for the statistics service, interchangeable in harvest jobs.

Both return DataFrames with the schemas of the ``catalog_pages``, ``descriptor_replies`` and
``value_replies`` tables. A failed request produces a row with its ``error`` instead of raising.
"""

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from statcube.functions.sql import literal
from statcube.functions.strict_json import is_json_object_response
from statcube.operators.joins import hint_shuffle_join
from statcube.sources import storage
from statcube.sources.journal import RetryPolicy, AttemptJournal
from statcube.sources.tables import SCHEMAS, read_table

try:
    import requests
except ImportError:
    requests = None

TIMEOUT_SECONDS = 60

# Fetches a URL and returns its status code and body, or raises OSError if there is no response.
Fetch = Callable[[str], tuple[int, str]]

_ERROR_FIELD = "error string"
_RESPONSE_SCHEMA = f"fetched_at timestamp_ntz, elapsed_ms int, http_status int, body string, {_ERROR_FIELD}"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
# Transient failures: request timeout, rate limiting, and server or gateway errors.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
# ID layout: the download version, then 10 bits for the partition and 33 for the row within it.
_MAX_CONNECTIONS, _ID_BITS = 1024, 43


class FetchRecords(NamedTuple):
    """All fetches recorded by a harvest, including the connection ``error`` where available."""

    pages: DataFrame
    descriptors: DataFrame
    values: DataFrame


class Service(Protocol):
    """The data source interface for harvest jobs. Results may include unrequested responses."""

    def catalog_pages(self) -> DataFrame:
        """Return the fetches of the catalog pages, which link to tables."""

    def descriptor_replies(self, tables_df: DataFrame) -> DataFrame:
        """Return the descriptor responses for each distinct ``table_id`` in ``tables_df``."""

    def value_replies(self, manifest_df: DataFrame) -> DataFrame:
        """Return the responses to the requests in ``manifest_df``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays the responses recorded in ``folder``."""

    spark: SparkSession
    folder: str

    def catalog_pages(self) -> DataFrame:
        return read_table(self.spark, self.folder, "catalog_pages")

    def descriptor_replies(self, tables_df: DataFrame) -> DataFrame:
        return self._around("descriptor_replies", tables_df, "table_id")

    def value_replies(self, manifest_df: DataFrame) -> DataFrame:
        return self._around("value_replies", manifest_df, "table_id", "sliced")

    def fetches(self) -> FetchRecords:
        """Return all recorded fetches for the three harvest stages."""
        table_names = ("catalog_pages", "descriptor_replies", "value_replies")
        return FetchRecords(*map(self._whole, table_names))

    def recorded_series(self) -> DataFrame:
        """Return the table ID and territory of each unsliced value request."""
        responses_df = read_table(self.spark, self.folder, "value_replies")
        return responses_df.filter("NOT sliced").select("table_id", "territory")

    def _whole(self, name: str) -> DataFrame:
        """Read a full table. Later stages are empty if the harvest failed before reaching them."""
        if name == "catalog_pages" or storage.exists(
            self.spark, f"{self.folder}/{name}.parquet"
        ):
            return read_table(self.spark, self.folder, name, _ERROR_FIELD)
        return storage.create_empty_df(self.spark, f"{SCHEMAS[name]}, {_ERROR_FIELD}")

    def _around(self, name: str, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Read a table, filtered to the min/max range of each of ``columns`` in ``keys_df``.

        Range predicates are pushed down to the scan, whereas a join would shuffle every body.
        """
        bounds = keys_df.selectExpr(
            *(f"array(min({c}), max({c}))" for c in columns)
        ).first()
        responses_df = read_table(self.spark, self.folder, name, _ERROR_FIELD)
        for column, (low, high) in zip(columns, bounds, strict=True):
            responses_df = responses_df.filter(col(column).between(low, high))
        return responses_df


@dataclass(frozen=True)
class Endpoints:
    """URL templates with a ``{}`` placeholder for the table ID or, for values, the request path."""

    descriptor: str = "https://dados.example/descritores/{}"
    fallback_descriptor: str = "https://dados.example/tabela/{}/descritor"
    values: str = "https://dados.example/values/{}?formato=json"


def http_connection() -> Fetch:
    """Return a fetch function backed by one HTTP session, which reuses its connections."""
    if requests is None:
        raise ImportError("downloading needs requests: install statcube[http]")
    session = requests.Session()

    def fetch(url: str) -> tuple[int, str]:
        response = session.get(
            url, timeout=TIMEOUT_SECONDS, headers={"User-Agent": "statcube"}
        )
        if "charset" not in response.headers.get("Content-Type", "").lower():
            response.encoding = "utf-8-sig"
        return response.status_code, response.text

    return fetch


@dataclass(frozen=True)
class LiveService:
    """Downloads on the executors, with at most ``connections`` concurrent requests.

    Every response is persisted to ``folder`` before it is read, so recomputing a downstream step
    never repeats a download, and :class:`RecordedService` can replay the folder afterwards.
    ``catalog_urls`` must have a ``url`` column; ``connect`` is called once per task.

    Connection failures and transient HTTP errors are retried according to ``backoff``, and every
    attempt produces a row. Attempts are also committed individually under ``journal``, so neither
    a retried task nor a restarted job repeats a request that already received a response.
    """

    catalog_urls: DataFrame
    folder: str
    endpoints: Endpoints = Endpoints()
    connect: Callable[[], Fetch] = http_connection
    connections: int = 8
    backoff: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        if not 1 <= self.connections <= _MAX_CONNECTIONS:
            raise ValueError(f"connections must be from 1 to {_MAX_CONNECTIONS}")

    def catalog_pages(self) -> DataFrame:
        """Fetch the catalog pages, including earlier fetches as a fallback for pages that fail.

        Raises if no fetch has ever succeeded, because an empty catalog would wipe downstream data.
        """
        urls_df = self.catalog_urls.select("url").distinct()
        self._download(urls_df, "catalog_pages", reply_id="page_id", body="html")
        recorded_df = read_table(urls_df.sparkSession, self.folder, "catalog_pages")
        pages_df = recorded_df.join(urls_df, "url", "semi")
        fetch_count, success_count = pages_df.selectExpr(
            "count(*)", "count_if(http_status < 400)"
        ).first()
        if fetch_count and not success_count:
            raise ConnectionError(
                f"no catalog page could be fetched; see the log in {self.folder}"
            )
        return pages_df

    def descriptor_replies(self, tables_df: DataFrame) -> DataFrame:
        def fetch_descriptors(
            ids_df: DataFrame, endpoint: str, template: str
        ) -> DataFrame:
            url_expr = _url_sql(template, "table_id")
            urls_df = ids_df.selectExpr(
                "table_id", f"'{endpoint}' AS endpoint", url_expr
            )
            return self._download(urls_df, "descriptor_replies")

        table_ids_df = tables_df.select("table_id").distinct()
        primary_df = fetch_descriptors(
            table_ids_df, "primary", self.endpoints.descriptor
        )
        valid_df = primary_df.filter(is_json_object_response("http_status", "body"))
        failed_df = table_ids_df.join(hint_shuffle_join(valid_df), "table_id", "anti")
        return primary_df.unionByName(
            fetch_descriptors(failed_df, "fallback", self.endpoints.fallback_descriptor)
        )

    def value_replies(self, manifest_df: DataFrame) -> DataFrame:
        url_expr = _url_sql(self.endpoints.values, "request_path")
        urls_df = manifest_df.selectExpr(
            "table_id", "territory", "sliced", "chunk_no", url_expr
        )
        return self._download(urls_df, "value_replies")

    def log(self) -> DataFrame:
        """Return one row per attempt in ``folder``, with its HTTP status or connection error."""
        spark = self.catalog_urls.sparkSession
        request_fields = (
            "table_id bigint, territory string, sliced boolean, chunk_no int"
        )
        reader = spark.read.schema(
            f"url string, http_status int, {_ERROR_FIELD}, {request_fields}"
        )
        responses_df = reader.parquet(
            f"{self.folder}/*.parquet", recursiveFileLookup=True
        )
        table_expr = r"regexp_extract(_metadata.file_path, r'/(\w+)\.parquet/version=') AS recorded_in"
        return responses_df.selectExpr(table_expr, "*")

    def _download(
        self, urls_df: DataFrame, table: str, **column_renames: str
    ) -> DataFrame:
        """Download the URLs into a new version of ``table`` and read it back.

        After an interrupted download, the next one reuses its version number and thus its journal.
        """
        spark = urls_df.sparkSession
        connect = self.connect
        table_path = f"{self.folder}/{table}.parquet"
        version = storage.next_version(spark, table_path)
        journal_path = storage.qualify_path(
            spark, f"{self.folder}/journal/{table}/version={version}"
        )
        journal = AttemptJournal(journal_path, self.backoff)
        schema = StructType(
            urls_df.schema.fields + StructType.fromDDL(_RESPONSE_SCHEMA).fields
        )
        responses_df = urls_df.repartition(self.connections, "url").mapInArrow(
            lambda batches: _fetch_all(batches, connect(), journal), schema
        )
        reply_id = monotonically_increasing_id() + (version << _ID_BITS)
        temp_path = f"{table_path}/_{uuid.uuid4().hex}"
        path = f"{table_path}/version={version}"
        responses_df.withColumn("reply_id", reply_id).withColumnsRenamed(
            column_renames
        ).write.parquet(temp_path)
        storage.rename(spark, temp_path, path)
        return spark.read.schema(f"{SCHEMAS[table]}, {_ERROR_FIELD}").parquet(path)


def _url_sql(template: str, column: str) -> str:
    return f"replace({literal(template)}, '{{}}', string({column})) AS url"


def _fetch_all(
    batches: Iterator[pa.RecordBatch], fetch: Fetch, journal: AttemptJournal
) -> Iterator[pa.RecordBatch]:
    """Fetch each URL and yield one batch per attempt, because a body can be several megabytes."""
    for batch in batches:
        for row_index, request in enumerate(batch.to_pylist()):
            attempt_fn = partial(_fetch_once, fetch, request["url"])
            for response in journal.attempts(
                request, attempt_fn, _is_terminal_response
            ):
                columns = pa.RecordBatch.from_pylist(
                    [response], _RESPONSE_ARROW_SCHEMA
                ).columns
                names = batch.column_names + _RESPONSE_ARROW_SCHEMA.names
                yield pa.record_batch(
                    batch.slice(row_index, 1).columns + columns, names
                )


def _fetch_once(fetch: Fetch, url: str) -> dict:
    start_time = time.monotonic()
    try:
        response = dict(zip(("http_status", "body"), fetch(url), strict=True))
    except OSError as error:
        response = {"error": f"{type(error).__name__}: {error}"}
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    return response | {"fetched_at": time.time_ns() // 1000, "elapsed_ms": elapsed_ms}


def _is_terminal_response(answer: dict) -> bool:
    return "error" not in answer and answer["http_status"] not in _RETRYABLE_STATUSES
