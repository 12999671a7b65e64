"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# Columns of the long-format cube: lineage columns, then the cell fields returned by the service:
# territory level, unit, value, and a code and a name for each of nine dimensions.
LINEAGE_COLUMNS = (
    "tabela_id",
    "tabela_nome",
    "assunto",
    "pesquisa",
    "periodo_disponibilidade",
    "fonte",
)
CELL_COLUMNS = (
    "nc",
    "nn",
    "mc",
    "mn",
    "v",
    *(f"d{i}{x}" for i in range(1, 10) for x in "cn"),
)
CUBE_COLUMNS = (*LINEAGE_COLUMNS, *CELL_COLUMNS)
CODE_COLUMNS = ("nc", *(f"d{i}c" for i in range(1, 10)))

CUBE_SCHEMA = "tabela_id bigint, " + ", ".join(
    f"{name} string" for name in CUBE_COLUMNS[1:]
)

_BATCH_BYTES_PER_PARTITION = 32 << 20

SCHEMAS = {
    "cube_cells": f"row_ord bigint, harvested_at timestamp_ntz, {CUBE_SCHEMA}",
    "territories": (
        "territory string, level_code int, territory_name string, parent_territory string"
    ),
    "catalog_pages": (
        "page_id bigint, fetched_at timestamp_ntz, url string, http_status int, html string"
    ),
    "descriptor_replies": (
        "reply_id bigint, fetched_at timestamp_ntz, table_id bigint, endpoint string,"
        " http_status int, body string"
    ),
    "value_replies": (
        "reply_id bigint, fetched_at timestamp_ntz, table_id bigint, territory string,"
        " sliced boolean, chunk_no int, elapsed_ms int, http_status int, body string"
    ),
    "curated_tables": (
        "table_id bigint, territory string, sheet_alias string,"
        " filters array<struct<classification_id:bigint,category_ids:array<bigint>>>"
    ),
    "selections": (
        "selection_id bigint, selected_at timestamp_ntz, table_id bigint, territory string,"
        " ref_year int, metric string, start_year int, end_year int, categories array<string>,"
        " n_clicks int"
    ),
    "commentary_replies": (
        "reply_id bigint, received_at timestamp_ntz, selection_id bigint, http_status int,"
        " body string"
    ),
    "post_files": (
        "file_id bigint, modified_at timestamp_ntz, site_id bigint, file_path string,"
        " file_text string"
    ),
    "site_pages": (
        "page_id bigint, rendered_at timestamp_ntz, site_id bigint, href string, html string"
    ),
    "search_entries": (
        "entry_id bigint, site_id bigint, href string, title string, section_title string,"
        " entry_text string"
    ),
    "site_requests": (
        "request_id bigint, asked_at timestamp_ntz, site_id bigint, kind string,"
        " query_text string, tag_name string, sort_by string, page_no int, page_size int"
    ),
}


def read_table(
    spark: SparkSession, folder: str, name: str, *optional_fields: str
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory tree.

    ``optional_fields`` are DDL definitions of extra columns, which are null in files without them.
    """
    reader = spark.read.schema(", ".join([SCHEMAS[name], *optional_fields]))
    return reader.parquet(f"{folder}/{name}.parquet", recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream, passing ``options`` to Spark's file source.

    Unless ``options`` sets a per-trigger limit, a backlog is processed in micro-batches of up to
    ``_BATCH_BYTES_PER_PARTITION`` per shuffle partition.
    """
    if not {"maxfilespertrigger", "maxbytespertrigger"} & {
        name.lower() for name in options
    }:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        options["maxBytesPerTrigger"] = str(num_partitions * _BATCH_BYTES_PER_PARTITION)
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # The streaming file source rejects a single file's path but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}", recursiveFileLookup=True)
