"""Validation of API replies to value requests, and decoding of their cells.

A reply is *valid* if its HTTP status is below 400 and the whole body is one JSON array of objects.
The first object is a header; the rest are cells. Bodies dominate the data volume, so operators
that need only the outcome reduce them to a few numbers before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from statcube.functions.sql import literal_list, named_columns, evaluate_once
from statcube.functions.strict_json import parse_object_array, quote_values
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.rows import latest_per_key
from statcube.operators.skew import salted_join
from statcube.sources.storage import checkpoint
from statcube.sources.tables import CELL_COLUMNS, CODE_COLUMNS

REPLY_KEY = ("table_id", "reply_id")
REQUEST_KEY = ("table_id", "territory", "sliced", "chunk_no")
SERVICE_FIELDS = tuple(name.upper() for name in CELL_COLUMNS)

_OUTCOME = """CASE
    WHEN http_status IS NULL THEN 'timeout'
    WHEN http_status >= 400 THEN 'bad_status'
    WHEN cell_count IS NULL THEN 'bad_body'
    ELSE 'ok'
END"""


def parse_cells_sql(columns: Sequence[str] = CELL_COLUMNS) -> str:
    """Return SQL that parses a reply's cells into structs of ``columns`` (null if invalid)."""
    return _extract_cells_sql(quote_values("body", ["[A-Z][A-Z0-9]*+"]), columns)


def count_cells_sql() -> str:
    """Return SQL that counts a reply's cells (null if the reply is invalid)."""
    return f"array_size({_extract_cells_sql('body', ['nc'])})"


def classify_replies(replies: DataFrame) -> DataFrame:
    """Replace each reply's body with an ``outcome`` and, if that is ``ok``, a ``cell_count``."""
    counted_df = replies.select("*", evaluate_once(cell_count=count_cells_sql()))
    return counted_df.selectExpr("* EXCEPT (body)", f"{_OUTCOME} AS outcome")


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies. Spark sorts by the key to do so, which also clusters rows by table."""
    return replies.dropDuplicates(list(REPLY_KEY))


def filter_successful_replies(replies: DataFrame) -> DataFrame:
    """Return distinct HTTP-successful replies, filtering first so failed bodies are not shuffled."""
    successful_df = replies.filter("http_status < 400")
    return deduplicate_replies(successful_df.select(*REPLY_KEY, "http_status", "body"))


def decode_cells(
    replies: DataFrame,
    passthrough_cols: Sequence[str] = ("table_id", "territory"),
    columns: Sequence[str] = CELL_COLUMNS,
) -> DataFrame:
    """Decode the cells of all distinct replies, including superseded ones.

    Missing and null fields become ``''``.
    """
    explode_sql = f"posexplode({parse_cells_sql(columns)}) AS (i, cell)"
    exploded_df = deduplicate_replies(replies).selectExpr("*", explode_sql)
    return exploded_df.selectExpr(
        "reply_id", "i + 1 AS cell_no", *passthrough_cols, *_cell_fields(columns)
    )


def decode_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Classify and decode each request's latest reply in one parse; other bodies are not parsed.

    Returns the columns of :func:`resolve_request_results` except ``attempts``, followed by
    ``cell_no`` and the cell fields. A request without cells yields one row with a null ``cell_no``.
    """
    replies_df = replies.selectExpr(
        *REQUEST_KEY,
        "fetched_at",
        "reply_id",
        "http_status",
        f"{_error_sql(replies)} AS error",
        "IF(http_status < 400, body, NULL) AS body",
    )
    latest_df = latest_per_key(replies_df, REQUEST_KEY, ["fetched_at", "reply_id"])
    joined_df = requests.join(hint_shuffle_join(latest_df), list(REQUEST_KEY), "left")
    parsed_df = joined_df.select(
        "*", evaluate_once(cells=f"IF(skip_reason IS NULL, {parse_cells_sql()}, NULL)")
    )
    result_cols = [name for name in requests.columns if name != "skip_reason"]
    result_cols += ["outcome", "reply_id", "http_status", "error", "cell_count"]
    classified_df = parsed_df.selectExpr(
        "*", "bigint(array_size(cells)) AS cell_count"
    ).selectExpr(
        "*", f"coalesce(skip_reason, nvl2(reply_id, {_OUTCOME}, 'no_reply')) AS outcome"
    )
    exploded_df = classified_df.selectExpr(
        *result_cols, "posexplode_outer(cells) AS (i, cell)"
    )
    return exploded_df.selectExpr(
        *result_cols, "i + 1 AS cell_no", *_cell_fields(CELL_COLUMNS)
    )


def resolve_request_results(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each request with its ``attempts`` and latest ``outcome``, successful or not.

    A skipped request has its ``skip_reason`` as its outcome. ``error`` holds the connection error
    when no response was received, provided that ``replies`` has such a column.
    """
    reply_sql = f"struct(outcome, reply_id, http_status, cell_count, {_error_sql(replies)} AS error)"
    latest_reply_sql = f"max_by({reply_sql}, struct(fetched_at, reply_id))"
    latest_df = (
        classify_replies(replies)
        .groupBy(*REQUEST_KEY)
        .agg(
            *named_columns(answer=latest_reply_sql, replies="count(DISTINCT reply_id)")
        )
    )
    return requests.join(
        hint_shuffle_join(latest_df), list(REQUEST_KEY), "left"
    ).selectExpr(
        "* EXCEPT (answer, replies, skip_reason)",
        "coalesce(skip_reason, answer.outcome, 'no_reply') AS outcome",
        "answer.reply_id",
        "answer.http_status",
        "answer.error",
        "coalesce(replies, 0) AS attempts",
        "bigint(answer.cell_count) AS cell_count",
    )


def check_completeness(
    results: DataFrame, replies: DataFrame, descriptors: DataFrame
) -> DataFrame:
    """Count the received cells, distinct cells and cells with undeclared codes per ``ok`` request.

    Each reply is validated within its own row, so its cells are never exploded and shuffled.
    Undeclared codes are found by set difference with the declared ones; individual cells need
    checking only when that difference is non-empty.
    """
    # Dimension 2 holds periods, 3 variables, and the later ones the classifications in order.
    declared_codes = {"d2c": "periodos.codigo", "d3c": "variaveis.id"}
    declared_codes |= {
        f"d{i + 4}c": f"get(classificacoes, {i}).categorias.id" for i in range(6)
    }
    code_lists_df = descriptors.select(
        "table_id",
        *named_columns(
            **{
                f"{dim}_codes": f"CAST({sql} AS array<string>)"
                for dim, sql in declared_codes.items()
            }
        ),
    )
    request_cols = ["territory", "chunk_no", "estimated_cells", "cell_count"]
    successful_df = checkpoint(
        results.filter("outcome = 'ok'").select(*REPLY_KEY, *request_cols)
    )
    successful_df = salted_join(successful_df, code_lists_df, ["table_id"], "reply_id")

    code_exprs = {name: f"coalesce(cell.{name.upper()}, '')" for name in CODE_COLUMNS}
    cell_keys_sql = (
        f"transform(cells, cell -> to_json(array({', '.join(code_exprs.values())})))"
    )
    undeclared_exprs = {
        f"{dim}_strays": f"""IF(array_size({dim}_codes) > 0,
            array_except(transform(cells, cell -> {code_exprs[dim]}), {dim}_codes), array())"""
        for dim in declared_codes
    }
    has_undeclared_code = " OR ".join(
        f"array_contains({dim}_strays, {code_exprs[dim]})" for dim in declared_codes
    )
    metric_cols = named_columns(
        distinct_cells=f"bigint(size(array_distinct({cell_keys_sql})))",
        undeclared_cells=f"bigint(size(filter(cells, cell -> {has_undeclared_code})))",
        coverage_pct="distinct_cells / estimated_cells * 100",
    )
    joined_df = successful_df.join(
        hint_shuffle_join(filter_successful_replies(replies)), list(REPLY_KEY)
    )
    decoded_df = joined_df.select(
        "*", *named_columns(cells=parse_cells_sql(CODE_COLUMNS))
    )
    return decoded_df.select("*", evaluate_once(**undeclared_exprs)).select(
        "table_id", *request_cols, *metric_cols
    )


def profile_field_drift(replies: DataFrame) -> DataFrame:
    """Profile schema drift: count how often each field, known or not, occurs in a table's cells.

    Cells are first aggregated by schema (field names and null fields). A table has few distinct
    schemas, so only a few rows are exploded into fields.
    """
    cells_sql = _drop_header_sql(parse_object_array("body", "map<string,string>", "V"))
    schema_counts_df = (
        replies.dropDuplicates(["reply_id"])
        .selectExpr("table_id", f"explode({cells_sql}) AS cell")
        .groupBy(
            "table_id",
            *named_columns(
                names="map_keys(cell)",
                nulls="map_keys(map_filter(cell, (k, v) -> v IS NULL))",
            ),
        )
        .agg(*named_columns(cells="count(*)"))
    )
    # Add a null sentinel field to every schema; its group yields the table's total cell count.
    field_counts_df = (
        schema_counts_df.selectExpr(
            "*", "explode(array_union(names, array(NULL))) AS field_name"
        )
        .groupBy("table_id", "field_name")
        .agg(
            *named_columns(
                present_cells="sum(cells)",
                null_cells="sum(IF(array_contains(nulls, field_name), cells, 0))",
            )
        )
    )
    return field_counts_df.selectExpr(
        "table_id",
        "field_name",
        f"field_name IN ({literal_list(SERVICE_FIELDS)}) AS known",
        "present_cells",
        "max(present_cells) OVER (PARTITION BY table_id) - present_cells AS absent_cells",
        "null_cells",
    ).filter("field_name IS NOT NULL")


def _error_sql(replies: DataFrame) -> str:
    return "error" if "error" in replies.columns else "string(NULL)"


def _cell_fields(columns: Sequence[str]) -> list[str]:
    return [f"coalesce(cell.{name.upper()}, '') AS {name}" for name in columns]


def _extract_cells_sql(body_sql: str, columns: Sequence[str]) -> str:
    fields = [name.upper() for name in columns]
    element_type = f"struct<{','.join(f'{name}:string' for name in fields)}>"
    return _drop_header_sql(parse_object_array(body_sql, element_type, fields[0]))


def _drop_header_sql(array_sql: str) -> str:
    return f"IF(http_status < 400, filter({array_sql}, (element, i) -> i > 0), NULL)"
