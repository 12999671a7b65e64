"""Track harvest outcomes per series. A failed request discards its series but no others."""

from pyspark.sql import DataFrame

from statcube.functions.sql import literal, named_columns
from statcube.operators.skew import lookup_join
from statcube.sources.tables import CELL_COLUMNS
from statcube.spec import SERIES_KEY, SOURCE_LABEL

FAILURES_SCHEMA = (
    "table_id bigint, territory string, table_name string, reason string, chunk_no int,"
    " error_text string"
)
LEDGER_SCHEMA = f"{FAILURES_SCHEMA}, cell_count bigint"
LEDGER_TOTALS = {
    "tables_requested": "count(*)",
    "tables_exported": "count(*) - count(reason)",
    "errors": "count(reason)",
    "cells_exported": "coalesce(sum(cell_count), 0)",
}

_ERROR_TEXT = """CASE failure.outcome
    WHEN 'no_descriptor' THEN 'neither endpoint described the table'
    WHEN 'unknown_territory' THEN 'not requested, as the territory is unknown'
    WHEN 'empty_selector' THEN 'not requested, as a filter lists no category'
    WHEN 'no_reply' THEN concat('request ', failure.chunk_no, ' was never answered')
    WHEN 'timeout' THEN concat(
        'request ', failure.chunk_no, ' got no answer', coalesce(': ' || failure.error, ''))
    WHEN 'bad_status' THEN concat('request ', failure.chunk_no, ' got HTTP ', failure.http_status)
    WHEN 'bad_body' THEN concat('request ', failure.chunk_no, ' got no JSON array of objects')
END"""


def build_series_ledger(results: DataFrame) -> DataFrame:
    """Return one row per requested series with its first failure, if any, and exported cell count."""
    first_failure = """min_by(struct(outcome, chunk_no, http_status, error), coalesce(chunk_no, 0))
        FILTER (WHERE outcome <> 'ok')"""
    series = results.groupBy(*SERIES_KEY, "table_name").agg(
        *named_columns(failure=first_failure, cells="sum(cell_count)")
    )
    return series.selectExpr(
        *SERIES_KEY,
        "table_name",
        "failure.outcome AS reason",
        "failure.chunk_no",
        f"{_ERROR_TEXT} AS error_text",
        "IF(failure IS NULL, cells, 0) AS cell_count",
    )


def build_failure_log(ledger: DataFrame) -> DataFrame:
    """Return the ledger entries of the failed series."""
    return ledger.filter("reason IS NOT NULL").drop("cell_count")


def build_run_report(ledger: DataFrame) -> DataFrame:
    """Count requested, exported and failed tables per territory; empty tables count as exported."""
    outcome = "IF(count(reason) = 0, 'ok', 'errors')"
    return ledger.groupBy("territory").agg(
        *named_columns(**LEDGER_TOTALS, outcome=outcome)
    )


def select_harvested_cells(
    decoded: DataFrame, ledger: DataFrame, source: str = SOURCE_LABEL
) -> DataFrame:
    """Select cube rows from decoded requests, excluding series marked as failed in a stored ledger.

    The supplied table name takes precedence over the descriptor's unless it is empty.
    """
    failed_series = ledger.filter("reason IS NOT NULL").select(*SERIES_KEY)
    cells = decoded.filter("cell_no IS NOT NULL")
    return lookup_join(
        cells, failed_series, SERIES_KEY, "chunk_no, cell_no", "anti"
    ).selectExpr(
        "territory",
        "chunk_no",
        "cell_no",
        "table_id AS tabela_id",
        "coalesce(nullif(table_name, ''), nome) AS tabela_nome",
        "assunto",
        "pesquisa",
        "periodo_disponibilidade",
        f"{literal(source)} AS fonte",
        *CELL_COLUMNS,
    )
