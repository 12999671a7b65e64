"""Refresh the stored cube by appending exports, upserting cells or overwriting series.

Each refresh mode writes only the affected partitions.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from statcube.functions.sql import UTC_NOW, named_columns
from statcube.jobs.export import Export
from statcube.operators.impact import compute_refresh_impact
from statcube.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    apply_bloom_filter,
)
from statcube.operators.replies import decode_cells
from statcube.operators.revisions import (
    CELL_ID_COLUMNS,
    compute_cell_upserts,
    merge_cell_versions,
    get_latest_downloads,
    to_cell_versions,
)
from statcube.operators.skew import KeyLoad, with_row_numbers
from statcube.sources.keyed_table import KeyedTable
from statcube.sources.releases import publish
from statcube.sources.storage import checkpoint, exists, rename
from statcube.sources.tables import CODE_COLUMNS, CUBE_COLUMNS, CUBE_SCHEMA, read_table
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, CubeSpec


def append_export(export: Export, tables_dir: str, name: str | None = None) -> None:
    """Append an export's cells to ``cube_cells`` in ``tables_dir``, after all existing rows.

    Earlier harvests of the same cells are retained for revision histories and streams to read.
    Each request gets its own ``row_ord`` range, preserving source order without sorting the cells.
    The append is atomic, and is skipped if an export was already appended under this ``name``.
    """
    cells = export.cells
    request_key = ["tabela_id", "territory", "chunk_no"]
    spark = cells.sparkSession
    path = f"{tables_dir}/cube_cells.parquet"
    staging_path = f"{path}/_{uuid.uuid4().hex}"
    target_path = f"{path}/export-{name or uuid.uuid4().hex}"
    if exists(spark, target_path):
        return
    max_row_ord = 0
    if exists(spark, path):
        max_row_ord = (
            read_table(spark, tables_dir, "cube_cells").agg(F.max("row_ord")).first()[0]
            or 0
        )
    request_sizes = checkpoint(
        cells.groupBy(*request_key).agg(
            *named_columns(size="max(cell_no)", harvest="0")
        )
    )
    stride = request_sizes.agg(F.max("size")).first()[0] or 0
    offsets = with_row_numbers(request_sizes, ["harvest"], request_key).selectExpr(
        *request_key, f"{max_row_ord} + (pos - 1) * {stride} AS start"
    )
    new_rows = cells.join(
        broadcast_if_small(offsets, counted_as=request_sizes), request_key
    ).selectExpr(
        "start + cell_no AS row_ord", f"{UTC_NOW} AS harvested_at", *CUBE_COLUMNS
    )
    new_rows.write.parquet(staging_path)
    rename(spark, staging_path, target_path)


def get_cell_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the cube table with one row per cell, including the change from its latest download."""
    schema = (
        "table_id bigint, cell_key string, v string, previous_v string,"
        " updated_at timestamp_ntz, change_kind string"
    )
    return KeyedTable(spark, path, schema, CELL_ID_COLUMNS)


def load_cells(table: KeyedTable, cube: DataFrame) -> None:
    """Overwrite a cell table (:func:`get_cell_table`) with each cell's latest row in ``cube``."""

    def get_latest_cells(df: DataFrame, key: Sequence[str]) -> DataFrame:
        cells = merge_cell_versions(df, key).fillna("", ["v"])
        return cells.selectExpr(
            *key,
            "v",
            "v AS previous_v",
            "harvested_at AS updated_at",
            "'unchanged' AS change_kind",
        )

    versions = to_cell_versions(cube)
    key_load = KeyLoad.measure(versions, CELL_ID_COLUMNS)
    if not key_load.is_even:
        # Pre-aggregate hot keys map-side so that their rows are not all shuffled to one task.
        is_hot = expr(f"{key_load.pieces_of_row()} > 1")
        versions = versions.filter(~is_hot).unionByName(
            merge_cell_versions(versions.filter(is_hot))
        )
    table.overwrite(versions, get_latest_cells)


def upsert_responses(table: KeyedTable, responses: DataFrame) -> None:
    """Upsert new and revised cells from value responses into a cell table (:func:`get_cell_table`)."""
    downloaded = decode_cells(
        responses, ("table_id", "fetched_at"), ("v", *CODE_COLUMNS)
    )
    incoming = checkpoint(get_latest_downloads(downloaded))
    existing = prefilter_by_keys(table.read_around(incoming), incoming, ["table_id"])
    table.upsert(
        compute_cell_upserts(
            apply_bloom_filter(existing, incoming, CELL_ID_COLUMNS), incoming
        )
    )


def get_series_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the long-format cube table keyed by series, including duplicates.

    ``row_ord`` orders the rows within a series. A harvest already clusters rows by series, so each
    series spans few files without a shuffle.
    """
    schema = f"territory string, row_ord bigint, {CUBE_SCHEMA}"
    return KeyedTable(spark, path, schema, ("tabela_id", "territory"), hashed=False)


def load_series(table: KeyedTable, cube: DataFrame) -> None:
    """Overwrite a series table (:func:`get_series_table`) with every row of the long-format cube."""
    territory_expr = (
        "concat('n', coalesce(nc, ''), '/', coalesce(d1c, '')) AS territory"
    )
    table.overwrite(cube.selectExpr(territory_expr, "row_ord", *CUBE_COLUMNS))


def report_impact(
    cube: DataFrame, export: Export, folder: str, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Publish a report in ``folder`` of how :func:`replace_series` would change dashboard indicators.

    The cube is not modified. The report keeps its schema when there are no changes.
    """
    changes = compute_refresh_impact(cube, export.cells, export.replaced_series(), spec)
    return publish(changes, folder, "impact")


def replace_series(table: KeyedTable, export: Export) -> DataFrame:
    """Overwrite each exported series in a series table (:func:`get_series_table`), even if empty.

    Returns the change type of every stored or requested series, with row counts from the table.
    """
    before = table.read()
    exported_keys = export.replaced_series().withColumnRenamed("table_id", "tabela_id")
    source_order = "shiftleft(bigint(chunk_no), 32) + cell_no AS row_ord"
    table.replace(
        exported_keys, export.cells.selectExpr("territory", source_order, *CUBE_COLUMNS)
    )

    def tag_rows(
        df: DataFrame, tag_expr: str, id_column: str = "tabela_id"
    ) -> DataFrame:
        return df.selectExpr(
            f"{id_column} AS table_id", "territory", f"{tag_expr} AS tag"
        )

    requested = tag_rows(
        export.ledger, "nvl2(reason, 'failed', 'exported')", "table_id"
    )
    tagged = (
        tag_rows(before, "'before'")
        .union(tag_rows(table.read(), "'after'"))
        .union(requested)
    )
    change_kind = """CASE
        WHEN any(tag = 'failed') THEN 'failed'
        WHEN NOT any(tag = 'exported') THEN 'untouched'
        WHEN any(tag = 'before') THEN 'replaced'
        ELSE 'added'
    END"""
    return tagged.groupBy(*SERIES_KEY).agg(
        *named_columns(
            change_kind=change_kind,
            rows_before="count_if(tag = 'before')",
            rows_after="count_if(tag = 'after')",
        )
    )
