"""Change tracking for published cells across harvests: latest versions, upserts and history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from statcube.functions.numbers import parse_amount
from statcube.functions.sql import named_columns
from statcube.operators.cube import CELL_KEY, Slice, filter_slices, to_readings
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.rows import latest_per_key
from statcube.operators.skew import KeyLoad, with_row_numbers
from statcube.spec import HOUSEHOLD_SIZE, SERIES_YEAR_KEY, CubeSpec

CELL_ID_COLUMNS = ("table_id", "cell_key")


def get_latest_cells(cube: DataFrame) -> DataFrame:
    """Return the most recently harvested row of each cell, with the cell's occurrence count."""
    return merge_cell_versions(to_cell_versions(cube))


def to_cell_versions(cube: DataFrame) -> DataFrame:
    """Project each cube row to the schema of :func:`get_latest_cells`, with ``times_seen`` = 1."""
    version_cols = named_columns(
        table_id="tabela_id", cell_key=CELL_KEY, times_seen="1L"
    )
    return cube.select("row_ord", "harvested_at", "v", *version_cols)


def merge_cell_versions(
    cells: DataFrame, key_cols: Sequence[str] = CELL_ID_COLUMNS
) -> DataFrame:
    """Merge partial results of :func:`get_latest_cells` into the result for the whole cube.

    ``key_cols`` may include extra columns that are functionally dependent on the cell.
    """
    latest_sql = (
        "max_by(struct(row_ord, harvested_at, v), struct(harvested_at, row_ord))"
    )
    merged_df = cells.groupBy(*key_cols).agg(
        *named_columns(latest=latest_sql, times_seen="sum(times_seen)")
    )
    return merged_df.select(*key_cols, "latest.*", "times_seen")


def get_latest_downloads(decoded_cells: DataFrame) -> DataFrame:
    """Return the latest value and fetch time of each cell in the decoded replies."""
    keyed_df = decoded_cells.selectExpr(
        "table_id", f"{CELL_KEY} AS cell_key", "v", "fetched_at", "reply_id", "cell_no"
    )
    return latest_per_key(
        keyed_df, CELL_ID_COLUMNS, ["fetched_at", "reply_id", "cell_no"]
    )


def compute_cell_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert into the stored cell table from the latest downloads.

    A download is ignored if it is older than the stored version, or has the same timestamp and
    raw value.
    """
    previous_df = stored.selectExpr(
        *CELL_ID_COLUMNS, "v AS previous_v", "updated_at AS stored_at"
    )
    upserts_df = incoming.join(
        hint_shuffle_join(previous_df), list(CELL_ID_COLUMNS), "left"
    ).filter(
        "stored_at IS NULL OR fetched_at > stored_at OR fetched_at = stored_at AND v <> previous_v"
    )
    return upserts_df.selectExpr(
        *CELL_ID_COLUMNS,
        "v",
        "previous_v",
        "fetched_at AS updated_at",
        """CASE WHEN stored_at IS NULL THEN 'inserted' WHEN v <> previous_v THEN 'updated'
            ELSE 'unchanged' END AS change_kind""",
    )


def build_revision_history(cube: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's amounts and their validity intervals."""
    order_cols = ["harvested_at", "row_ord"]
    readings_df = cube.selectExpr(
        "tabela_id AS table_id",
        f"{CELL_KEY} AS cell_key",
        *order_cols,
        f"struct({parse_amount('v')} AS amount) AS reading",
    )
    key_load = KeyLoad.measure(readings_df, CELL_ID_COLUMNS)
    changes_df = (
        with_row_numbers(
            readings_df, CELL_ID_COLUMNS, order_cols, carry="reading", load=key_load
        )
        .filter("pos = 1 OR reading.amount IS DISTINCT FROM earlier.amount")
        .selectExpr(
            *CELL_ID_COLUMNS,
            *order_cols,
            "reading.amount",
            "earlier.amount AS previous_amount",
            "group_size AS cell_rows",
            "struct(harvested_at, pos AS row_no) AS start",
        )
    )
    return with_row_numbers(
        changes_df, CELL_ID_COLUMNS, order_cols, carry="start", load=key_load
    ).selectExpr(
        *CELL_ID_COLUMNS,
        "int(pos) AS version_no",
        "amount",
        "previous_amount",
        "harvested_at AS valid_from",
        "following.harvested_at AS valid_to",
        "coalesce(following.row_no, cell_rows + 1) - start.row_no AS row_count",
    )


def get_focus_as_of(
    selections: DataFrame, cube: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Return the focus count as of each selection's timestamp, along with the current count.

    This as-of join unions selections and versions into one timeline per series and year, so the
    cost scales with their sum rather than their product. On ties, the version sorts first.
    """
    readings_df = to_readings(cube, keep=["harvested_at"])
    versions_df = filter_slices(
        readings_df, spec, Slice("count", categories=[spec.focus])
    ).selectExpr(
        *SERIES_YEAR_KEY,
        "harvested_at AS moment",
        "row_ord",
        "struct(row_ord, amount) AS version",
    )
    selections_df = selections.selectExpr(
        *SERIES_YEAR_KEY, "selected_at AS moment", "selection_id"
    )
    key_load = KeyLoad.measure(
        versions_df.unionByName(selections_df, allowMissingColumns=True),
        SERIES_YEAR_KEY,
    )
    events_df = versions_df.unionByName(
        selections_df.distinct(), allowMissingColumns=True
    )
    timeline_df = with_row_numbers(
        events_df,
        SERIES_YEAR_KEY,
        ["moment", "selection_id", "row_ord"],
        "version",
        key_load,
    )
    return timeline_df.filter("selection_id IS NOT NULL").selectExpr(
        "selection_id",
        "earlier.row_ord AS then_row_ord",
        "earlier.amount AS then_amount",
        "final.row_ord AS now_row_ord",
        "final.amount AS now_amount",
        "IF(earlier IS NULL, NULL, earlier.amount IS DISTINCT FROM final.amount) AS revised",
    )
