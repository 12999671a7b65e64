"""Write and read the cube as Excel workbooks, for end users and for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, when

from statcube.functions.sql import named_columns
from statcube.functions.text import fold_case, sheet_name
from statcube.operators.cube import to_readings
from statcube.operators.joins import broadcast_if_small
from statcube.operators.skew import with_row_numbers
from statcube.sources.storage import checkpoint
from statcube.sources.tables import CUBE_COLUMNS
from statcube.sources.workbooks import read_workbooks, write_workbooks
from statcube.sources.xlsx import MAX_ROWS
from statcube.spec import DEFAULT_ROLES, DimensionRoles

DASHBOARD_SHEET = "domicilios_numero_moradores"
TABLE_SHEET = sheet_name("concat(tabela_id, '_', coalesce(tabela_nome, ''))")
SHEETS_PER_FILE = 16
# A full cube row takes about 600 bytes in a sort, so a full sheet is too large for one task.
ROWS_PER_SORT = 125_000


def write_table_workbooks(
    cube: DataFrame, folder: str, rows_per_file: int = MAX_ROWS
) -> DataFrame:
    """Write each table in source order to one or more ``<table>-<file_no>.xlsx`` files.

    Each sheet is named after the table id and the table name in its first row. Small tables are
    sorted by the task that writes them; large tables are range-partitioned and sorted by several
    tasks. Returns the manifest.
    """
    table_sizes = checkpoint(cube.groupBy("tabela_id").count())
    rows = _assign_file_numbers(
        cube.select("row_ord", *CUBE_COLUMNS), rows_per_file, table_sizes
    )
    file_key = ["tabela_id", "file_no"]
    name_columns = named_columns(
        file_name="concat(tabela_id, '-', file_no, '.xlsx')", sheet_name=TABLE_SHEET
    )

    def to_sheet_rows(partitioned: DataFrame) -> DataFrame:
        return partitioned.sortWithinPartitions(*file_key, "row_ord").select(
            *name_columns, *CUBE_COLUMNS
        )

    is_large = col("count") > ROWS_PER_SORT
    row_totals = (
        F.sum(when(condition, col("count"))) for condition in (is_large, ~is_large)
    )
    large_partitions, small_partitions = table_sizes.select(
        [ceil(n / ROWS_PER_SORT) for n in row_totals]
    ).first()
    large_sheets = None
    if large_partitions:
        large_tables = broadcast_if_small(
            table_sizes.filter(is_large).select("tabela_id")
        )
        large_rows = rows.join(large_tables, "tabela_id", "semi")
        large_sheets = to_sheet_rows(
            large_rows.repartitionByRange(large_partitions, *file_key, "row_ord")
        )
        rows = rows.join(large_tables, "tabela_id", "anti")
    # File sizes are skewed, so use more partitions than usual to balance the load.
    min_partitions = 2 * int(cube.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small_sheets = to_sheet_rows(
        rows.repartition(max(min_partitions, small_partitions or 0), *file_key)
    )
    return write_workbooks(small_sheets, folder, one_sheet=True, pieces=large_sheets)


def write_aliased_workbooks(
    cube: DataFrame,
    folder: str,
    alias_expr: str,
    sheets_per_file: int = SHEETS_PER_FILE,
    rows_per_sheet: int = MAX_ROWS,
) -> DataFrame:
    """Write a stored cube with one sheet per table, named by the SQL expression ``alias_expr``.

    A few tables fit in one workbook, ``tables-1-1.xlsx``. The first number increments when a sheet
    name collides with that of another table or of the same table's earlier rows. The second
    increments every ``sheets_per_file`` sheets.
    """
    rows = _assign_file_numbers(cube, rows_per_sheet)
    sheet_key = ["tabela_id", "file_no"]
    sheets = rows.groupBy(*sheet_key).agg(
        *named_columns(sheet_name=f"min_by({alias_expr}, row_ord)")
    )
    sheets = checkpoint(sheets.select("*", *named_columns(tab=fold_case("sheet_name"))))
    numbered_sheets = with_row_numbers(sheets, ["tab"], sheet_key).selectExpr(
        *sheet_key, "sheet_name", "pos AS copy_no"
    )
    file_name = f"concat('tables-', copy_no, '-', (pos - 1) div {sheets_per_file:d} + 1, '.xlsx')"
    sheet_files = with_row_numbers(checkpoint(numbered_sheets), ["copy_no"], sheet_key)
    sheet_files = sheet_files.select(
        *sheet_key, "sheet_name", *named_columns(file_name=file_name)
    )
    num_partitions = int(cube.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        rows.join(broadcast_if_small(sheet_files, counted_as=sheets), sheet_key)
        .repartition(num_partitions, "file_name")
        .sortWithinPartitions("file_name", *sheet_key, "row_ord")
    )
    return write_workbooks(
        sorted_rows.select("file_name", "sheet_name", *CUBE_COLUMNS), folder
    )


def verify_table_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and a summary of ``v`` for each :func:`write_table_workbooks` file."""
    cells = read_workbooks(spark, folder, "tabela_id bigint, v string").fillna(
        "", ["v"]
    )
    file_key = ["file_name", "sheet_name", "tabela_id"]
    boundary_template = "IF(row_no = 1 OR is_last, {}, NULL)"
    # min_by/max_by on strings forces a sort aggregate, so pre-aggregate each sheet's interior rows.
    boundary_columns = named_columns(
        end_no=boundary_template.format("row_no"), end_v=boundary_template.format("v")
    )
    partials = cells.groupBy(*file_key, *boundary_columns).agg(
        *named_columns(size="count(*)", chars="sum(length(v))")
    )
    file_stats = partials.groupBy(*file_key).agg(
        *named_columns(
            row_count="sum(size)",
            first_v="min_by(end_v, end_no)",
            last_v="max_by(end_v, end_no)",
            v_chars="sum(chars)",
        )
    )
    return file_stats.selectExpr(
        "tabela_id AS table_id",
        r"int(regexp_extract(file_name, r'(\d+)\.xlsx')) AS file_no",
        "* EXCEPT (file_name, tabela_id)",
    )


def write_dashboard_workbooks(
    cube: DataFrame, folder: str, rows_per_file: int = 50_000
) -> DataFrame:
    """Write the cube and its ``row_ord`` to dashboard sheets in existing order, without a shuffle."""
    rows = cube.selectExpr(
        "monotonically_increasing_id() AS serial", "row_ord", *CUBE_COLUMNS
    )
    # The ids are consecutive within a partition and jump by billions between partitions.
    sheet_rows = rows.selectExpr(
        f"concat('part-', serial div {rows_per_file:d}, '.xlsx') AS file_name",
        f"'{DASHBOARD_SHEET}' AS sheet_name",
        "* EXCEPT (serial)",
    )
    return write_workbooks(sheet_rows, folder)


def read_dashboard_workbooks(
    spark: SparkSession,
    folder: str,
    sheet: str = DASHBOARD_SHEET,
    roles: DimensionRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Load readings from a folder of workbooks; ``row_ord`` defaults to file name, then row order."""
    string_columns = ("nc", "v", f"d{roles.territory}c")
    string_columns += tuple(
        f"d{slot}n" for slot in (roles.period, roles.measure, roles.category)
    )
    schema = "row_ord bigint, tabela_id bigint, " + ", ".join(
        f"{name} string" for name in string_columns
    )
    cube = read_workbooks(spark, folder, schema, sheet)
    source_order = expr("coalesce(row_ord, shiftleft(file_rank, 32) + row_no)")
    return to_readings(cube.withColumn("row_ord", source_order), roles)


def _assign_file_numbers(
    rows: DataFrame, rows_per_file: int, table_sizes: DataFrame | None = None
) -> DataFrame:
    """Add a ``file_no`` column that splits each table into files of at most ``rows_per_file`` rows.

    File boundaries are found by sorting only the two key columns of oversized tables. Each row is
    then assigned by binary search over those boundaries, without a shuffle. ``table_sizes`` has each
    table's row ``count``, if already computed.
    """
    if table_sizes is None:
        table_sizes = rows.groupBy("tabela_id").count()
    large_tables = checkpoint(table_sizes.filter(f"count > {rows_per_file:d}"))
    max_row_count = large_tables.agg(F.max("count")).first()[0]
    if max_row_count is None:
        return rows.selectExpr("*", "1L AS file_no")
    keys = rows.select("tabela_id", "row_ord").join(
        broadcast_if_small(large_tables), "tabela_id", "semi"
    )
    numbered = with_row_numbers(keys, ["tabela_id"], ["row_ord"])
    file_starts = checkpoint(numbered.filter(f"(pos - 1) % {rows_per_file:d} = 0"))
    boundaries = file_starts.groupBy("tabela_id").agg(
        *named_columns(starts="sort_array(collect_list(row_ord))")
    )
    assigned = rows.join(
        broadcast_if_small(boundaries, counted_as=file_starts), "tabela_id", "left"
    )
    assigned = assigned.withColumn("file_no", lit(1))
    for bit in reversed(range((max_row_count // rows_per_file).bit_length())):
        increment = f"IF(get(starts, file_no + {2**bit - 1}) <= row_ord, {2**bit}, 0)"
        assigned = assigned.withColumn("file_no", expr(f"file_no + {increment}"))
    return assigned.drop("starts")
