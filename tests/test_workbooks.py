"""Tests for lossless XLSX round trips and for reading workbooks written by other tools."""

import io
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from statcube.jobs import workbooks
from statcube.sources import xlsx
from statcube.sources.tables import CUBE_COLUMNS, CUBE_SCHEMA, read_table
from statcube.sources.workbooks import read_workbooks, write_workbooks
from tests.builders import FOCUS, make_cell, table
from tests.compare import assert_same_rows
from tests.shuffles import get_shuffles

# Synthetic text fragments that could be misread as XML markup or escape sequences.
EDGE_CASE_FRAGMENTS = [
    "<c>",
    "</row>",
    "<si>",
    "&amp;",
    "_x0041_",
    "_x0041",
    "\r\n",
    *'\x00\x85 📊"_',
]
TEXT_STRATEGY = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


def decode_rows(
    content: bytes, columns: list[str], sheet: str | None = None
) -> list[tuple]:
    batches = xlsx.decode_workbook(content, columns, sheet)
    column_batches = ([column.to_pylist() for column in batch] for *_, batch in batches)
    return [row for batch in column_batches for row in zip(*batch, strict=True)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            TEXT_STRATEGY, st.none() | st.integers(-(2**63), 2**63 - 1), TEXT_STRATEGY
        ),
        min_size=1,
    )
)
def test_arbitrary_cells_round_trip_as_well_formed_xml(rows):
    schema = pa.schema({"a": pa.string(), "n": pa.int64(), "b": pa.string()})
    batch = pa.record_batch(list(map(list, zip(*rows, strict=True))), schema)
    content, row_counts = xlsx.encode_workbook(
        [("R&D {1} 100%", [batch] * 9), ("outra", [batch])]
    )
    assert row_counts == {"R&D {1} 100%": 9 * len(rows), "outra": len(rows)}
    expected = [(b, None if n is None else str(n), a, None) for a, n, b in rows]
    assert (
        decode_rows(content, ["B", "n", "a", "absent"], "R&D {1} 100%") == expected * 9
    )
    with ZipFile(io.BytesIO(content)) as archive:
        for part in archive.namelist():
            ElementTree.fromstring(archive.read(part))


def test_decodes_shared_strings_cell_references_and_namespace_prefixes():
    content, _ = xlsx.encode_workbook([("dados", [pa.record_batch({"a": ["x"]})])])
    with ZipFile(io.BytesIO(content)) as base_archive:
        parts = {
            name: base_archive.read(name).decode() for name in base_archive.namelist()
        }
    rels_path = "xl/_rels/workbook.xml.rels"
    parts[rels_path] = parts[rels_path].replace(
        "</Rel",
        '<Relationship Id="s" Type="x/sharedStrings" Target="/xl/texts.xml"/></Rel',
    )
    parts["xl/texts.xml"] = """<sst xmlns="m"><si><t>V</t></si><si><t>D2N</t></si>
        <si><r><t>ri</t></r><r><t>co</t></r><rPh><t>som</t></rPh></si></sst>"""
    parts[
        "xl/worksheets/sheet1.xml"
    ] = """<x:worksheet xmlns:x="m"><x:cols><x:col/></x:cols>
        <x:sheetData><x:row r="1"><x:c r="B1" t="s"><x:v>0</x:v></x:c>
        <x:c r="AA1" t="s"><x:v>1</x:v></x:c></x:row>
        <x:row r="2"><x:c r="B2" s="1"/><x:c r="Z2"/><x:c><x:f>1+1</x:f><x:v>2</x:v></x:c>
        </x:row><x:row r="3"><x:c r="B3" t="s"><x:v>2</x:v></x:c></x:row></x:sheetData>
        <x:conditionalFormatting/></x:worksheet>"""
    external_workbook = io.BytesIO()
    with ZipFile(external_workbook, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    assert decode_rows(external_workbook.getvalue(), ["v", "d2n"]) == [
        (None, "2"),
        ("rico", None),
    ]


def test_rejects_oversized_sheets_and_sheet_name_collisions():
    with pytest.raises(ValueError, match="at most"):
        xlsx.encode_workbook(
            [("a", [pa.record_batch({"a": pa.nulls(xlsx.MAX_ROWS + 1)})])]
        )
    with pytest.raises(ValueError, match="two sheets"):
        xlsx.encode_workbook(
            ("x" * 31 + suffix, [pa.record_batch({"a": [1]})]) for suffix in "ab"
        )


def test_long_text_round_trips_through_overflow_sheet():
    texts = [
        "x" * 32_767,
        "x" * 32_768,
        "x" * 40_000 + "y",
        "📊" * 17_000,
        "_x0041_<" * 9000,
        None,
    ]
    content, row_counts = xlsx.encode_workbook(
        [("a", [pa.record_batch({"a": texts * 2})])]
    )
    assert row_counts == {"a": 12} and decode_rows(content, ["a"]) == [
        (text,) for text in texts * 2
    ]
    with ZipFile(io.BytesIO(content)) as archive:
        shared_strings = ElementTree.fromstring(
            archive.read("xl/sharedStrings.xml")
        ).itertext()
    assert (
        max(len(text.encode("utf-16-le")) for text in shared_strings)
        == 2 * xlsx.MAX_CELL_LENGTH
    )


def test_tables_share_workbook_unless_aliases_collide(spark, tmp_path):
    aliases = {1: "casas", 2: "renda", 3: "CASAS", 4: "idade"}
    rows = [
        make_cell(2024, FOCUS, i, table_id=i, tabela_nome=alias)
        for i, alias in aliases.items()
    ]
    cube_df = table(spark, "cube_cells", [*rows, rows[1] | {"fonte": "longa " * 9000}])
    manifest_df = workbooks.write_aliased_workbooks(
        cube_df, str(tmp_path), "tabela_nome", 2, rows_per_sheet=1
    )
    assert sorted(row[:2] for row in manifest_df.collect()) == [
        ("tables-1-1.xlsx", "casas"),
        ("tables-1-1.xlsx", "renda"),
        ("tables-1-2.xlsx", "idade"),
        ("tables-2-1.xlsx", "CASAS"),
        ("tables-2-1.xlsx", "renda"),
    ]
    actual_df = read_workbooks(spark, str(tmp_path), CUBE_SCHEMA)
    assert_same_rows(actual_df.select(*CUBE_COLUMNS), cube_df.select(*CUBE_COLUMNS))
    dashboard_rows = workbooks.read_dashboard_workbooks(
        spark, str(tmp_path), "renda"
    ).collect()
    assert len({row.row_ord for row in dashboard_rows}) == 2


def test_full_cube_round_trips(spark, sample, tmp_path):
    cube_df = read_table(spark, sample, "cube_cells")
    manifest_df = workbooks.write_dashboard_workbooks(
        cube_df, str(tmp_path), rows_per_file=20_000
    )
    assert sum(row.row_count for row in manifest_df.collect()) == cube_df.count()
    actual_df = read_workbooks(spark, str(tmp_path), f"row_ord bigint, {CUBE_SCHEMA}")
    columns = ["row_ord", *CUBE_COLUMNS]
    assert_same_rows(actual_df.select(columns), cube_df.select(columns))


def test_splits_large_table_into_consecutive_files(spark, hot_keys, tmp_path):
    cells = [
        make_cell(2020, FOCUS, i, row_ord=-i, tabela_nome=f"nome/{i}")
        for i in range(25)
    ]
    cube_df = table(
        spark, "cube_cells", [*cells, make_cell(2020, FOCUS, None, table_id=-2)]
    )
    workbooks.write_table_workbooks(cube_df, str(tmp_path), rows_per_file=10)
    assert sorted(workbooks.verify_table_workbooks(spark, str(tmp_path)).collect()) == [
        (-2, 1, "_2_", 1, "", "", 0),
        (1, 1, "1_nome_24", 10, "24", "15", 20),
        (1, 2, "1_nome_14", 10, "14", "5", 15),
        (1, 3, "1_nome_4", 5, "4", "0", 5),
    ]


def test_large_table_sort_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    def get_max_partition_size(df) -> int:
        return max(n for _, n in df.groupBy(spark_partition_id()).count().collect())

    def capture_write_args(df, output_dir, **options) -> None:
        captured.update(options, rows=df)

    captured = {}
    monkeypatch.setattr(workbooks, "ROWS_PER_SORT", 10)
    monkeypatch.setattr(workbooks, "write_workbooks", capture_write_args)
    cells = [make_cell(2020, FOCUS, i, table_id=min(i, 300)) for i in range(500)]
    workbooks.write_table_workbooks(table(spark, "cube_cells", cells), str(tmp_path))
    assert (
        max(
            get_max_partition_size(captured["rows"]),
            get_max_partition_size(captured["pieces"]),
        )
        <= 25
    )
    assert get_shuffles(captured["rows"])[-1].tasks == 30


@pytest.mark.parametrize("rows_per_file", [25, xlsx.MAX_ROWS])
def test_chunked_sort_produces_same_workbooks(
    spark, tmp_path, monkeypatch, rows_per_file
):
    cells = [
        make_cell(
            2020,
            FOCUS,
            i if i % 7 else None,
            table_id=i % 3,
            row_ord=-i,
            tabela_nome=f"nome {i}",
        )
        for i in range(120)
    ]
    edge_cases = [
        cells[5],
        make_cell(None, None, "", row_ord=None),
        make_cell(2020, FOCUS, 1, table_id=9),
    ]
    cube_df = table(spark, "cube_cells", cells + edge_cases)

    def export_and_read(output_dir: str) -> tuple[list, list]:
        manifest = workbooks.write_table_workbooks(
            cube_df, output_dir, rows_per_file
        ).collect()
        actual_df = read_workbooks(spark, output_dir, CUBE_SCHEMA).orderBy(
            "file_name", "row_no"
        )
        return sorted(manifest), actual_df.collect()

    expected = export_and_read(str(tmp_path / "whole"))
    monkeypatch.setattr(workbooks, "ROWS_PER_SORT", 9)
    monkeypatch.setattr(
        "statcube.sources.storage.work_folder", lambda *_: f"{tmp_path}/a b+100%"
    )
    assert (
        export_and_read(str(tmp_path / "pieces")) == expected
        and len(expected[1]) == 123
    )


def test_empty_cube_writes_no_workbooks_and_null_table_id_raises(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbooks, "ROWS_PER_SORT", 1)
    assert workbooks.write_table_workbooks(
        table(spark, "cube_cells", []), str(tmp_path)
    ).isEmpty()
    null_id_df = table(
        spark, "cube_cells", [make_cell(2020, FOCUS, 1, table_id=None)] * 2
    )
    with pytest.raises(Exception, match="cannot be the name"):
        workbooks.write_table_workbooks(null_id_df, str(tmp_path))


def test_verification_aggregates_rows_before_sorting(spark, tmp_path, capsys):
    value_expr = "IF(id = 0, NULL, string(id)) AS v"
    cube_df = table(spark, "cube_cells", [make_cell(2020, FOCUS, 1)]).drop(
        "row_ord", "v"
    )
    cube_df = (
        spark.range(20_000).selectExpr("id AS row_ord", value_expr).crossJoin(cube_df)
    )
    workbooks.write_table_workbooks(cube_df, str(tmp_path))
    summary_df = workbooks.verify_table_workbooks(spark, str(tmp_path))
    summary_df.explain()
    plan_above_reader = capsys.readouterr().out.partition("MapInArrow")[0]
    assert "Sort" not in plan_above_reader.rpartition("Exchange")[2]
    assert summary_df.collect() == [(1, 1, "1_", 20_000, "", "19999", 88_889)]


def test_avoids_shuffling_wide_rows_and_file_contents(spark, sample, tmp_path, capsys):
    cube_df = read_table(spark, sample, "cube_cells")
    workbooks._assign_file_numbers(cube_df, rows_per_file=1000).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    workbooks.write_dashboard_workbooks(cube_df.limit(5), str(tmp_path))
    read_workbooks(spark, str(tmp_path), "v string").explain()
    assert "ReadSchema: struct<path:string>" in capsys.readouterr().out


def test_export_overwrites_previous_output_atomically(spark, tmp_path):
    output_dir = str(tmp_path / "meus livros")

    def export_rows(*rows) -> None:
        df = spark.createDataFrame(
            list(rows), "file_name string, sheet_name string, n int"
        )
        write_workbooks(df.coalesce(1), output_dir)

    def read_values(sheet=None) -> list[int]:
        return sorted(
            row.n for row in read_workbooks(spark, output_dir, "n int", sheet).collect()
        )

    assert read_values() == []
    export_rows(("a.xlsx", "um", 1), ("a.xlsx", "dois", 2), ("b.xlsx", "um", 3))
    assert (read_values(), read_values("um")) == ([1, 2, 3], [1, 3])
    with pytest.raises(Exception, match="cannot be the name"):
        export_rows(("a.xlsx", "um", 4), ("../b.xlsx", "um", 5))
    assert read_values() == [1, 2, 3]
    export_rows(("a.xlsx", "um", 6))
    assert read_values() == [6]
    assert [file.name for file in (tmp_path / "meus livros/current").iterdir()] == [
        "a.xlsx"
    ]
    export_rows()
    assert read_values() == []
