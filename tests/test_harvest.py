"""Tests for the catalog, descriptors, requests and exports. All service responses are synthetic."""

import io
import json
import re
from dataclasses import replace

import pytest
import requests

from statcube.jobs import curated, export, refresh, workbooks
from statcube.jobs.catalog import load_catalog
from statcube.jobs.recording import record_harvest
from statcube.operators import catalog, cube, descriptors, manifest, replies
from statcube.plans import harvest
from statcube.sources.journal import RetryPolicy
from statcube.sources.releases import new_release, open_release
from statcube.sources.service import (
    Endpoints,
    LiveService,
    RecordedService,
    http_connection,
)
from statcube.sources.tables import CUBE_COLUMNS, read_table
from tests.builders import (
    FOCUS,
    at,
    make_catalog_page,
    make_cell,
    descriptor,
    table,
    values,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows, run_reference_sql

TWO_CELLS = values([make_cell(2024, FOCUS, 10), make_cell(2025, FOCUS, "7,5")])
NO_RETRY = RetryPolicy(attempts=1)
OVERSIZED_DESCRIPTOR = descriptor(categories=(60_000,))


@pytest.fixture
def service(spark, tmp_path) -> RecordedService:
    """Table 1 succeeds, 2 fails in its second chunk, 3 has no descriptor and 4 has no cells."""
    folder = write_tables(
        tmp_path / "recorded",
        catalog_pages=[make_catalog_page(4, 3, 2, 1)],
        descriptor_replies=[
            {"table_id": 1, "body": descriptor()},
            {"table_id": 2, "body": OVERSIZED_DESCRIPTOR},
            {"table_id": 4, "body": descriptor()},
        ],
        value_replies=[
            {"table_id": 1, "body": TWO_CELLS},
            {"table_id": 1, "sliced": True, "body": TWO_CELLS},
            {"table_id": 2, "body": TWO_CELLS},
            {"table_id": 2, "chunk_no": 1, "http_status": 503},
            {"table_id": 4, "body": "[]"},
        ],
    )
    return RecordedService(spark, folder)


def test_table_name_comes_from_first_link_with_a_name(spark):
    html = """<a href="/tabela/007">7</a><a href="/tabela/007">Sete <b>é</b>&nbsp;</a>
        <a href="/tabela/7">Outro nome</a><a href="/tabela/8?x=1">Consulta</a>
        <a href="/tabela/9"> </a><a href="http://b.example/tabela/3">Fora</a>
        <a href="/tabela/9223372036854775808">Enorme</a><a>"""
    catalog_df = catalog.extract_catalog(
        table(spark, "catalog_pages", [{"html": html}])
    )
    assert sorted(map(tuple, catalog_df.collect())) == [
        (3, "Fora", "http://b.example/tabela/3"),
        (7, "Sete é", "https://dados.example/tabela/007"),
    ]
    assert [
        catalog.limit_catalog(catalog_df, limit).count() for limit in (None, 0, 1)
    ] == [2, 2, 1]
    with pytest.raises(ValueError, match="negative"):
        catalog.limit_catalog(catalog_df, -1)


def test_catalog_is_cached_until_refreshed_or_corrupted(spark, service, tmp_path):
    location = tmp_path / "catalog"
    updated_folder = write_tables(
        tmp_path / "later", catalog_pages=[make_catalog_page(9)]
    )
    updated_service = RecordedService(spark, updated_folder)
    assert load_catalog(spark, service, str(location)).report()["count"] == 4
    json_lines = "".join(part.read_text() for part in sorted(location.rglob("*.json")))
    assert [json.loads(line)["table_id"] for line in json_lines.splitlines()] == [
        1,
        2,
        3,
        4,
    ]
    assert "nº" in json_lines
    assert (
        load_catalog(
            spark, RecordedService(spark, "nowhere"), str(location)
        ).tables.count()
        == 4
    )
    assert (
        load_catalog(spark, updated_service, str(location), refresh=True).tables.count()
        == 1
    )
    for marker in location.glob("*/_PUBLISHED"):
        marker.unlink()
    assert load_catalog(spark, service, str(location)).tables.count() == 4


def test_mistyped_descriptor_fields_default_to_empty_not_null(spark):
    primary = """{"Nome": 1.50, "Assunto": ["x"], "Pesquisa": true, "Variaveis": {"Id": 1},
        "Classificacoes": [5, null, {"Id": 1.0}, {"Id": 2, "Nome": {}, "Categorias": "[]"}],
        "Periodos": [{"Codigo": 2016.0}, {"Codigo": []}, {"Codigo": ""}]}"""
    fallback = """{"Nome": "a", "Nome": "b", "Pesquisa": {"Nome": "P"}, "Variaveis": [
        {"Id": 1, "UnidadeDeMedida": [{"Unidade": "%"}]},
        {"Id": 2, "UnidadeDeMedida": {"Nome": "Mil"}}],
        "Periodos": {"Periodos": [{"Codigo": 999}, {"Codigo": 2016}]}}"""
    rows = [
        {"body": primary},
        {"table_id": 2, "endpoint": "fallback", "body": fallback},
    ]
    descriptors_df = descriptors.describe_tables(
        table(spark, "descriptor_replies", rows)
    )
    primary_row, fallback_row = sorted(descriptors_df.collect())
    assert primary_row[2:] == (
        "1.50",
        "",
        "",
        "",
        [],
        [(2, "", [])],
        [("2016.0", "", ""), ("", "", "")],
    )
    assert fallback_row[2:7] == (
        "b",
        "P",
        "P",
        "2016 a 999",
        [(1, "", "%"), (2, "", "Mil")],
    )


def test_chunks_cover_every_period_once_in_order(spark):
    cases = {
        1: (8, (7, 2), [8]),
        2: (4, (250, 100), [4]),
        3: (10, (250, 100), [4, 4, 2]),
        4: (3, (300, 200), [2, 1]),
        5: (2, (500, 300), [1, 1]),
        6: (3, (100,) * 10, [1, 1, 1]),
    }
    rows = [
        {"table_id": i, "body": descriptor(range(c[0]), c[1])} for i, c in cases.items()
    ]
    descriptors_df = descriptors.describe_tables(
        table(spark, "descriptor_replies", rows)
    )
    series_df = manifest.build_series_requests(descriptors_df)
    manifest_rows = manifest.request_manifest(series_df).orderBy("chunk_no").collect()
    for table_id, (num_periods, _, chunk_sizes) in cases.items():
        paths = [row.request_path for row in manifest_rows if row.table_id == table_id]
        chunks = [path.split("/")[5].split(",") for path in paths]
        assert list(map(len, chunks)) == chunk_sizes
        assert [int(period) for chunk in chunks for period in chunk] == list(
            range(num_periods)
        )
    assert sorted(r.table_id for r in manifest_rows if r.over_target) == [
        4,
        5,
        5,
        6,
        6,
        6,
    ]


def test_decoded_values_preserve_json_representation(spark):
    body = """[{},
        {"V": 12345678.50, "NC": 1, "nc": "x", "NN": true, "MC": {"a": [1]}, "MN": "\\u00e9"}]"""
    decoded_row = replies.decode_cells(
        table(spark, "value_replies", [{"body": body}])
    ).first()
    assert decoded_row[4:10] == ("1", "true", '{"a":[1]}', "é", "12345678.50", "")


def test_nested_values_are_preserved_except_for_whitespace(spark):
    nested = [
        '{"A":1,"b":2}',
        "[1.50]",
        '[{"V":1e3},[],"a ]\\"}\\u00e9\\\\"]',
        "[" * 90 + "]" * 90,
    ]
    cells = ", ".join(
        f'{{"NC": 1.0, "V" :\n {v}, "NN": ": [", "MC": 2.50}}' for v in nested
    )
    bodies = [f"[{{}}, {cells}]", '[{}, {"V": [ 1.0 ,\t{ } ]}]']
    bodies += ['[{}, {"V": [1,,]}]', '[{}, {"V": [1}]}]', '[{}, {"V": [1]}, [[2]]]']
    decoded_df = replies.decode_cells(
        table(spark, "value_replies", [{"body": b} for b in bodies])
    )
    assert [
        (row.nc, row.v, row.nn, row.mc) for row in sorted(decoded_df.collect())
    ] == [
        *(("1.0", value, ": [", "2.50") for value in nested),
        ("", "[1.0,{}]", "", ""),
    ]


def test_numeric_literals_are_preserved_in_every_field(spark, tmp_path):
    numbers = ["-0", "2016.50", "2e3", "33045570.0"]
    cells = (
        ", ".join(f'"{name}": {n}' for name in replies.SERVICE_FIELDS) for n in numbers
    )
    responses_df = table(
        spark, "value_replies", [{"body": "[{}, {" + "}, {".join(cells) + "}]"}]
    )
    decoded_rows = sorted(
        row[4:] for row in replies.decode_cells(responses_df).collect()
    )
    assert decoded_rows == [(number,) * 23 for number in numbers]
    cell_table = refresh.get_cell_table(spark, str(tmp_path))
    refresh.upsert_responses(cell_table, responses_df)
    keys = sorted(row.cell_key for row in cell_table.read().collect())
    assert keys == ["|".join([number] * 10) for number in numbers]


def test_union_conforms_extracts_to_cube_schema(spark):
    first_df = spark.createDataFrame(
        [("7", 1.5, "x")], "tabela_id string, V double, extra string"
    )
    second_df = spark.createDataFrame([(None,)], "D9N string")
    union_df = cube.union_tables([first_df, second_df, first_df])
    assert tuple(union_df.columns) == CUBE_COLUMNS
    assert [(r.tabela_id, r.v, r.d9n) for r in union_df.collect()] == [
        (7, "1.5", ""),
        (None, "", ""),
        (7, "1.5", ""),
    ]


def test_one_failed_request_discards_only_its_table(spark, service, tmp_path):
    for _ in range(2):
        result = export.export_tables(
            spark, service, str(tmp_path), export.ExportScope(source="Teste")
        )
    assert [
        (r.tabela_id, r.tabela_nome, r.fonte, r.v)
        for r in sorted(result.cells.collect())
    ] == [
        (1, "Tabela nº 1", "Teste", "10"),
        (1, "Tabela nº 1", "Teste", "7,5"),
    ]
    failures_df = open_release(spark, str(tmp_path)).read("failures")[
        "table_id", "reason", "chunk_no"
    ]
    assert sorted(failures_df.collect()) == [
        (2, "bad_status", 1),
        (3, "no_descriptor", None),
    ]
    assert list(result.totals().values()) == [4, 2, 2, 2]


def test_empty_outputs_preserve_schema(spark, service, tmp_path):
    export.export_tables(spark, service, str(tmp_path), export.ExportScope(limit=1))
    failures_df = spark.read.parquet(f"{tmp_path}/version=0/failures")
    assert failures_df.isEmpty() and len(failures_df.columns) == 6
    assert spark.read.parquet(f"{tmp_path}/version=0/catalog").count() == 1
    export.export_tables(
        spark, service, str(tmp_path), export.ExportScope(territories=["n2/9"])
    )
    data_df = spark.read.parquet(f"{tmp_path}/version=1/data")
    assert data_df.isEmpty() and tuple(data_df.columns[3:]) == CUBE_COLUMNS


def test_resumed_export_matches_uninterrupted_export(spark, service, tmp_path):
    job_args = (spark, service, str(tmp_path / "batched"), export.ExportScope())
    expected = export.export_tables(
        spark, service, str(tmp_path / "whole"), export.ExportScope()
    )
    export.export_in_batches(*job_args, batches=4, stop_after=1)
    # Simulate an interruption just before the first batch is committed.
    (tmp_path / "batched/batches/version=0/ledger/_SUCCESS").unlink()
    assert export.read_batches(spark, job_args[2]).cells.isEmpty()
    export.export_in_batches(*job_args, batches=2, stop_after=1)
    for _ in range(2):
        resumed = export.export_in_batches(*job_args, batches=1)
        assert_same_rows(resumed.cells, expected.cells)
        assert_same_rows(resumed.ledger.drop("run_no"), expected.ledger)
        runs_df = resumed.ledger.select("table_id", "run_no")
        assert dict(runs_df.collect()) == {1: 1, 2: 1, 3: 2, 4: 2}


def test_resumed_sample_export_matches_reference_sql(spark, sample):
    resumed_df = harvest.export_resume(spark, sample)
    assert_same_rows(
        resumed_df.drop("run_no"), run_reference_sql("series_outcomes", sample)
    )
    assert {row.run_no for row in resumed_df.collect()} == {1, 2}


def test_curated_export_feeds_dashboard(spark, service, tmp_path):
    curated_df = table(
        spark, "curated_tables", [{"sheet_alias": workbooks.DASHBOARD_SHEET}, {}]
    )
    with pytest.raises(curated.IncompleteExportError, match="table 2"):
        curated.export_curated(service, curated_df, str(tmp_path))
    assert not list(tmp_path.glob("version=*"))

    summary = curated.load_summary(
        service, curated_df, str(tmp_path), strict=False
    ).first()
    assert (summary.latest_year, summary.cards.change_since_first_year_pct) == (
        2025,
        -25,
    )
    offline_service = replace(service, folder="nowhere")
    assert (
        curated.load_summary(offline_service, curated_df, str(tmp_path)).first()
        == summary
    )
    workbook_folder = curated.get_workbook_folder(spark, str(tmp_path))
    loaded_df = workbooks.read_dashboard_workbooks(spark, workbook_folder)
    assert sorted(loaded_df.select("ref_year", "amount").collect()) == [
        (2024, 10),
        (2025, 7.5),
    ]


def test_summary_covers_exported_tables_with_focus_counts(spark, sample):
    exported = [
        (row["table_id"], row["latest_year"])
        for row in run_reference_sql("export_curated", sample)
    ]
    summary_df = harvest.dashboard_summary(spark, sample).select(
        "table_id", "latest_year"
    )
    assert sorted(summary_df.collect()) == sorted(row for row in exported if row[1])


def test_appended_exports_preserve_source_order(spark, service, tmp_path):
    result = export.export_tables(
        spark, service, str(tmp_path / "export"), export.ExportScope()
    )
    for _ in range(2):
        refresh.append_export(result, service.folder)
    stored_rows = (
        read_table(spark, service.folder, "cube_cells").orderBy("row_ord").collect()
    )
    assert [(row.row_ord, row.v) for row in stored_rows] == list(
        enumerate(["10", "7,5"] * 2, start=1)
    )
    assert stored_rows[1].harvested_at < stored_rows[2].harvested_at


def test_replace_series_is_idempotent(spark, service, tmp_path):
    series_table = refresh.get_series_table(spark, str(tmp_path / "cube"))
    existing_cells = [make_cell(2000, FOCUS, 1, table_id=i) for i in (1, 2, 4, 5)]
    refresh.load_series(series_table, table(spark, "cube_cells", existing_cells))
    result = export.export_tables(
        spark, service, str(tmp_path / "export"), export.ExportScope()
    )
    assert sorted(
        refresh.replace_series(series_table, result).drop("territory").collect()
    ) == [
        (1, "replaced", 1, 2),
        (2, "failed", 1, 1),
        (3, "failed", 0, 0),
        (4, "replaced", 1, 0),
        (5, "untouched", 1, 1),
    ]
    first_run_rows = collect_rows(series_table.read())
    refresh.replace_series(series_table, result)
    assert_same_rows(series_table.read(), first_run_rows)


def test_upsert_responses_is_idempotent(spark, tmp_path):
    cell_table = refresh.get_cell_table(spark, str(tmp_path))
    existing_cells = [
        make_cell(year, FOCUS, 1, harvested_at=at(t))
        for year, t in ((1, 4), (2, 5), (3, 6))
    ]
    refresh.load_cells(cell_table, table(spark, "cube_cells", existing_cells))
    body = values([make_cell(year, FOCUS, 2) for year in (1, 2, 3, 4)])
    for _ in range(2):
        responses_df = table(
            spark, "value_replies", [{"body": body, "fetched_at": at(5)}]
        )
        refresh.upsert_responses(cell_table, responses_df)
        assert [
            (row.v, row.change_kind) for row in sorted(cell_table.read().collect())
        ] == [
            ("2", "updated"),
            ("2", "updated"),
            ("1", "unchanged"),
            ("2", "inserted"),
        ]


def test_live_export_uses_fallback_records_responses_and_fetches_each_url_once(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls"
    responses = {
        "catalog": (200, make_catalog_page(1, 2, 3)["html"]),
        "describe/1": (200, descriptor()),
        "describe/2": (200, "<html>"),
        "again/2": (200, "{}"),
        "again/3": (404, "{}"),
        "get/t/1/n1/1/p/2024,2025/v/allxp/c60/all": (200, TWO_CELLS),
    }

    def fetch(url: str) -> tuple[int, str]:
        with call_log_path.open("a") as log:
            log.write(f"{url}\n")
        if url not in responses:
            raise TimeoutError("no answer")
        return responses[url]

    urls_df = spark.createDataFrame([("catalog",)] * 2, "url string")
    endpoints = Endpoints("describe/{}", "again/{}", "get/{}")
    live_service = LiveService(
        urls_df, str(tmp_path / "replies"), endpoints, lambda: fetch, 2, NO_RETRY
    )
    result = export.export_tables(
        spark, live_service, str(tmp_path / "live"), export.ExportScope()
    )
    reasons = dict(result.ledger.select("table_id", "reason").collect())
    assert reasons == {1: None, 2: "timeout", 3: "no_descriptor"}
    assert (
        result.failures()
        .filter("table_id = 2")
        .first()
        .error_text.endswith("Error: no answer")
    )
    expected_urls = sorted([*responses, "describe/3", "get/t/2/n1/1/p/all/v/allxp"])
    assert (
        sorted(call_log_path.read_text().split())
        == sorted(r.url for r in live_service.log().collect())
        == expected_urls
    )

    recorded_service = RecordedService(spark, live_service.folder)
    replayed = export.export_tables(
        spark, recorded_service, str(tmp_path / "replay"), export.ExportScope()
    )
    assert result.cells.count() == 2
    assert_same_rows(replayed.cells, result.cells)


def test_recording_and_export_report_the_same_skip_reasons(spark, tmp_path):
    def fetch(url: str) -> tuple[int, str]:
        bodies = {
            "catalog": make_catalog_page(9)["html"],
            "describe": descriptor(),
            "get": TWO_CELLS,
        }
        return 404 if url.endswith(("/4", "/9")) else 200, bodies[url.split("/")[0]]

    urls_df = spark.createDataFrame([("catalog",)], "url string")
    endpoints = Endpoints("describe/{}", "describe/{}", "get/{}")
    live_service = LiveService(
        urls_df, str(tmp_path / "replies"), endpoints, lambda: fetch, connections=1
    )
    empty_selector = {"filters": [{"classification_id": 60, "category_ids": []}]}
    curated_df = table(
        spark, "curated_tables", [{}, empty_selector, {"territory": "n7/7"}, {}]
    )
    territories_df = table(spark, "territories", [{"territory_name": "País"}])
    reasons = {2: "empty_selector", 3: "unknown_territory", 4: "no_descriptor"}

    skipped_df = record_harvest(live_service, curated_df, territories_df).filter(
        "skip_reason IS NOT NULL"
    )
    assert {r.table_id: r.skip_reason for r in skipped_df.collect()} == reasons | {
        9: "no_descriptor"
    }
    report_df = curated.export_curated(
        live_service,
        curated_df,
        str(tmp_path),
        strict=False,
        territories=territories_df,
    )
    assert dict(report_df.select("table_id", "outcome").collect()) == reasons | {
        1: "ok"
    }
    sent_df = live_service.log().filter("recorded_in = 'value_replies'")
    assert [row.table_id for row in sent_df.collect()] == [1, 1]
    assert curated.read_summary(spark, str(tmp_path)).first().territory_name == "País"


def test_export_parses_each_body_once_and_drops_error_bodies_before_shuffle(
    spark, service, capsys
):
    requests_df = spark.sql(
        "SELECT 2L table_id, 'n1/1' territory, false sliced, explode(sequence(0, 2)) chunk_no"
    ).selectExpr("*", "string(NULL) AS skip_reason")
    decoded_df = replies.decode_requests(
        requests_df, service.value_replies(requests_df)
    )
    decoded_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_json(ArrayType(ArrayType(StructType(StructField(NC") == 1
    assert "LessThanOrEqual(sliced,false)" in re.search("PushedFilters: .*", plan)[0]
    assert re.search(r"if \(\(http_status#\d+ < 400\)\) body#\d+ else null", plan)
    assert sorted(decoded_df.select("chunk_no", "cell_no", "outcome").collect()) == [
        (0, 1, "ok"),
        (0, 2, "ok"),
        (1, None, "bad_status"),
        (2, None, "no_reply"),
    ]


def test_export_with_cell_count_mismatch_is_not_published(spark, service, tmp_path):
    full_export = export.export_tables(
        spark, service, str(tmp_path), export.ExportScope()
    )
    with pytest.raises(export.CountMismatchError), new_release(
        spark, str(tmp_path)
    ) as release:
        export.write_export(
            release, replace(full_export, cells=full_export.cells.filter("cell_no = 1"))
        )
    current = export.read_export(spark, str(tmp_path))
    assert current.counted == replace(current, counted=None).totals()
    assert current.counted["cells_exported"] == current.cells.count() == 2


def test_unreachable_service_leaves_cached_catalog_unchanged(spark, service, tmp_path):
    def fetch(url: str) -> tuple[int, str]:
        raise ConnectionRefusedError(url)

    location = str(tmp_path / "catalog")
    load_catalog(spark, service, location)
    pages_df = service.catalog_pages()
    unreachable_service = LiveService(
        pages_df, str(tmp_path / "replies"), connect=lambda: fetch, backoff=NO_RETRY
    )
    with pytest.raises(ConnectionError, match="no catalog page"):
        load_catalog(spark, unreachable_service, location, refresh=True)
    assert load_catalog(spark, unreachable_service, location).tables.count() == 4


def test_http_requests_have_a_timeout_and_default_to_utf8(monkeypatch):
    def send(adapter, request, timeout, **_):
        assert timeout == 60
        if request.url.endswith("slow"):
            raise requests.Timeout
        response = requests.Response()
        response.status_code, response.raw = 503, io.BytesIO("indisponível".encode())
        response.headers["Content-Type"], response.encoding = "text/html", "ISO-8859-1"
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", send)
    fetch = http_connection()
    assert fetch("https://dados.example/") == (503, "indisponível")
    with pytest.raises(OSError):
        fetch("https://dados.example/slow")
