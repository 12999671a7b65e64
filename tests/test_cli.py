"""End-to-end CLI tests on the sample dataset."""

import json

import pytest

from statcube.cli import main
from statcube.sources.tables import read_table


@pytest.fixture
def run(spark, sample, tmp_path, capsys):
    def run_cli(*args: str, output: str = "out") -> dict:
        main([*args, "--tables", sample, "--output", str(tmp_path / output)])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_query_does_not_overwrite_existing_output(spark, run):
    assert (
        spark.read.json(run("query", "catalog_changes", "--json")["output"]).count() > 0
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("query", "catalog_changes")


@pytest.mark.parametrize("mode", [[], ["--batches", "2"]])
def test_export_respects_limit_and_appends_cells(spark, run, tmp_path, mode):
    assert run("catalog")["count"] > 10
    report = run("export-all", "--limit", "10", "--append-to", str(tmp_path), *mode)
    assert (
        report["tables_requested"] == report["tables_exported"] + report["errors"] == 10
    )
    stored_df = read_table(spark, str(tmp_path), "cube_cells")
    assert (
        stored_df.select("row_ord").distinct().count() == report["cells_exported"] > 0
    )


def test_restarted_export_appends_only_new_batches(spark, run, tmp_path):
    for limit in ("4", "4", "8"):
        report = run(
            "export-all",
            "--limit",
            limit,
            "--batches",
            "1",
            "--append-to",
            str(tmp_path),
        )
        assert (
            read_table(spark, str(tmp_path), "cube_cells").count()
            == report["cells_exported"]
        )


@pytest.mark.parametrize("command", [["catalog"], ["export-all", "--limit", "1"]])
def test_relative_links_resolve_against_base_url(spark, run, tmp_path, command):
    run(*command, "--base-url", "https://outro.example/")
    catalog_df = spark.read.json(f"{tmp_path}/out/catalog.json/version=0/tables")
    assert (
        catalog_df.filter("table_url LIKE 'https://outro.example/tabela/%'").count()
        > 10
    )


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        (["export-curated", "--keep-going"], "version=0/summary/*.json"),
        (["facts"], "version=0/quarantine/*.parquet"),
        (["errors"], "version=0/errors/*.parquet"),
        (["workbooks"], "current/*.xlsx"),
        (["commentary"], "*.parquet"),
        (["listings"], "listings/version=0/index/*.json"),
        (["search-index"], "search/version=0/index/*.json"),
    ],
)
def test_jobs_write_expected_outputs(run, tmp_path, arguments, written):
    run(*arguments)
    assert list((tmp_path / "out").glob(written))


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (["boards"], ["views", "--boards"]),
        (["postings"], ["search", "--postings"]),
        (["export-all", "--limit", "30"], ["impact", "--export"]),
    ],
)
def test_downstream_job_reads_published_upstream_output(spark, run, first, second):
    upstream_report = run(*first, output="published")
    assert upstream_report["release"].endswith("published/version=0")
    output_path = run(*second, upstream_report["output"])["output"]
    assert spark.read.parquet(output_path, recursiveFileLookup=True).count() > 0
