"""Tests for retries, the attempt journal and the fetch error log. All responses are synthetic."""

import re
from collections import Counter

import pytest

from statcube.jobs.error_log import write_error_log
from statcube.operators import attempts
from statcube.sources.journal import RetryPolicy, AttemptJournal
from statcube.sources.service import Endpoints, LiveService, RecordedService
from tests.builders import at, make_catalog_page, write_tables

HOST = "https://outro.example"


def build_error_log(spark, folder: str):
    return write_error_log(
        RecordedService(spark, folder).fetches(), HOST, f"{folder}/log"
    )


def test_each_failed_fetch_is_logged_once_with_its_request(spark, tmp_path):
    error_response = {
        "reply_id": 1,
        "fetched_at": at(1),
        "http_status": 503,
        "body": " ocupado\n",
    }
    folder = write_tables(
        tmp_path,
        catalog_pages=[
            {"html": None},
            make_catalog_page(1),
            {"url": "b", "http_status": None},
        ],
        descriptor_replies=[
            error_response,
            error_response,
            {"endpoint": "fallback", "body": "{}"},
        ],
        value_replies=[
            {"body": "[{}", "fetched_at": at(9)},
            {"body": "[]", "fetched_at": at(9)},
            {"sliced": True, "http_status": 400, "fetched_at": at(9)},
            {"sliced": True, "body": "[]"},
            {"table_id": 2, "http_status": None, "body": "[]"},
            {"table_id": 2, "territory": "N1/1", "body": "[]"},
        ],
    )
    log = build_error_log(spark, folder)
    url = f"{HOST}/tabela/1"
    assert sorted(log.errors.drop("fetched_at", "error_text").collect()) == [
        ("catalog", 1, None, None, 200, "bad_body", None, True),
        ("catalog", 3, None, None, None, "no_answer", None, False),
        ("descriptor", 1, 1, url, 503, "bad_status", " ocupado\n", False),
        ("values", 1, 1, url, 200, "bad_body", None, True),
        ("values", 3, 1, url, 400, "bad_status", None, False),
        ("values", 5, 2, None, None, "no_answer", None, False),
    ]
    for status, text in log.errors.select("http_status", "error_text").collect():
        assert str(status) in text if status else text == "no answer came"
    requests_df = log.requests.filter("stage <> 'values'")
    assert sorted(
        requests_df.select("request", "attempts", "standing_error").collect()
    ) == [
        ('{"table_id":1,"endpoint":"primary"}', 1, "bad_status"),
        ('{"url":"b"}', 1, "no_answer"),
        ('{"url":"https://dados.example/catalogo"}', 2, None),
    ]

    write_tables(
        tmp_path,
        catalog_pages=[make_catalog_page(1)],
        descriptor_replies=[],
        value_replies=[],
    )
    clean_log = build_error_log(spark, folder)
    assert clean_log.errors.isEmpty() and clean_log.errors.schema == log.errors.schema


def test_response_bodies_are_validated_once_without_a_shuffle(spark, sample, capsys):
    history_df = attempts.build_fetch_history(*RecordedService(spark, sample).fetches())
    history_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and len(re.findall(r"from_json\(", plan)) == 2
    assert not {"body", "html"} & set(history_df.columns)


def make_scripted_service(
    spark, folder, responses_by_url: dict[str, list]
) -> LiveService:
    """Build a service that replays each URL's responses in order and logs calls and sleeps."""

    def log_call(line: str) -> None:
        with (folder / "calls").open("a") as call_log:
            call_log.write(f"{line}\n")

    def fetch(url: str) -> tuple[int, str]:
        log_call(url)
        response = responses_by_url[url][
            (folder / "calls").read_text().split().count(url) - 1
        ]
        if isinstance(response, Exception):
            raise response
        return response, "{}"

    urls_df = spark.createDataFrame([(url,) for url in responses_by_url], "url string")
    retry_policy = RetryPolicy(sleep=lambda seconds: log_call("pause"))
    return LiveService(
        urls_df, str(folder), Endpoints("p{}", "f{}"), lambda: fetch, 1, retry_policy
    )


def read_call_counts(folder) -> Counter:
    return Counter((folder / "calls").read_text().split())


def test_only_transient_failures_are_retried_and_every_attempt_is_logged(
    spark, tmp_path
):
    responses_by_url = {
        "p1": [503, TimeoutError("slow"), 200],
        "p2": [404],
        "f2": [429] * 3,
    }
    live_service = make_scripted_service(spark, tmp_path, responses_by_url)
    live_service.descriptor_replies(spark.range(1, 3).toDF("table_id"))
    assert read_call_counts(tmp_path) == {"p1": 3, "p2": 1, "f2": 3, "pause": 4}
    errors_df = build_error_log(spark, write_tables(tmp_path, catalog_pages=[])).errors
    assert errors_df.orderBy("table_id", "fetch_id").select(
        "error_text", "recovered"
    ).collect() == [
        ("refused with HTTP 503", True),
        ("no answer came: TimeoutError: slow", True),
        ("refused with HTTP 404", False),
        *[("refused with HTTP 429", False)] * 3,
    ]


@pytest.mark.parametrize("crashes", [1, 2], ids=["a retried task", "a restarted job"])
def test_completed_requests_are_not_refetched(spark, tmp_path, crashes):
    responses_by_url = {f"u{i}": [200] for i in range(20)}
    responses_by_url["u7"] = [500, *[RuntimeError("executor lost")] * crashes, 200]
    live_service = make_scripted_service(spark, tmp_path, responses_by_url)
    if crashes == 2:
        with pytest.raises(Exception, match="executor lost"):
            live_service.catalog_pages()
    pages = live_service.catalog_pages().select("url", "http_status").collect()
    assert sorted(pages) == sorted(
        [*((url, 200) for url in responses_by_url), ("u7", 500)]
    )
    del (call_counts := read_call_counts(tmp_path))["pause"]
    assert call_counts == {
        url: len(responses) for url, responses in responses_by_url.items()
    }
    assert next(iter(call_counts)) != "u7"


def test_backoff_doubles_up_to_max_delay(tmp_path):
    delays = []
    journal = AttemptJournal(f"file:{tmp_path}", RetryPolicy(6, 2, 10, delays.append))
    for _ in range(2):
        assert (
            list(journal.attempts("request", dict, lambda response: False)) == [{}] * 6
        )
    limits = [2, 4, 8, 10, 10]
    assert all(
        limit / 2 <= delay <= limit for delay, limit in zip(delays, limits, strict=True)
    )
