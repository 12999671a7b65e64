"""Tests for commentary generation, using fake model clients."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from statcube.operators import commentary
from statcube.plans import dashboard
from statcube.sources.tables import read_table
from statcube.sources.reply_store import ResponseCache
from tests.builders import FOCUS, PEER, SHARE, make_cell, make_readings, table
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def asked(spark):
    cells = [
        make_cell(2024, FOCUS, 8),
        make_cell(2025, FOCUS, 6),
        make_cell(2025, FOCUS, "2,8", SHARE),
    ]
    cells += [make_cell(2025, PEER, "X"), make_cell(2025, "0 moradores", 1)]
    base_selection = {
        "metric": "count",
        "start_year": 2025,
        "end_year": 2025,
        "n_clicks": 1,
    }
    selections = [
        base_selection
        | {"ref_year": 2025, "categories": [FOCUS, None, "0 moradores", PEER]},
        base_selection | {"ref_year": 2024},
        base_selection | {"ref_year": 1999},
        base_selection | {"ref_year": 2025, "n_clicks": 0},
    ]
    return commentary.build_commentary_requests(
        table(spark, "selections", selections), make_readings(spark, cells)
    )


def test_payloads_sort_by_label_and_keep_nulls(asked):
    payloads = sorted(commentary.select_payloads(asked).collect())
    first, second = (json.loads(row.payload) for row in payloads)
    points = [(point["categoria"], point["valor"]) for point in first["series"]]
    assert points == [("0 moradores", 1), (PEER, None), (FOCUS, 6)]
    assert (second["series"], second["snapshot"]["five"]) == ([], None)


def test_returns_placeholder_when_no_model_is_configured(spark, sample):
    rows = collect_rows(dashboard.commentary_generate(spark, sample))
    assert {(row["outcome"], row["title"], row["payload"] is None) for row in rows} == {
        ("placeholder", "IA não configurada", False),
        ("no_data", None, True),
    }


def test_client_is_called_once_per_payload_and_failures_are_isolated(asked, tmp_path):
    call_log = tmp_path / "calls"

    def fake_client(instruction: str, payload: str, schema: dict) -> str:
        year = json.loads(payload)["year"]
        with call_log.open("a") as log:
            log.write(f"{year}\n")
        assert (
            "bullets" in instruction
            and schema["properties"]["bullets"]["minItems"] == 3
        )
        assert schema["required"] == ["title", "summary", "bullets", "caution"]
        if year == 2024:
            raise RuntimeError("overloaded")
        bullets = ["Caiu 25,0%.", "É 2,8%.", "Será 9,9%."]
        return json.dumps(
            {"title": "T", "summary": "S", "bullets": bullets, "caution": "C"}
        )

    cache = ResponseCache(str(tmp_path / "store"), lambda: fake_client, connections=2)
    commentary_df = commentary.generate_commentary(
        asked, commentary.make_client_model(cache)
    )
    assert sorted(
        commentary_df.select("selection_id", "outcome", "markdown").collect()
    ) == [
        (
            1,
            "ok",
            "### T\n\nS\n\n- Caiu 25,0%.\n- É 2,8%.\n- Será 9,9%.\n\n**Cautela:** C",
        ),
        (2, "no_answer", None),
        (3, "no_data", None),
    ]
    errors = dict(commentary_df.select("selection_id", "error").collect())
    assert errors == {1: None, 2: "RuntimeError: overloaded", 3: None}
    (check_result,) = commentary.check_figures(commentary_df).collect()
    assert check_result[2:] == (3, ["9,9%"], False)
    assert sorted(call_log.read_text().split()) == ["2024", "2025"]


def test_cache_deduplicates_calls_across_payloads_reruns_and_task_retries(
    spark, tmp_path, hot_keys
):
    call_log = tmp_path / "calls"

    def flaky_client(instruction: str, payload: str, schema: dict) -> str:
        """Simulate a model that raises once for "busy" and kills its worker once for "fatal"."""
        with call_log.open("a") as log:
            log.write(f"{payload}\n")
        error_type = {"busy": RuntimeError, "fatal": SystemExit}.get(payload)
        if error_type and call_log.read_text().count(payload) == 1:
            raise error_type(payload)
        return f"{instruction} {payload}"

    def get_responses(
        cache: ResponseCache, payloads: list[str], instruction: str = "say"
    ) -> list[str]:
        requests_df = spark.createDataFrame(
            [*enumerate(payloads)], "id long, payload string"
        )
        responses = (
            cache.answer(requests_df, "id", instruction, {}).sort("id").collect()
        )
        return [response.body or response.error for response in responses]

    cache = ResponseCache(str(tmp_path / "store"), lambda: flaky_client, connections=1)
    payloads = [*"aaaabcdef", "fatal", "busy"]
    expected = [f"say {x}" for x in [*"aaaabcdef", "fatal"]]
    assert get_responses(cache, payloads) == [*expected, "RuntimeError: busy"]
    assert get_responses(cache, payloads) == [*expected, "say busy"]
    assert Counter(call_log.read_text().split()) == Counter("abcdef", fatal=2, busy=2)
    assert get_responses(cache, ["a"], "shout") == ["shout a"]
    assert get_responses(replace(cache, model_name="other"), ["a"]) == ["say a"]
    assert call_log.read_text().split().count("a") == 3
