"""Synthetic input tables, deliberately malformed to cover as many edge cases as possible."""

import json
import random

from tests.builders import (
    BANDS,
    COUNT,
    SHARE,
    at,
    make_catalog_page,
    make_cell,
    descriptor,
    tree,
    values,
)

VALUES = [
    None,
    "",
    "X",
    " - ",
    "...",
    "NaN",
    "7d",
    "1e999",
    "0",
    "-0",
    "-3",
    "2,5",
    "1.234,5",
]
VALUES += [
    "1.234",
    "\t7,30\xa0",
    "7.3",
    ".5",
    "1e3",
    "0.15",
    "12",
    "40",
    "41",
    "100",
    "1e30",
]
YEARS = [
    2016,
    2017,
    2018,
    2019,
    2022,
    2023,
    "2016.9",
    " 2023 ",
    "2016/2017",
    0,
    10000,
    None,
]
CATEGORIES = [*BANDS, *BANDS[4:], "Total", "Total", "total", "Outra", "", None]
# Includes a cycle, a territory that is its own parent and one whose parent is unknown.
PARENTS = {"n1/1": None, "n2/1": "n1/1", "n2/2": "n1/1", "n3/1": "n2/1", "n6/1": "n6/2"}
PARENTS |= {"n6/2": "n6/1", "n8/1": "n8/1", "n9/1": "n7/7"}
TERRITORIES = [*PARENTS, "n7/7", "n5/5", "n/1", "n1/"]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for every table the SQL statements read, keyed by table name."""
    choice = random.Random(7).choice

    def random_cell() -> dict:
        measure = choice([COUNT, COUNT, COUNT, SHARE, SHARE, "Outra", None])
        row = make_cell(
            choice(YEARS),
            choice(CATEGORIES),
            choice(VALUES),
            measure,
            choice(TERRITORIES),
            choice([1, 2]),
        )
        return row | {
            "d5c": choice([None, "", "", "9"]),
            "assunto": choice([None, "", "*", "A"]),
        }

    def random_categories() -> list:
        return [choice(CATEGORIES) for _ in range(4)]

    def random_timestamp():
        return at(choice(range(0, 90, 10)))

    selections = [
        {
            "selection_id": i,
            "selected_at": random_timestamp(),
            "table_id": choice([1, 1, 2, 2, 3, None]),
            "territory": choice([*TERRITORIES, None]),
            "ref_year": choice([2016, 2018, 2022, 2023, 2020, 0, None]),
            "metric": choice(["count", "share", "other", None]),
            "start_year": choice([2016, 2016, 2019, 2030, None]),
            "end_year": choice([2025, 2025, 2018, None]),
            "categories": choice([None, [], *(random_categories() for _ in range(6))]),
            "n_clicks": choice([None, 0, 1, 1, 2]),
        }
        for i in range(400)
    ]
    valid_payload = {"title": "", "summary": "7,3% e .12,0% 5 %"}
    valid_payload |= {"bullets": ["a", "\n", "é"], "caution": "%"}
    payloads = [valid_payload] * 6 + [
        valid_payload | {"title": 1},
        valid_payload | {"caution": None},
        valid_payload | {"extra": ""},
    ]
    payloads += [
        valid_payload | {"bullets": b}
        for b in ([], "abc", [*"abcdef"], ["a", "b", None])
    ]
    commentary_bodies = [
        *map(json.dumps, payloads),
        json.dumps(valid_payload) + " x",
        "[]",
        "{}",
        "",
        None,
    ]
    commentary_replies = [
        {
            "reply_id": i,
            "received_at": random_timestamp(),
            "selection_id": choice([None, *range(420)]),
            "http_status": choice([200, 200, 200, 399, 400, None]),
            "body": choice(commentary_bodies),
        }
        for i in range(600)
    ]
    malformed_bodies = [
        "[]",
        "[{}]",
        "[{}, null]",
        "[{}, 1]",
        '{"V": "1"}',
        "[{}, {}] x",
        '[{}, {"V',
        "",
        None,
    ]
    value_replies = [
        {
            "reply_id": i,
            "fetched_at": random_timestamp(),
            "table_id": choice(range(1, 8)),
            "territory": choice(["n1/1", "n2/1", "n2/2"]),
            "sliced": choice([False, False, False, True]),
            "chunk_no": choice([0, 0, 1]),
            "elapsed_ms": choice([None, 5, 900]),
            "http_status": choice([200] * 9 + [400, None]),
            "body": choice(
                [
                    choice(malformed_bodies),
                    *(values([random_cell() for _ in range(n)]) for n in (1, 5, 9)),
                ]
            ),
        }
        for i in range(90)
    ]
    fallback_descriptor = {
        "Pesquisa": {"Nome": "P"},
        "Variaveis": [
            {"Id": 1, "UnidadeDeMedida": []},
            {"Id": "2"},
            {"Nome": "sem id"},
        ],
        "Periodos": {
            "Periodos": [{"Codigo": 2030}, {"Codigo": "999"}, {}, {"Codigo": 2030}]
        },
    }
    descriptor_replies = [
        {"table_id": 1, "body": descriptor((2016, 2031, 2030), (300, 200))},
        {"table_id": 2, "body": descriptor()},
        {"table_id": 2, "body": "{} x"},
        {
            "table_id": 2,
            "endpoint": "fallback",
            "body": json.dumps(fallback_descriptor),
        },
        {"table_id": 3, "body": "{}"},
        {"table_id": 4, "http_status": None},
        {"table_id": 4, "endpoint": "other", "body": "{}"},
        {"table_id": 5, "body": descriptor((), (0, 3))},
        {"table_id": 7, "body": descriptor((2016, 2024), (3, 1), 2)},
        {"table_id": 7, "body": descriptor()},
    ]
    filters = [None, {"classification_id": 60, "category_ids": [3, None, 3]}]
    filters += [
        {"classification_id": c, "category_ids": ids}
        for c, ids in ((60, [9]), (61, None))
    ]
    words = [
        "Família",
        "famílias",
        "numerosas",
        "numrosas",
        "ÉPOCA",
        "a%b",
        ".*",
        "📊",
        "x" * 90,
    ]
    separators = [" ", " ", ",", ": ", "\n", ""]

    def random_text(n_words: int) -> str:
        return "".join(choice(words) + choice(separators) for _ in range(n_words))

    search_entries = [
        {
            "site_id": choice([1, 1, 1, 2]),
            "href": choice("abcdef") + choice(["", "#x", "#x#y", "#"]),
            "title": choice([None, "", random_text(1)]),
            "section_title": choice([None, random_text(2)]),
            "entry_text": choice(
                [
                    None,
                    random_text(3),
                    random_text(14),
                    random_text(60),
                    random_text(2) + "y" * 600 + ",",
                ]
            ),
        }
        for _ in range(110)
    ]
    queries = [
        None,
        "",
        "a",
        "📊",
        "📊 ",
        "AS",
        "época",
        "epoca",
        "a%b",
        ".*",
        " família",
        "xx",
    ]
    queries += [
        "família numerosas",
        "famílias numerosas época",
        "zamílias,📊",
        "\nnumerosas",
    ]
    search_requests = [
        {
            "request_id": i,
            "asked_at": at(0),
            "kind": "search",
            "site_id": i % 3,
            "query_text": q,
        }
        for i, q in enumerate(queries * 3)
    ]
    cells = [random_cell() | {"harvested_at": random_timestamp()} for _ in range(6000)]
    for table_id in (5, 6, 7) * 200:
        dimension_codes = {
            name: choice(["0", "0", "1", "", None]) for name in ("d3c", "d4c", "d5c")
        }
        cells.append(
            random_cell()
            | {"harvested_at": random_timestamp(), "tabela_id": table_id}
            | dimension_codes
        )
    return {
        "cube_cells": cells,
        "territories": tree(PARENTS),
        "catalog_pages": [
            make_catalog_page(1, 9),
            make_catalog_page(*range(1, 7)),
            {"http_status": 500},
        ],
        "descriptor_replies": descriptor_replies,
        "value_replies": value_replies + value_replies[:20],
        "curated_tables": [
            {"filters": f} for f in (filters, None, [], filters, filters[:1])
        ],
        "selections": selections + selections[:40],
        "commentary_replies": commentary_replies + commentary_replies[:60],
        "search_entries": search_entries,
        "site_requests": search_requests + search_requests[:9],
    }
