"""Tests for the search index and matcher. Ranking and snippets are compared with SQL elsewhere."""

import html
import json
import random
import re
from collections import Counter

import pytest

from statcube.jobs.site import (
    build_search_index,
    read_postings,
    read_search_index,
    write_postings,
)
from statcube.operators import joins, postings, search, skew
from statcube.operators.matching import TextIndex
from statcube.operators.postings import find_candidate_positions
from statcube.operators.skew import salted_join
from statcube.plans import site
from statcube.sources.storage import staged
from statcube.sources.tables import read_table
from tests.builders import table
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import make_edge_case_tables
from tests.shuffles import get_shuffles


def strip_html(markup: str) -> str:
    return " ".join(html.unescape(re.sub(r"<[^>]*>", "", markup)).split())


def extract_entries_with_regex(href: str, page_html: str | None) -> list[tuple]:
    """Extract a page's search entries without an HTML parser. Assumes all tags are closed."""
    page_html = re.sub(r"(?s)<!--.*?-->|<(script|style)\b.*?</\1>", "", page_html or "")
    if not (main := re.search(r"(?s)<main\b.*</main>", page_html)):
        return []
    intro_html, sections, depth = "", [], 0
    for fragment in re.split(r"(</?section\b[^>]*>)", main[0]):
        anchor = re.match(
            r'<section(?=[^>]*class="[^"]*\blevel2\b)[^>]* id="([^"]+)"', fragment
        )
        if anchor and not depth:
            sections.append([f"{href}#{html.unescape(anchor[1])}", ""])
        if anchor or depth:
            sections[-1][1] += fragment
            depth += fragment.startswith("<section") - fragment.startswith("</section")
        else:
            intro_html += fragment
    intro = strip_html(re.sub(r"(?s)<header\b.*?</header>", "", intro_html))
    entries = [[href, "", intro]]
    for link, content in sections:
        heading = "".join(re.findall(r"(?s)<h2\b.*?</h2>", content)[:1])
        entries.append([link, strip_html(heading), strip_html(content)])
        if len(entries) == 2 and not intro:
            entries[0][1:] = entries[1][1:] = "", strip_html(
                content.replace(heading, "", 1)
            )
    title = strip_html("".join(re.findall(r"(?s)<h1\b.*?</h1>", main[0])[:1]))
    return [
        (i, link, title, heading, text)
        for i, (link, heading, text) in enumerate(entries)
    ]


def test_sample_index_matches_regex_reference(spark, sample):
    versions = (
        read_table(spark, sample, "site_pages")
        .orderBy("rendered_at", "page_id")
        .collect()
    )
    pages = {(page.site_id, page.href): page.html for page in versions}
    expected = [
        (*key, *e)
        for key, page in pages.items()
        for e in extract_entries_with_regex(key[1], page)
    ]
    assert sorted(
        map(tuple, site.search_index_build(spark, sample).collect())
    ) == sorted(expected)


def test_index_handles_malformed_pages(spark, tmp_path):
    # Synthetic test data; most of these pages are deliberately malformed.
    pages = {
        "a": """<h1>fora</h1><MAIN><header><h1>Tí<em>tu</em>lo</h1></header>solto<br><!-- c -->
            <section class=level2>sem id <section id=x class="big level2"><h2>Um</h2>&nbsp;é
            <section id=y class=level2><h2>Dois</h2></section><script>1</script>
            </section></section>""",
        "b": "<main><section id=s class=level2><h2>Só</h2> texto <p>aberto",
        "c": "<main></main>",
        "d": "<p>sem main",
        "e": None,
    }
    rows = [{"href": href, "html": "<main>antiga</main>"} for href in pages]
    rows += [{"href": href, "html": page} for href, page in pages.items()]
    index = build_search_index(table(spark, "site_pages", rows), str(tmp_path))
    assert sorted(row[3:] for row in index.collect()) == [
        ("a", "Título", "", "solto sem id"),
        ("a#x", "Título", "Um", "Um é Dois"),
        ("b", "", "", "texto aberto"),
        ("b#s", "", "", "texto aberto"),
        ("c", "", "", ""),
    ]
    index_json = "".join(
        file.read_text() for file in tmp_path.glob("search/version=0/index/*.json")
    )
    assert "Título" in index_json
    assert all(
        e["objectID"] == e["href"] for e in map(json.loads, index_json.splitlines())
    )


def substring_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize(
    ("fuzzy", "broadcast_rows"), [(True, 10**6), (True, 0), (False, 10**6)]
)
def test_matches_agree_with_reference_edit_distance(
    spark, hot_keys, monkeypatch, fuzzy, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)

    def make_misspelled_substring(source: str, alphabet: str) -> str:
        start = rng.randrange(len(source))
        substring = source[start : start + rng.randint(1, 45)]
        for _ in range(rng.randrange(5)):
            pos = rng.randint(0, len(substring))
            char = rng.choice(["", *alphabet])
            substring = substring[:pos] + char + substring[pos + rng.randint(0, 1) :]
        return substring or alphabet

    texts, needles, expected = [], [], set()
    for site_id in range(400):
        alphabet = rng.choice(["ab", "aaab", "ab📊\x00 ", "abcdefghij"])
        site_texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(4)
        ]
        site_needles = [
            make_misspelled_substring("".join(site_texts) + alphabet, alphabet)
            for _ in range(8)
        ]
        texts += [(site_id, i, text) for i, text in enumerate(site_texts)]
        needles += [(site_id, needle) for needle in site_needles]
        expected |= {
            (site_id, i, needle, 1)
            for needle in site_needles
            for i, text in enumerate(site_texts)
            if substring_edit_distance(needle, text) <= fuzzy * (len(needle) // 10)
        }
    texts = spark.createDataFrame(texts, "site_id long, id int, body string")
    needles = spark.createDataFrame(needles, "site_id int, needle string")
    matches_df = TextIndex.build(texts, ["id"], ["body"]).matches(
        needles, [1], ["id"], fuzzy
    )
    assert sorted(matches_df["site_id", "id", "needle", "score"].collect()) == sorted(
        expected
    )


def test_both_lowercase_sigmas_match_uppercase_sigma(spark):
    request_rows = [{"kind": "search", "query_text": text} for text in ("οδος", "οδοσ")]
    index = search.index_entries(
        table(spark, "search_entries", [{"href": "a", "title": "ΟΔΟΣ"}])
    )
    assert (
        search.search_ranked(table(spark, "site_requests", request_rows), index).count()
        == 2
    )


def test_limit_keeps_top_ranked_hits(spark):
    edge_cases = make_edge_case_tables()
    requests, entries = (
        table(spark, t, edge_cases[t]) for t in ("site_requests", "search_entries")
    )
    index = search.index_entries(entries)
    all_hits = collect_rows(
        search.search_ranked(requests, index, limit=len(edge_cases["search_entries"]))
    )
    for limit in (1, 3):
        top_hits = [hit for hit in all_hits if hit["hit_pos"] <= limit]
        assert_same_rows(search.search_ranked(requests, index, limit), top_hits)


def test_persisted_index_finds_hits_despite_false_positive_candidates(spark, tmp_path):
    needle = "abcdefghijklmnopqrstuvwxyz0123"
    # Half the needle is enough to be a candidate, so these titles look top-tier until verified.
    entries = [
        {"href": f"a{i}", "title": needle[:15], "entry_text": needle} for i in range(6)
    ]
    entries += [
        {"href": "y", "entry_text": needle},
        {"href": "z", "title": needle[1:-1]},
    ]
    write_postings(table(spark, "search_entries", entries), str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    for query, expected in [
        (needle, [("z", 20), ("a0", 10)]),
        ("123", [("a0", 10), ("a1", 10)]),
    ]:
        requests = table(
            spark, "site_requests", [{"kind": "search", "query_text": query}]
        )
        hits = search.search_ranked(
            requests, read_postings(spark, str(tmp_path)), limit=2
        )
        assert [(hit.href, hit.score) for hit in sorted(hits.collect())] == expected
    assert set(tmp_path.rglob("*")) == paths_before


def test_word_common_to_all_texts_adds_no_candidates(spark):
    texts = spark.range(400).selectExpr(
        "1L site_id", "id", "'domicilios ' || md5(string(id)) body"
    )
    index = TextIndex.build(texts, ["id"], ["body"])
    needles = texts.selectExpr(
        "site_id", "overlay(left(body, 19), '?', 14) needle", "1 edits"
    )
    candidates = find_candidate_positions(index.postings, index.grams, needles)
    assert candidates.select("needle", "text_no").distinct().count() == 400


def test_queries_can_be_derived_from_indexed_dataframe(spark):
    entries = table(
        spark, "search_entries", [{"href": t, "title": t} for t in ("casa", "casas")]
    )
    requests = entries.selectExpr(
        "entry_id request_id", "site_id", "'search' kind", "title query_text"
    )
    hits = search.search_ranked(requests, search.index_entries(entries)).select(
        "request_id", "href"
    )
    assert sorted(hits.collect()) == [(1, "casa"), (1, "casas"), (2, "casas")]


def test_limit_and_hits_per_page_are_configurable(spark):
    entries = [
        {"href": href, "entry_text": "casa"} for href in ("a#1", "a#2", "a#3", "b", "c")
    ]
    requests = table(spark, "site_requests", [{"kind": "search", "query_text": "CASA"}])
    index = search.index_entries(table(spark, "search_entries", entries))
    results = search.search_results(requests, index, limit=4, shown=1)
    assert sorted(
        (r.page_href, r.hidden_hits, r.matching_pages) for r in results.collect()
    ) == [
        ("a", 2, 2),
        ("b", 0, 2),
    ]


def test_failed_build_leaves_published_index_intact(spark, tmp_path):
    output_dir = str(tmp_path)
    pages = table(spark, "site_pages", [{"href": "a", "html": ""}])

    def make_pages(html_expr: str):
        return pages.drop("html").selectExpr("*", f"string({html_expr}) AS html")

    first_index = build_search_index(make_pages("'<main>um</main>'"), output_dir)
    with pytest.raises(Exception, match="unreadable"):
        build_search_index(make_pages("raise_error('unreadable')"), output_dir)
    assert [
        entry.entry_text for entry in read_search_index(spark, output_dir).collect()
    ] == ["um"]
    build_search_index(make_pages("'<main>dois</main>'"), output_dir)
    assert [
        entry.entry_text for entry in read_search_index(spark, output_dir).collect()
    ] == ["dois"]
    assert [entry.entry_text for entry in first_index.collect()] == ["um"]


def spy_on_join_row_counts(monkeypatch, module) -> list[int]:
    """Return a list that records the total input rows of each salted join in ``module``."""
    row_counts = []

    def salted_join_spy(left_df, right_df, *args, **kwargs):
        row_counts.append(left_df.count() + right_df.count())
        return salted_join(left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(module, "salted_join", salted_join_spy)
    return row_counts


def test_needles_above_broadcast_limit_shuffle_only_matching_postings(
    spark, monkeypatch
):
    texts = spark.range(1_000).selectExpr("1L site_id", "id", "md5(string(id)) body")
    index = TextIndex.build(texts, ["id"], ["body"])
    needles = texts.filter("id < 40").selectExpr(
        "1 site_id", "left(body, 12) needle", "1 edits"
    )
    expected = collect_rows(
        find_candidate_positions(index.postings, index.grams, needles)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 30)
    row_counts = spy_on_join_row_counts(monkeypatch, postings)
    assert_same_rows(
        find_candidate_positions(index.postings, index.grams, needles), expected
    )
    assert len(row_counts) == 2 and max(row_counts) < index.postings.count() / 20


@pytest.mark.parametrize("answer", [search.search_results, search.search_snippets])
def test_searches_above_broadcast_limit_get_snippets_without_full_index_shuffle(
    spark, monkeypatch, answer
):
    # Synthetic test data: each text is a string of random letters.
    texts = [
        "".join(random.Random(i).choices("abcdefghijklmnop", k=60)) for i in range(500)
    ]
    entries = [{"href": f"p{i}", "entry_text": text} for i, text in enumerate(texts)]
    request_rows = [{"kind": "search", "query_text": text[:12]} for text in texts[:40]]
    index = search.index_entries(table(spark, "search_entries", entries))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 30)
    row_counts = spy_on_join_row_counts(monkeypatch, postings)
    hits = (
        answer(table(spark, "site_requests", request_rows), index)
        .orderBy("request_id")
        .collect()
    )
    expected_snippets = [
        f"<mark class='search-match'>{text[:12]}</mark>{text[12:]}"
        for text in texts[:40]
    ]
    assert [hit.snippet for hit in hits] == expected_snippets
    assert len(row_counts) == 2 and max(row_counts) < index.postings.count() / 20


@pytest.mark.parametrize("answer", [search.search_results, search.search_snippets])
@pytest.mark.parametrize(("broadcast_rows", "shuffles"), [(10**6, 0), (80, 2)])
def test_hot_query_returns_hits_for_every_request_without_shuffling_snippets(
    spark, hot_keys, monkeypatch, answer, broadcast_rows, shuffles
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    request_ids = [None, *range(5_000)]
    requests = spark.createDataFrame(
        [
            (request_id, 1, "search", query)
            for request_id in request_ids
            for query in ("casa", "CASA")
        ],
        "request_id long, site_id long, kind string, query_text string",
    )
    entries = table(
        spark, "search_entries", [{"site_id": 1, "href": "a", "entry_text": "a Casa"}]
    )
    hits = answer(requests, search.index_entries(entries))
    actual_shuffles = get_shuffles(hits)
    assert not [shuffle for shuffle in actual_shuffles if "snippet" in shuffle.columns]
    assert len(actual_shuffles) == shuffles
    expected_snippet = "a <mark class='search-match'>Casa</mark>"
    hit_counts = Counter((hit.request_id, hit.snippet) for hit in hits.collect())
    assert hit_counts == {
        (request_id, expected_snippet): 1 for request_id in request_ids
    }


@pytest.mark.parametrize(("hot_rows", "partial_counts"), [(10**6, 0), (100, 1)])
def test_gram_counting_scales_task_count_and_shuffles_grams_only_for_large_sites(
    spark, hot_keys, monkeypatch, hot_rows, partial_counts
):
    spark.conf.set(skew.MIN_HOT_ROWS_SETTING, hot_rows)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    site_ids = [1] * 45 + [2, 2, 3, 4, 5]
    entries = [
        {"site_id": site_id, "href": "a", "entry_text": "casa"} for site_id in site_ids
    ]
    shuffles_by_name = {}

    def staged_spy(df, name: str):
        shuffles_by_name[name] = get_shuffles(df)
        return staged(df, name)

    index = search.index_entries(table(spark, "search_entries", entries), staged_spy)
    assert [
        shuffle.tasks
        for shuffle in shuffles_by_name["grams"]
        if "gram" not in shuffle.columns
    ] == [20]
    assert len(shuffles_by_name["grams"]) == 1 + partial_counts
    counts = Counter(
        (posting.site_id, posting.gram) for posting in index.postings.collect()
    )
    assert sorted(index.grams.collect()) == sorted(
        (*key, n) for key, n in counts.items()
    )
