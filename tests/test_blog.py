"""Compare posts and listings with the plain Python reference, on sample and edge-case files."""

import json
import math
from collections import Counter
from datetime import date
from itertools import product

import pytest

from statcube.jobs.site import build_listings, read_listing_index
from statcube.operators import listings, posts
from statcube.operators.tagging import suggest_tags
from statcube.plans import site
from statcube.sources.tables import read_table
from tests import plain_blog as plain
from tests.builders import at, table, write_tables
from tests.compare import assert_same_rows, collect_rows

# Synthetic test files, many of them deliberately malformed.
EDGE_CASE_FILES = {
    "_metadata.yml": "author: Raiz",
    "posts/notas/_metadata.yml": "author: 'Notas' # comentário\r\n",
    "posts/notas/fundo/_metadata.yml": "author: [",
    "posts/notas-x/_metadata.yml": "author: ''",
    "index.qmd": "---\nlisting:\n  contents: posts\n---\n",
    "velhos.qmd": "---\nlisting: {contents: posts/notas, sort: date asc}\n---",
    "dois.qmd": "---\nlisting: {contents: posts, sort: title,"
    " include: {categories: [a, All]}}\n---\n",
    "vazia.qmd": "---\nlisting: {contents: posts, include: {categories: nenhuma}}\n---\n",
    "falsa.qmd": "---\nlisting: posts\n---\n",
    "posts/a.qmd": "---\r\ntitle: 📊 Época\r\ndate: 2025-03-07\r\n"
    "categories: [a, All, a, '']\r\n---\r\n x",
    "posts/b.qmd.qmd": "---\ntitle: >\n  duas\n  linhas\ndate: 2025-02-30\n"
    "categories: 7\n---\n---\n",
    "posts/notas/c.qmd": "---\ntitle: [lista]\ndate: '2025-03-07'\nauthor: Própria\n---\n"
    + "p " * 201,
    "posts/notas/fundo/d.qmd": "---\ntitle: Zebra\ndate: 1500-01-01\n"
    "categories:\n- a\n- {x: y}\n---\n",
    "posts/notas-x/e.qmd": "---\ntitle: sem fim\n--- \n",
    "posts/f.qmd": "---\n---\nvazio",
    "posts/g.qmd": "---\ntitle: a: b\n---\ninválido",
    "posts/h.qmd": "",
    "posts/apagado.qmd": None,
    "posts/i.qmd.bak": "x",
    "Posts/j.qmd": "x",
    "modelos/molde.qmd": "x",
}
BROWSE_OPTIONS = {
    "query_text": [None, "MAR 7", "é", "raiz", "%"],
    "tag_name": ["", "a"],
    "sort_by": [None, "date asc", "title"],
    "page_no": [None, 2, 2**31 - 1],
    "page_size": [0, 2, 2**31 - 1],
}


def make_source_files(texts_by_path: dict) -> list[dict]:
    return [
        {"file_path": path, "file_text": text} for path, text in texts_by_path.items()
    ]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory) -> str:
    stale_files = [
        {"file_path": path, "file_text": "old", "modified_at": at(0)}
        for path in EDGE_CASE_FILES
    ]
    requests = [
        dict(
            zip(BROWSE_OPTIONS, options, strict=True),
            request_id=i,
            asked_at=at(0),
            kind="browse",
        )
        for i, options in enumerate(product(*BROWSE_OPTIONS.values()))
    ]
    return write_tables(
        tmp_path_factory.mktemp("blog"),
        post_files=make_source_files(EDGE_CASE_FILES) + stale_files,
        site_requests=requests + requests[:5],
    )


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    """Return the input directory. The edge-case dataset also treats every key as a hot key."""
    if request.param == "odd":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(spark, folder) -> list[dict]:
    return plain.parse_documents(collect_rows(read_table(spark, folder, "post_files")))


def assert_matches(result, expected: list[dict]) -> None:
    assert expected
    assert_same_rows(
        result, [{name: row[name] for name in result.columns} for row in expected]
    )


def test_scan_matches_reference(spark, folder, docs):
    assert_matches(site.post_scan(spark, folder), docs)


def test_defaults_match_reference(spark, folder, docs):
    assert_matches(
        site.post_defaults(spark, folder), [d | {"author": d["credit"]} for d in docs]
    )


def test_stats_match_reference(spark, folder, docs):
    with_counts = [
        post | {"word_count": len(post["body"].split())} for post in plain.posts(docs)
    ]
    expected = [
        post | {"reading_minutes": math.ceil(post["word_count"] / 200)}
        for post in with_counts
    ]
    assert_matches(site.post_stats(spark, folder), expected)


def test_archive_and_front_page_match_reference(spark, folder, docs):
    archive = {(post["site_id"], post["file_path"]): post for post in plain.posts(docs)}
    for site_id, (sort_by, column) in product(
        {key[0] for key in archive}, listings.SORTS.items()
    ):
        for post in plain.sort_documents(plain.posts(docs, site_id), sort_by):
            label = ", ".join(post["categories"])
            archive[site_id, post["file_path"]] |= {
                column: post["pos"],
                "categories_label": label,
            }
    assert_matches(site.post_archive(spark, folder), list(archive.values()))
    ranked_posts = [post | {"pos": post["pos_newest"]} for post in archive.values()]
    assert_matches(
        site.post_listing(spark, folder),
        [post for post in ranked_posts if post["pos"] <= 25],
    )


def test_listings_match_reference(spark, folder, docs):
    members = [doc for listing in plain.listings(docs).values() for doc in listing]
    assert_matches(site.site_build(spark, folder), members)


def test_listing_index_matches_reference(spark, folder, docs):
    expected = [
        {
            "site_id": site_id,
            "listing": href,
            "pos": member["pos"],
            "item": member["post_href"],
        }
        for (site_id, href), members in plain.listings(docs).items()
        for member in members
    ]
    assert_matches(site.listing_index(spark, folder), expected)


def test_membership_matches_reference(spark, folder, docs):
    memberships = {
        (post["site_id"], post["post_href"]): [] for post in plain.posts(docs)
    }
    for (site_id, href), members in sorted(plain.listings(docs).items()):
        for member in members:
            entry = {"listing_href": href, "pos": member["pos"]}
            memberships[site_id, member["post_href"]].append(entry)
    expected = [
        {
            "site_id": site_id,
            "post_href": href,
            "listings": entries,
            "listing_count": len(entries),
        }
        for (site_id, href), entries in memberships.items()
    ]
    assert_matches(site.post_listing_membership(spark, folder), expected)


def test_facets_match_reference(spark, folder, docs):
    result = site.post_facets(spark, folder)
    expected = []
    for key, members in plain.listings(docs).items():
        counts = Counter(tag for member in members for tag in member["categories"])
        for pos, (tag, count) in enumerate(
            [("", len(members)), *sorted(counts.items())], start=1
        ):
            facet = (*key, tag, pos, tag or "All", count)
            expected.append(dict(zip(result.columns, facet, strict=True)))
    assert_matches(result, expected)


def test_browse_matches_reference(spark, folder, docs):
    requests_df = read_table(spark, folder, "site_requests").filter("kind = 'browse'")
    requests = collect_rows(requests_df.distinct())
    expected = [row for request in requests for row in plain.browse(docs, request)]
    assert_matches(site.listing_browse(spark, folder), expected)


def test_tag_and_text_filters_match_reference(spark, folder, docs):
    all_posts = [post | {"author": post["credit"]} for post in plain.posts(docs)]
    tag = min(tag for post in all_posts for tag in post["categories"])
    tag_matches = [post for post in all_posts if tag in post["categories"]]
    assert_matches(site.post_tag_filter(spark, folder, tag), tag_matches)
    fields = ("date_label", "title", "author")
    text_matches = [
        post
        for post in all_posts
        if any("mar" in (post[f] or "").lower() for f in fields)
    ]
    assert_matches(site.post_text_filter(spark, folder, "MAR"), text_matches)


def test_filters_and_paginates_single_listing(spark, odd):
    documents_df = posts.build_document_index(read_table(spark, odd, "post_files"))
    tagged_df = posts.filter_by_tag(documents_df, "a")
    assert [
        row.title for row in posts.filter_by_text(tagged_df, "ÉPOCA").collect()
    ] == ["📊 Época"]
    first_page_df = listings.get_listing_page(tagged_df, "title", page=1, size=1)
    assert [row.title for row in first_page_df.collect()] == ["Zebra"]
    assert (
        posts.filter_by_text(posts.filter_by_tag(documents_df, ""), None)
        is documents_df
    )


@pytest.mark.parametrize("length", [3, 10_001])
def test_listing_index_has_one_row_per_post_at_any_length(spark, length):
    ordered_df = spark.range(1, length + 1).selectExpr(
        "1L AS site_id",
        "'/' AS listing_href",
        "int(id) AS pos",
        "string(id) AS post_href",
    )
    index = listings.build_listing_index(ordered_df).collect()
    assert index == [(1, "/", pos, str(pos)) for pos in range(1, length + 1)]


@pytest.mark.parametrize("page", [2, 300])
def test_shallow_and_deep_pagination_return_expected_posts(spark, hot_keys, page):
    posts_df = spark.range(2000).selectExpr(
        "1 site_id",
        "lpad(id, 4, '0') file_path",
        "'' title",
        "DATE '2026-01-01' post_date",
    )
    rows = (
        listings.get_listing_page(posts_df, page=page, size=5)
        .select("pos", "file_path")
        .collect()
    )
    assert sorted(rows) == [(i + 1, f"{i:04}") for i in range(5 * page - 5, 5 * page)]


def test_build_from_source_directory_matches_build_from_table(spark, odd, tmp_path):
    source_dir = tmp_path / "meu sítio"
    for path, text in EDGE_CASE_FILES.items():
        if text is not None:
            (source_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (source_dir / path).write_bytes(text.encode())
    for _ in range(2):
        listings_df = build_listings(spark, str(source_dir), str(tmp_path / "out"))
    assert_same_rows(listings_df, site.site_build(spark, odd))
    part_files = tmp_path.glob("out/listings/version=1/index/*.json")
    lines = "".join(part.read_text() for part in part_files).splitlines()
    assert read_listing_index(spark, str(tmp_path / "out")).count() == len(lines)
    assert sorted({json.loads(line)["listing"] for line in lines}) == [
        "/dois.html",
        "/index.html",
        "/velhos.html",
    ]


def test_tag_suggestion_accuracy_on_held_out_posts(spark, sample):
    all_posts = plain.posts(
        plain.parse_documents(collect_rows(read_table(spark, sample, "post_files")))
    )
    cutoff = site.TAG_TRAINING_CUTOFF
    training = [
        p for p in all_posts if p["categories"] and (p["post_date"] or cutoff) < cutoff
    ]
    result = site.post_tag_suggest(spark, sample)
    assert_matches(
        result.drop("suggested_tag"),
        [post for post in all_posts if post not in training],
    )
    rows = result.collect()
    assert {row.suggested_tag for row in rows} <= {
        t for p in training for t in p["categories"]
    }
    hits = [row.suggested_tag in row.categories for row in rows if row.categories]
    assert sum(hits) >= len(hits) / 2


def test_tag_suggestions_depend_only_on_text(spark, hot_keys):
    def make_post(post_date: str, tags: str, body: str) -> str:
        return f"---\ndate: {post_date}\ncategories: [{tags}]\n---\n{body}"

    texts = [
        make_post("2025-01-01", *pair) for pair in [("mar", "peixe"), ("serra", "pico")]
    ]
    texts += [make_post("2025-01-01", "serra", "vale")]
    texts += [
        make_post("2026-01-01", "serra", "PEIXE"),
        make_post("2025-01-01", "", "PEIXE"),
        "",
        "inédito",
    ]
    files = make_source_files({f"posts/{i}.qmd": text for i, text in enumerate(texts)})
    documents_df = posts.scan_documents(table(spark, "post_files", files))
    suggestions = (
        suggest_tags(documents_df, date(2026, 1, 1)).orderBy("file_path").collect()
    )
    assert [row.suggested_tag for row in suggestions] == [
        "mar",
        "mar",
        "serra",
        "serra",
    ]
    untrained_suggestions = suggest_tags(documents_df, date(2000, 1, 1)).collect()
    assert [row.suggested_tag for row in untrained_suggestions] == [None] * 7
