"""Site search: the index of pages and sections, ranked hits, snippets and the result page.

Identical queries to a site are ranked once. Their hits are joined to the requests as narrow rows
and the entry texts are attached afterwards, so snippets are never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from statcube.functions import markup
from statcube.functions.arrow import map_values
from statcube.functions.sql import named_columns, struct_expr
from statcube.functions.text import fold_case, normalize_label, snippet
from statcube.operators.matching import QUERY_KEY, TextIndex
from statcube.operators.rows import latest_per_key
from statcube.operators.skew import KeyLoad, salted_join
from statcube.sources.storage import checkpoint, staged

# Contribution of a match in each field to a hit's score.
FIELD_WEIGHTS = {"title": 20, "section_title": 20, "entry_text": 10}
MIN_QUERY_LENGTH = 2
HIT_LIMIT = 50
SHOWN_PER_PAGE = 3

ENTRIES_TYPE = (
    "array<struct<href:string,title:string,section_title:string,entry_text:string>>"
)

_QUERY_WINDOW = f"PARTITION BY {', '.join(QUERY_KEY)}"
# Maximum number of requests batched into one hit row; the snippet is computed once per batch.
_REQUESTS_PER_ROW = 64


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest rendering of each page, including deletions."""
    renamed_df = pages.withColumnRenamed("href", "page_href")
    return latest_per_key(
        renamed_df, ["site_id", "page_href"], ["rendered_at", "page_id"]
    )


def with_entries(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its ``entries``: the page itself, then its sections.

    A page with no intro text falls back to the text of its first section, without the heading.
    """
    outlined_df = pages.withColumn(
        "page", map_values(markup.outline, "html", markup.OUTLINE_TYPE)
    )
    normalized_cols = named_columns(
        title=normalize_label("page.title"),
        intro=normalize_label("page.intro"),
        own_text=f"IF(intro = '', {normalize_label('page.lead_text')}, intro)",
    )
    page_entry_sql = struct_expr(
        href="page_href", title="title", section_title="''", entry_text="own_text"
    )
    section_entry_sql = struct_expr(
        href="concat(page_href, '#', s.anchor)",
        title="title",
        section_title=f"IF(i = 0 AND intro = '', '', {normalize_label('s.heading')})",
        entry_text=f"IF(i = 0 AND intro = '', own_text, {normalize_label('s.text')})",
    )
    return outlined_df.select("*", *normalized_cols).selectExpr(
        *(name for name in pages.columns if name != "html"),
        f"concat(array({page_entry_sql}), transform(page.sections, (s, i) -> {section_entry_sql})) AS entries",
    )


def explode_entries(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the output of :func:`with_entries` into one row per entry."""
    entries_df = pages.selectExpr("*", "posexplode_outer(entries) AS (entry_no, entry)")
    return entries_df.filter("entry_no IS NOT NULL").select(
        "site_id", "page_href", "entry_no", "entry.*", *passthrough_cols
    )


def build_section_index(pages: DataFrame) -> DataFrame:
    """Build one plain-text entry for each current page and each of its second-level sections."""
    return explode_entries(with_entries(get_latest_pages(pages)))


def index_entries(
    entries: DataFrame, materialize: Callable[[DataFrame, str], DataFrame] = staged
) -> TextIndex:
    """Build a reusable text index from a table with the ``search_entries`` schema."""
    entries_df = entries.select("site_id", "href", "entry_id", *FIELD_WEIGHTS)
    return TextIndex.build(
        entries_df, ["href", "entry_id"], list(FIELD_WEIGHTS), materialize
    )


def search_ranked(
    requests: DataFrame, index: TextIndex, limit: int = HIT_LIMIT
) -> DataFrame:
    """Return the top-ranked hits for each search request.

    Uses case-insensitive fuzzy substring matching that allows one edit per ten characters.
    """
    hits_df = _find_top_hits(requests, index, limit, ["entry_id", "href"])
    return _join_results_to_requests(
        requests, hits_df.select(*QUERY_KEY, "hit_pos", "entry_id", "href", "score")
    )


def search_snippets(
    requests: DataFrame, index: TextIndex, limit: int = HIT_LIMIT
) -> DataFrame:
    """Return each hit's text, highlighted and truncated around the first exact match, if any."""
    hits_df = _find_top_hits(requests, index, limit).select(
        *QUERY_KEY, "text_no", "hit_pos"
    )
    snippets_df = _build_request_snippets(requests, hits_df, index)
    return snippets_df.select("request_id", "hit_pos", "entry_id", "marked", "snippet")


def search_results(
    requests: DataFrame,
    index: TextIndex,
    limit: int = HIT_LIMIT,
    shown: int = SHOWN_PER_PAGE,
) -> DataFrame:
    """Build each search's display results: pages ranked by best hit, up to ``shown`` hits each."""
    page_href_sql = "substring_index(href, '#', 1) AS page_href"
    page_window = f"{_QUERY_WINDOW}, page_href"
    ranked_df = (
        _find_top_hits(requests, index, limit, ["href"])
        .selectExpr("*", page_href_sql)
        .selectExpr(
            "*",
            f"min(hit_pos) OVER ({page_window}) AS best_hit",
            f"int(greatest(count(*) OVER ({page_window}) - {shown:d}, 0)) AS hidden_hits",
            f"row_number() OVER ({page_window} ORDER BY href <> page_href, hit_pos) AS item_pos",
        )
        .filter(f"item_pos <= {shown:d}")
        .selectExpr(
            "*",
            f"dense_rank() OVER ({_QUERY_WINDOW} ORDER BY best_hit) AS page_pos",
            f"int(sum(int(item_pos = 1)) OVER ({_QUERY_WINDOW})) AS matching_pages",
        )
    )
    position_cols = ["page_pos", "item_pos"]
    count_cols = ["hidden_hits", "matching_pages"]
    content_cols = [page_href_sql, "entry_id", "title", "section_title", "snippet"]
    visible_hits_df = ranked_df.select(
        *QUERY_KEY, "text_no", *position_cols, *count_cols
    )
    snippets_df = _build_request_snippets(requests, visible_hits_df, index)
    return snippets_df.selectExpr(
        "request_id", *position_cols, *content_cols, *count_cols
    )


def _normalize_queries(requests: DataFrame) -> DataFrame:
    searches_df = requests.filter(
        f"kind = 'search' AND length(query_text) >= {MIN_QUERY_LENGTH}"
    )
    return searches_df.selectExpr(
        "request_id", "site_id", f"{fold_case('query_text')} AS needle"
    )


def _find_top_hits(
    requests: DataFrame,
    index: TextIndex,
    limit: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    weights = list(FIELD_WEIGHTS.values())
    return index.best_matches(
        _normalize_queries(requests), weights, passthrough_cols, limit
    )


def _build_request_snippets(
    requests: DataFrame, hits: DataFrame, index: TextIndex
) -> DataFrame:
    batched_hits_df = checkpoint(_with_request_batches(requests, hits))
    snippet_sql = snippet("entry_text", "match_at", "length(needle)")
    snippets_df = index.with_texts(batched_hits_df, listed="askers").selectExpr(
        "*",
        f"instr(fields[{list(FIELD_WEIGHTS).index('entry_text')}], needle) AS match_at",
        "coalesce(match_at > 0, false) AS marked",
        f"IF(marked, {snippet_sql}, entry_text) AS snippet",
    )
    return snippets_df.selectExpr("*", "inline(askers)")


def _with_request_batches(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row per hit and batch of distinct requests (``askers``) that share its query."""
    searches_df = _normalize_queries(requests)
    key_load = KeyLoad.measure(searches_df, QUERY_KEY)
    salt_sql = f"pmod(xxhash64(request_id), {key_load.pieces_of_row()})"
    rank_sql = f"dense_rank() OVER ({_QUERY_WINDOW}, piece ORDER BY request_id)"
    batches_df = (
        searches_df.select("*", *named_columns(piece=salt_sql))
        .select("*", *named_columns(batch=f"({rank_sql} - 1) div {_REQUESTS_PER_ROW}"))
        .groupBy(*QUERY_KEY, "piece", "batch")
        .agg(*named_columns(askers="collect_set(struct(request_id))"))
    )
    return salted_join(batches_df, hits, QUERY_KEY, "piece, batch", load=key_load).drop(
        "piece", "batch"
    )


def _join_results_to_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    searches_df = _normalize_queries(requests)
    key_load = KeyLoad.measure(searches_df, QUERY_KEY)
    return salted_join(
        searches_df.distinct(), results, QUERY_KEY, "request_id", load=key_load
    ).drop(*QUERY_KEY)
