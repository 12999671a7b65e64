"""Post listings: membership, tag facets, the archive and pagination.

Posts can be heavily skewed towards one site, so row numbering uses ``with_row_numbers``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from statcube.functions.sql import literal, literal_list, named_columns
from statcube.functions.text import fold_case
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.matching import TextIndex
from statcube.operators.posts import (
    DATE_LABEL,
    DOCUMENT_KEY,
    FOLDERS,
    HREF,
    filter_posts,
)
from statcube.operators.skew import KeyLoad, with_row_numbers, salted_join
from statcube.sources.storage import checkpoint

LISTING_KEY = ("site_id", "listing_href")
DEFAULT_PAGE_SIZE = 25

# Maps each sort order to its archive column. Unknown sort orders fall back to the first.
SORTS = {"date desc": "pos_newest", "date asc": "pos_oldest", "title": "pos_title"}

# Every post also gets the empty tag, a sentinel for "no filter".
_EXPLODE_TAGS = "explode(array_prepend(categories, '')) AS tag"


def join_listing_members(
    documents: DataFrame, load: KeyLoad | None = None
) -> DataFrame:
    """Return one row per listing and member document, with the document's columns and ``sort``.

    Folder and tag are part of the join key, so the join only produces actual members. A listing
    with several tags includes documents that have any of them, without duplicates.
    """
    listings = documents.filter("listing IS NOT NULL").selectExpr(
        "site_id",
        f"{HREF} AS listing_href",
        "concat(listing.folder, '/') AS folder",
        "listing.sort",
        "listing.tags",
        "explode(IF(size(listing.tags) = 0, array(''), listing.tags)) AS tag",
    )
    candidates = documents.selectExpr(
        "* EXCEPT (listing)", f"explode({FOLDERS}) AS folder"
    )
    candidates = candidates.filter("folder <> ''").selectExpr("*", _EXPLODE_TAGS)
    joined = salted_join(
        candidates, listings, ["site_id", "folder", "tag"], "file_path", load=load
    )
    deduplicated = joined.filter(
        "tag = coalesce(get(array_intersect(tags, categories), 0), '')"
    )
    return deduplicated.drop("folder", "tag", "tags")


def rank_listing_members(documents: DataFrame) -> DataFrame:
    """Return each listing's members with their ``pos`` in its sort order and their ``post_href``."""
    load = KeyLoad.measure(documents, ["site_id"])
    ranked = with_row_numbers(
        join_listing_members(documents, load),
        LISTING_KEY,
        _sort_order("sort"),
        load=load,
    )
    return ranked.withColumns({"pos": expr("int(pos)"), "post_href": expr(HREF)})


def build_listing_index(ranked_members: DataFrame) -> DataFrame:
    """Return each listing's post paths in order, one record per post regardless of listing size."""
    records = ranked_members.selectExpr(
        "site_id", "listing_href AS listing", "pos", "post_href AS item"
    )
    return records.sortWithinPartitions("site_id", "listing", "pos")


def build_listing_membership(documents: DataFrame) -> DataFrame:
    """Return, for every post, the listings that contain it and its position in each."""
    positions = rank_listing_members(documents).selectExpr(
        "site_id", "post_href", "struct(listing_href, pos) AS place"
    )
    posts = filter_posts(documents).selectExpr("site_id", f"{HREF} AS post_href")
    return (
        posts.unionByName(positions, allowMissingColumns=True)
        .groupBy("site_id", "post_href")
        .agg(
            *named_columns(
                listings="sort_array(collect_list(place))",
                listing_count="int(count(place))",
            )
        )
    )


def count_tag_facets(documents: DataFrame) -> DataFrame:
    """Return each listing's total post count, followed by its post count per tag."""
    load = KeyLoad.measure(documents, ["site_id"])
    tagged = join_listing_members(documents, load).selectExpr(
        *LISTING_KEY, _EXPLODE_TAGS, "1 AS posts"
    )
    zero_counts = documents.filter("listing IS NOT NULL").selectExpr(
        "site_id", f"{HREF} AS listing_href", "'' AS tag", "0 AS posts"
    )
    grouped = tagged.unionByName(zero_counts).groupBy(*LISTING_KEY, "tag")
    facets = with_row_numbers(
        grouped.agg(*named_columns(post_count="sum(posts)")),
        LISTING_KEY,
        ["tag"],
        load=load,
    )
    return facets.selectExpr(
        *LISTING_KEY,
        "tag AS tag_name",
        "int(pos) AS pos",
        "IF(tag = '', 'All', tag) AS facet_label",
        "post_count",
    )


def build_post_archive(posts: DataFrame) -> DataFrame:
    """Return each post's display fields and its position within its site for each sort order."""
    load = KeyLoad.measure(posts, ["site_id"])
    posts_per_sort = posts.selectExpr(
        *DOCUMENT_KEY,
        "title",
        "post_date",
        f"explode(array({literal_list(SORTS)})) AS sort",
    )
    position_exprs = {
        name: f"int(max(pos) FILTER (WHERE sort = '{sort}'))"
        for sort, name in SORTS.items()
    }
    ranked = with_row_numbers(
        posts_per_sort, ["site_id", "sort"], _sort_order("sort"), load=load
    )
    positions = ranked.groupBy(*DOCUMENT_KEY).agg(*named_columns(**position_exprs))
    return posts.join(hint_shuffle_join(positions), list(DOCUMENT_KEY)).selectExpr(
        *DOCUMENT_KEY,
        "title",
        "description",
        f"{DATE_LABEL} AS date_label",
        "array_join(categories, ', ') AS categories_label",
        *position_exprs,
    )


def get_listing_page(
    posts: DataFrame,
    sort: str = "date desc",
    page: int = 1,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the given page (1-based) of every site's posts.

    Each task emits only its local top-k posts up to that page, which avoids a full sort per site.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size count from 1")
    order_by = _sort_order(literal(sort))
    last_pos = page * size
    if last_pos <= int(
        posts.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy("site_id").orderBy(*order_by)
        )
        ranked = posts.withColumn("pos", row_number)
    else:
        # Spark skips the top-k optimization above this threshold, and a plain window would put a
        # large site in a single task.
        ranked = with_row_numbers(posts, ["site_id"], order_by)
    return ranked.filter(
        f"pos <= {last_pos:d} AND pos > {last_pos - size:d}"
    ).selectExpr(*posts.columns, "int(pos) AS pos", f"{DATE_LABEL} AS date_label")


def browse_archive(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Answer archive requests: filter by tag and text, sort, and return the requested page.

    Requests with the same filters and sort order share one *view*, which is filtered and ranked
    once. Pages are matched to their rows by an equi-join on blocks of positions. Block sizes are
    powers of 32, chosen so that a page never spans more than two blocks.
    """
    view_key = ["site_id", "needle", "tag", "sort"]
    browse_requests = requests.filter("kind = 'browse'").selectExpr(
        "request_id",
        "site_id",
        f"coalesce({fold_case('query_text')}, '') AS needle",
        "coalesce(tag_name, '') AS tag",
        f"IF(sort_by IN ({literal_list(SORTS)}), sort_by, 'date desc') AS sort",
        f"bigint(IF(page_size >= 1, page_size, {DEFAULT_PAGE_SIZE})) AS wanted",
        "(greatest(page_no, 1) - 1) * wanted AS skipped",
        "int(5 * ceil(length(bin(wanted)) / 5)) AS bits",
    )
    browse_requests = checkpoint(browse_requests.distinct())
    views = browse_requests.groupBy(*view_key).agg(
        *named_columns(block_bits="collect_set(bits)")
    )

    load = KeyLoad.measure(posts, ["site_id"])
    posts = posts.selectExpr(
        *DOCUMENT_KEY,
        "title",
        "author",
        "post_date",
        "categories",
        f"{DATE_LABEL} AS date_label",
    )
    queries = browse_requests.filter("needle <> ''").select("site_id", "needle")
    index = TextIndex.build(posts, ["file_path"], ["date_label", "title", "author"])
    matches = index.matches(
        queries, [1, 1, 1], keep=posts.drop("site_id").columns
    ).drop("score")
    matches = matches.unionByName(posts.selectExpr("*", "'' AS needle"))
    tagged = matches.selectExpr("*", _EXPLODE_TAGS)
    view_rows = salted_join(
        tagged, views, ["site_id", "needle", "tag"], "file_path", load=load
    )

    blocks = (
        with_row_numbers(view_rows, view_key, _sort_order("sort"), load=load)
        .selectExpr("*", "explode(block_bits) AS bits")
        .selectExpr("*", "shiftright(pos - 1, bits) AS block")
    )
    block_range = (
        "sequence(shiftright(skipped, bits), shiftright(skipped + wanted - 1, bits))"
    )
    pages = browse_requests.selectExpr("*", f"explode({block_range}) AS block")
    results = salted_join(pages, blocks, [*view_key, "bits", "block"], "request_id")
    return results.filter("pos > skipped AND pos <= skipped + wanted").selectExpr(
        "request_id",
        "int(pos) AS pos",
        "file_path",
        "title",
        "date_label",
        "group_size AS match_count",
    )


def _sort_order(sort_sql: str) -> list[Column]:
    """Return sort keys for the order that ``sort_sql`` names, with nulls last and ties by path."""
    epoch_day = "unix_date(post_date)"
    sort_keys = (
        f"CASE {sort_sql} WHEN 'title' THEN NULL WHEN 'date asc' THEN {epoch_day} ELSE -{epoch_day} END",
        f"IF({sort_sql} = 'title', title, NULL)",
        "file_path",
    )
    return [expr(key).asc_nulls_last() for key in sort_keys]
