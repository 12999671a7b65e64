"""Queries for the blogs: posts, listings and search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from statcube.jobs import site
from statcube.operators import listings, posts, search
from statcube.operators.matching import TextIndex
from statcube.operators.tagging import suggest_tags
from statcube.sources.storage import checkpoint, work_folder
from statcube.sources.tables import read_table

TAG_TRAINING_CUTOFF = date(2026, 1, 1)


def post_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each current source document into typed front matter and body."""
    return posts.scan_documents(read_table(spark, folder, "post_files")).drop("listing")


def post_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each document's author, falling back to the nearest folder default."""
    files = read_table(spark, folder, "post_files")
    documents = posts.apply_defaults(
        posts.build_document_index(files), posts.extract_folder_defaults(files)
    )
    return documents.select(*posts.DOCUMENT_KEY, "author", "author_from")


def post_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the word count and reading time of each post."""
    return posts.compute_post_stats(
        posts.scan_documents(_load_post_files(spark, folder))
    )


def post_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Build each site's archive table, with display labels and three sort orders."""
    return listings.build_post_archive(
        posts.build_document_index(_load_post_files(spark, folder))
    )


def post_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest posts for each site's front page."""
    page = listings.get_listing_page(
        posts.build_document_index(_load_post_files(spark, folder))
    )
    return page.select(
        "site_id", "pos", "file_path", "title", "date_label", "categories"
    )


def post_tag_filter(
    spark: SparkSession, folder: str, tag: str = "estudos"
) -> DataFrame:
    """Filter posts across all sites by ``tag``, which defaults to "estudos" (studies)."""
    tagged_posts = posts.filter_by_tag(
        posts.scan_documents(_load_post_files(spark, folder)), tag
    )
    return tagged_posts.select(*posts.DOCUMENT_KEY, "title", "post_date", "categories")


def post_text_filter(
    spark: SparkSession, folder: str, text: str = "equipe"
) -> DataFrame:
    """Return posts from all sites whose date, title or author contains ``text``, ignoring case."""
    matching_posts = posts.filter_by_text(_load_posts_with_authors(spark, folder), text)
    return matching_posts.select(*posts.DOCUMENT_KEY, "title", "post_date", "author")


def post_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the posts in each listing, in total and per tag."""
    return listings.count_tag_facets(
        posts.build_document_index(read_table(spark, folder, "post_files"))
    )


def post_listing_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings that contain each post."""
    documents = posts.build_document_index(read_table(spark, folder, "post_files"))
    return listings.build_listing_membership(documents)


def post_tag_suggest(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a tag for each new or untagged post, using older tagged posts as training data."""
    return suggest_tags(
        posts.scan_documents(_load_post_files(spark, folder)), TAG_TRAINING_CUTOFF
    )


def site_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each blog's listing index and return each listing's posts in order."""
    files = read_table(spark, folder, "post_files")
    return site.build_listings(spark, files, work_folder(spark, "site"))


def listing_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the listing index and read it back, with one row per listing and position."""
    output_dir = work_folder(spark, "site")
    site.build_listings(spark, read_table(spark, folder, "post_files"), output_dir)
    return site.read_listing_index(spark, output_dir)


def listing_browse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive page for each browse request, filtered by tag and text."""
    archive = checkpoint(_load_posts_with_authors(spark, folder))
    return listings.browse_archive(read_table(spark, folder, "site_requests"), archive)


def search_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each site's search index from its rendered pages and read it back."""
    pages = read_table(spark, folder, "site_pages")
    return site.build_search_index(pages, work_folder(spark, "site"))


def search_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 near-exact matches per search, ranking titles and headings above text."""
    return search.search_ranked(*_load_requests_and_index(spark, folder))


def search_snippets(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snippet of each hit's text around the highlighted match."""
    return search.search_snippets(*_load_requests_and_index(spark, folder))


def site_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return search results as displayed on the site: hits grouped by page, with snippets."""
    return search.search_results(*_load_requests_and_index(spark, folder))


def _load_post_files(spark: SparkSession, folder: str) -> DataFrame:
    return posts.filter_posts(read_table(spark, folder, "post_files"))


def _load_posts_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    defaults = posts.extract_folder_defaults(read_table(spark, folder, "post_files"))
    return posts.apply_defaults(
        posts.build_document_index(_load_post_files(spark, folder)), defaults
    )


def _load_requests_and_index(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, TextIndex]:
    entries = read_table(spark, folder, "search_entries")
    index = site.write_postings(entries, work_folder(spark, "postings"))
    return read_table(spark, folder, "site_requests"), index
