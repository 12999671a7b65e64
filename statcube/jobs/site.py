"""Publish the blogs' listing index and search index.

Each index is published as a release in its own folder, so a site keeps serving the previous index
while the next one is being built, or if that build fails.
"""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from statcube.operators.listings import (
    LISTING_KEY,
    build_listing_index,
    rank_listing_members,
)
from statcube.operators.matching import TextIndex
from statcube.operators.posts import (
    apply_defaults,
    build_document_index,
    extract_folder_defaults,
)
from statcube.operators.search import index_entries, build_section_index
from statcube.sources.releases import new_release, open_release, publish
from statcube.sources.site_files import read_site_folder
from statcube.sources.storage import checkpoint

# Maps internal column names to their names in the published search index.
_OUTPUT_COLUMN_NAMES = {"section_title": "section", "entry_text": "text"}


def build_listings(
    spark: SparkSession, sources: DataFrame | str, folder: str
) -> DataFrame:
    """Publish a release in ``<folder>/listings`` and return each listing's ranked posts.

    ``sources`` is a DataFrame with the ``post_files`` schema or the source folder of one site.
    """
    files = read_site_folder(spark, sources) if isinstance(sources, str) else sources
    documents = checkpoint(
        apply_defaults(build_document_index(files), extract_folder_defaults(files))
    )
    display_columns = ["title", "post_date", "categories", "description", "author"]
    ranked_posts = checkpoint(
        rank_listing_members(documents).select(
            *LISTING_KEY, "pos", "post_href", *display_columns
        )
    )
    publish(
        build_listing_index(ranked_posts), f"{folder}/listings", "index", as_json=True
    )
    return ranked_posts


def read_listing_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest listing index published in ``folder`` by :func:`build_listings`."""
    return open_release(spark, f"{folder}/listings").read("index")


def build_search_index(pages: DataFrame, folder: str) -> DataFrame:
    """Index ``pages`` (``site_pages`` schema), publish to ``<folder>/search`` and read it back."""
    entries = build_section_index(pages).withColumnsRenamed(_OUTPUT_COLUMN_NAMES)
    publish(
        entries.selectExpr("*", "href AS objectID"),
        f"{folder}/search",
        "index",
        as_json=True,
    )
    return read_search_index(pages.sparkSession, folder)


def read_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest search entries published in ``folder`` by :func:`build_search_index`."""
    published = open_release(spark, f"{folder}/search").read("index")
    internal_names = {
        published_name: name for name, published_name in _OUTPUT_COLUMN_NAMES.items()
    }
    return published.drop("objectID").withColumnsRenamed(internal_names)


def write_postings(entries: DataFrame, folder: str) -> TextIndex:
    """Publish an inverted index of ``entries`` (``search_entries`` schema) in ``folder``."""
    with new_release(entries.sparkSession, folder) as release:
        return index_entries(entries, release.write)


def read_postings(spark: SparkSession, folder: str) -> TextIndex:
    """Read the latest inverted index published in ``folder`` by :func:`write_postings`."""
    release = open_release(spark, folder)
    return TextIndex(*(release.read(dataset.name) for dataset in fields(TextIndex)))
