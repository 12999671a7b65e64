"""Parse blog documents from a site's versioned source files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr

from statcube.functions import front_matter
from statcube.functions.arrow import map_values
from statcube.functions.sql import literal
from statcube.functions.text import enclosing_folders, fold_case, word_count
from statcube.operators.rows import latest_per_key
from statcube.operators.skew import salted_join
from statcube.sources.site_files import DEFAULTS_FILE, IS_DEFAULTS_FILE
from statcube.sources.storage import checkpoint

DOCUMENT_KEY = ("site_id", "file_path")
WORDS_PER_MINUTE = 200

# Only top-level pages and documents under posts/ are published, excluding templates and drafts.
PUBLISHED_PATTERN = r"(?s)\A(posts/.*|[^/]*)\.qmd\z"

HREF = "concat('/', left(file_path, length(file_path) - 4), '.html')"
DATE_LABEL = "date_format(post_date, 'MMM d, yyyy')"
FOLDERS = enclosing_folders("file_path")


def get_current_files(files: DataFrame) -> DataFrame:
    """Return the latest version of each file, excluding deleted files."""
    latest = latest_per_key(files, DOCUMENT_KEY, ["modified_at", "file_id"])
    return latest.filter("file_text IS NOT NULL").select(*DOCUMENT_KEY, "file_text")


def scan_documents(
    files: DataFrame, path_pattern: str = PUBLISHED_PATTERN
) -> DataFrame:
    """Parse the typed front matter and body of each current file that matches ``path_pattern``.

    Without valid front matter, the body is the whole text. Only the front matter is sent to the
    Python UDF.
    """
    texts = get_current_files(
        files.filter(col("file_path").rlike(path_pattern))
    ).selectExpr(
        *DOCUMENT_KEY,
        r"replace(file_text, '\r\n', '\n') AS text",
        r"IF(startswith(text, '---\n'), locate('\n---\n', concat(text, '\n'), 4), 0) AS fence",
    )
    raw_front_matter = expr("IF(fence > 0, substring(text, 5, fence - 4), NULL)")
    metadata = map_values(
        front_matter.fields, raw_front_matter, front_matter.FIELDS_TYPE
    )
    parsed = texts.withColumn("head", metadata)
    is_iso_date = r"head.date RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
    return parsed.selectExpr(
        *DOCUMENT_KEY,
        "head.title",
        f"IF({is_iso_date}, try_cast(head.date AS date), NULL) AS post_date",
        "head.description",
        "coalesce(head.categories, array()) AS categories",
        "head.author",
        "nvl2(head, substring(text, fence + 5), text) AS body",
        "head.listing",
    )


def build_document_index(files: DataFrame) -> DataFrame:
    """Return the documents without their bodies, checkpointed for reuse by downstream steps."""
    return checkpoint(scan_documents(files).drop("body"))


def filter_posts(documents: DataFrame) -> DataFrame:
    """Return the files or documents under ``posts/``."""
    return documents.filter("startswith(file_path, 'posts/')")


def extract_folder_defaults(files: DataFrame) -> DataFrame:
    """Return the default ``author`` of each folder that declares one, with the declaring file."""
    defaults_files = get_current_files(files.filter(IS_DEFAULTS_FILE))
    fields = map_values(front_matter.fields, "file_text", front_matter.FIELDS_TYPE)
    authors = defaults_files.select(*DOCUMENT_KEY, fields["author"].alias("author"))
    return authors.filter("author IS NOT NULL").selectExpr(
        "*", f"left(file_path, length(file_path) - {len(DEFAULTS_FILE)}) AS folder"
    )


def apply_defaults(documents: DataFrame, defaults: DataFrame) -> DataFrame:
    """Fill missing authors from the nearest folder default; ``author_from`` is the source file."""
    folder_defaults = defaults.selectExpr(
        "site_id", "folder", "struct(author, file_path) AS inherited"
    )
    document_folders = documents.selectExpr(
        "*", f"posexplode(IF(author IS NULL, {FOLDERS}, array(''))) AS (depth, folder)"
    )
    candidates = salted_join(
        document_folders, folder_defaults, ["site_id", "folder"], "file_path", "left"
    )
    candidates = candidates.withColumn("depth", expr("nvl2(inherited, depth, -1)"))
    return latest_per_key(candidates, DOCUMENT_KEY, ["depth"]).selectExpr(
        "* EXCEPT (depth, folder, inherited, author)",
        "coalesce(author, inherited.author) AS author",
        "nvl2(author, file_path, inherited.file_path) AS author_from",
    )


def compute_post_stats(posts: DataFrame) -> DataFrame:
    """Compute the word count and reading time of each post body."""
    return posts.selectExpr(
        *DOCUMENT_KEY,
        f"{word_count('body')} AS word_count",
        f"int(ceil(word_count / {WORDS_PER_MINUTE})) AS reading_minutes",
    )


def filter_by_tag(posts: DataFrame, tag: str | None) -> DataFrame:
    """Return the posts with an exact match for ``tag``, or all posts if it is empty or None."""
    return posts.filter(array_contains("categories", tag)) if tag else posts


def filter_by_text(
    posts: DataFrame,
    text: str | None,
    fields: Sequence[str] = (DATE_LABEL, "title", "author"),
) -> DataFrame:
    """Return the posts that contain ``text`` in any of ``fields``, ignoring case.

    All posts are returned if ``text`` is empty or None.
    """
    if not text:
        return posts
    search_term = fold_case(literal(text))
    return posts.filter(
        " OR ".join(f"contains({fold_case(field)}, {search_term})" for field in fields)
    )
