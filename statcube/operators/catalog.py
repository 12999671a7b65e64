"""Extract the catalog of published tables from the HTML pages that link to them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from statcube.functions import markup
from statcube.functions.arrow import map_values
from statcube.functions.sql import literal, named_columns, struct_expr
from statcube.functions.text import normalize_label
from statcube.operators.rows import first_per_key, latest_per_key

BASE_URL = "https://dados.example"
TABLE_LINK_PATTERN = r"/tabela/([0-9]+)\z"

_FETCH_SUCCEEDED = "http_status < 400 AND html IS NOT NULL"


def extract_table_links(
    pages: DataFrame, pattern: str = TABLE_LINK_PATTERN, base_url: str = BASE_URL
) -> DataFrame:
    """Return one row per named link to a table; group 1 of ``pattern`` captures the table id.

    Links whose text is empty or all digits provide no table name and are filtered out.
    """
    links = map_values(markup.links, "html", markup.LINKS_TYPE)
    table_id_sql = f"nullif(regexp_extract(link.href, {literal(pattern)}), '')"
    url_prefix_sql = f"IF(startswith(link.href, 'http'), '', {literal(base_url)})"
    parsed_links = pages.select(
        "*", posexplode(links).alias("link_no", "link")
    ).selectExpr(
        "* EXCEPT (html, link)",
        f"try_cast({table_id_sql} AS bigint) AS table_id",
        f"{normalize_label('link.text')} AS table_name",
        f"concat({url_prefix_sql}, link.href) AS table_url",
    )
    return parsed_links.filter(r"table_id IS NOT NULL AND table_name RLIKE r'\P{Nd}'")


def extract_catalog(
    pages: DataFrame, pattern: str = TABLE_LINK_PATTERN, base_url: str = BASE_URL
) -> DataFrame:
    """Return one row per table, using the latest successful fetch of each page.

    If a table has several links, the first one provides its name.
    """
    latest_pages = latest_per_key(
        pages.filter(_FETCH_SUCCEEDED), ["url"], ["fetched_at", "page_id"]
    )
    links = extract_table_links(latest_pages.select("url", "html"), pattern, base_url)
    return first_per_key(links, ["table_id"], ["url", "link_no"]).drop("url", "link_no")


def limit_catalog(catalog: DataFrame, limit: int | None) -> DataFrame:
    """Keep the ``limit`` tables with the smallest ids, for a trial run; ``None`` or 0 keeps all."""
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return catalog.orderBy("table_id").limit(limit) if limit else catalog


def catalog_changes(pages: DataFrame) -> DataFrame:
    """Find tables added, removed or renamed between each page's first and last successful fetch."""
    version_structs = (
        struct_expr(
            is_new=is_new, html=f"{agg_func}(html, struct(fetched_at, page_id))"
        )
        for is_new, agg_func in (("false", "min_by"), ("true", "max_by"))
    )
    versions = (
        pages.filter(_FETCH_SUCCEEDED)
        .groupBy("url")
        .agg(*named_columns(ends=f"array({', '.join(version_structs)})"))
    )
    name_template = "min_by(table_name, struct(url, link_no)) FILTER (WHERE {})"
    table_names = (
        extract_table_links(versions.selectExpr("url", "inline(ends)"))
        .groupBy("table_id")
        .agg(
            *named_columns(
                old_name=name_template.format("NOT is_new"),
                new_name=name_template.format("is_new"),
            )
        )
    )
    return table_names.filter("old_name IS DISTINCT FROM new_name").selectExpr(
        "table_id",
        """CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            ELSE 'renamed' END AS change_kind""",
        "old_name",
        "new_name",
    )
