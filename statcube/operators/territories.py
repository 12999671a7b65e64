"""Compare and aggregate territories along the territory hierarchy.

The hierarchy is a dimension table that does not grow with the cube. It is broadcast after a row
count check, and its size bounds any group keyed by parent or level.
"""

from pyspark.sql import DataFrame

from statcube.functions.numbers import percent
from statcube.functions.sql import literal_list, named_columns
from statcube.operators.cube import (
    Slice,
    band_columns,
    pivot_cells,
    filter_slices,
    select_non_null_amounts,
)
from statcube.operators.indicators import pivot_headline_cells
from statcube.operators.joins import broadcast_if_small, hint_shuffle_join
from statcube.operators.skew import KeyLoad, salted_join
from statcube.sources.storage import checkpoint
from statcube.spec import (
    COUNTRY_TERRITORY,
    HOUSEHOLD_SIZE,
    SERIES_KEY,
    SERIES_YEAR_KEY,
    CubeSpec,
)


def build_hierarchy_links(territories: DataFrame) -> DataFrame:
    """Return each territory's ``parent_territory`` and ``child_count``.

    Self-references become null. A parent with no row of its own still gets its child count.
    """
    parent_links = territories.selectExpr(
        "territory", "nullif(parent_territory, territory) AS parent_territory"
    )
    child_counts = parent_links.groupBy(
        *named_columns(territory="parent_territory")
    ).count()
    hierarchy = parent_links.join(child_counts, "territory", "full").selectExpr(
        "territory", "parent_territory", "int(coalesce(count, 0)) AS child_count"
    )
    return broadcast_if_small(hierarchy, counted_as=territories)


def explode_hierarchy_roles(linked_df: DataFrame) -> DataFrame:
    """Explode each row with hierarchy links into a parent row and a child row, where applicable.

    Grouping by ``head`` then brings a parent and its children together without a self-join.
    """
    roles_sql = """inline(array(
        named_struct('head', IF(child_count > 0, territory, NULL), 'is_head', true),
        named_struct('head', parent_territory, 'is_head', false)))"""
    return linked_df.selectExpr("*", roles_sql).filter("head IS NOT NULL")


def resolve_ancestors(territories: DataFrame) -> DataFrame:
    """Return each territory's ``ancestors``, nearest first and without duplicates even in a cycle.

    Uses pointer jumping: each iteration doubles the path length, so the number of iterations is
    logarithmic in the depth.
    """
    parent_paths = territories.selectExpr(
        "territory AS parent_territory", "array(territory) AS rest"
    )
    paths = territories.join(parent_paths, "parent_territory", "left").selectExpr(
        "territory", "array_union(array(territory), coalesce(rest, array())) AS path"
    )
    max_hops = 1
    while True:
        suffixes = paths.selectExpr("territory AS last", "path AS rest")
        joined = paths.selectExpr("*", "element_at(path, -1) AS last").join(
            suffixes, "last"
        )
        paths = checkpoint(
            joined.selectExpr("territory", "array_union(path, rest) AS path")
        )
        max_hops *= 2
        if paths.filter(f"size(path) > {max_hops}").isEmpty():
            return paths.selectExpr(
                "territory", "slice(path, 2, size(path)) AS ancestors"
            )


def territory_rollup(
    readings: DataFrame, territories: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Roll up the finest-grained published counts to all ancestors, avoiding double counting.

    A count is included only if no descendant publishes one for the same table, year and category.
    """
    cell_columns = [*band_columns(spec), "total"]
    published_mask_sql = " + ".join(
        f"nvl2({column}, {2**i}L, 0)" for i, column in enumerate(cell_columns)
    )
    counts = filter_slices(readings, spec, Slice("count", categories=spec.members))
    pivoted = checkpoint(
        pivot_cells(counts, spec)
        .select(
            *SERIES_YEAR_KEY,
            *named_columns(
                cells=f"array({', '.join(cell_columns)})", published=published_mask_sql
            ),
        )
        .join(broadcast_if_small(resolve_ancestors(territories)), "territory")
    )
    descendant_masks = (
        pivoted.selectExpr(
            "table_id", "ref_year", "published", "explode(ancestors) AS territory"
        )
        .groupBy(*SERIES_YEAR_KEY)
        .agg(*named_columns(published_below="bit_or(published)"))
    )
    finest_counts = (
        pivoted.join(hint_shuffle_join(descendant_masks), list(SERIES_YEAR_KEY), "left")
        .selectExpr("*", "posexplode(cells) AS (member, amount)")
        .filter("getbit(published & ~coalesce(published_below, 0), member) = 1")
    )
    contributions = finest_counts.selectExpr(
        "table_id",
        "ref_year",
        "member",
        "amount",
        "posexplode(ancestors) AS (step, territory)",
    )
    category = named_columns(category=f"array({literal_list(spec.members)})[member]")
    return contributions.groupBy(*SERIES_YEAR_KEY, *category).agg(
        *named_columns(
            source_count="count(*)",
            rolled_amount="round(sum(amount), 6)",
            max_depth="max(step) + 1",
        )
    )


def territory_ranking(
    readings: DataFrame, territories: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Rank territories by focus share within each level; a positive ``rank_change`` is a move up."""
    peer_window = "PARTITION BY table_id, ref_year, level_code"
    shares = pivot_headline_cells(readings, spec).filter("share_pct IS NOT NULL")
    ranked = shares.join(broadcast_if_small(territories), "territory").selectExpr(
        *SERIES_YEAR_KEY,
        "level_code",
        "share_pct",
        f"rank() OVER ({peer_window} ORDER BY share_pct DESC) AS share_rank",
        f"int(count(*) OVER ({peer_window})) AS peer_count",
        f"median(share_pct) OVER ({peer_window}) AS peer_median",
    )
    previous_rank_sql = (
        f"lag(share_rank) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY ref_year)"
    )
    return ranked.selectExpr("*", f"{previous_rank_sql} - share_rank AS rank_change")


def territory_benchmark(
    readings: DataFrame,
    territories: DataFrame,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    country: str = COUNTRY_TERRITORY,
) -> DataFrame:
    """Compare each territory's focus share with its parent's and the country's.

    ``parent_weight_pct`` is the territory's focus count as a percentage of its parent's.
    """
    cells = checkpoint(
        pivot_headline_cells(readings, spec).select(
            *SERIES_YEAR_KEY, "six_plus", "share_pct"
        )
    )
    table_year_key = ["table_id", "ref_year"]
    country_shares = cells.filter(cells["territory"] == country).selectExpr(
        *table_year_key, "share_pct AS country_share"
    )
    parent_metrics = cells.selectExpr(
        *table_year_key,
        "territory AS parent_territory",
        "share_pct AS parent_share",
        "six_plus AS parent_count",
    )
    shares = cells.filter("share_pct IS NOT NULL")
    load = KeyLoad.measure(shares, table_year_key)
    shares = shares.join(broadcast_if_small(territories), "territory", "left")
    shares = salted_join(
        shares,
        parent_metrics,
        [*table_year_key, "parent_territory"],
        "territory",
        "left",
        load,
    )
    return salted_join(
        shares, country_shares, table_year_key, "territory", "left", load
    ).selectExpr(
        *SERIES_YEAR_KEY,
        "share_pct",
        "parent_territory",
        "share_pct - parent_share AS parent_gap",
        "share_pct - country_share AS country_gap",
        f"{percent('six_plus', 'parent_count')} AS parent_weight_pct",
    )


def compute_share_quantiles(
    readings: DataFrame, territories: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Approximate p10, p50 and p90 of each band's share per level and year (0.1% rank error)."""
    shares = select_non_null_amounts(
        readings, spec, Slice("share", categories=spec.bands)
    )
    quantiles_sql = "percentile_approx(amount, array(0.1, 0.5, 0.9), 1000)"
    shares_with_level = shares.join(broadcast_if_small(territories), "territory")
    quantile_exprs = {
        name: f"{quantiles_sql}[{i}]" for i, name in enumerate(("p10", "p50", "p90"))
    }
    return shares_with_level.groupBy("level_code", "ref_year", "category").agg(
        *named_columns(share_count="count(*)", **quantile_exprs)
    )
