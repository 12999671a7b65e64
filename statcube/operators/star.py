"""Model the cube as a star schema: typed facts with dimensions resolved from table descriptors.

The cube stores a cell's codes by position: ``d3c`` is a variable, and ``d4c`` to ``d9c`` are
categories of the table's first to sixth classification. Many cells share those seven codes and
differ only in territory and period. Each distinct combination, a *member*, is therefore resolved
once, so the cells need one join instead of seven.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from statcube.functions.numbers import parse_amount, parse_year, percent, percent_change
from statcube.functions.sql import named_columns, struct_expr
from statcube.operators.cube import CELL_CODES, CELL_KEY
from statcube.operators.joins import hint_shuffle_join, with_bloom_match
from statcube.operators.revisions import CELL_ID_COLUMNS
from statcube.operators.rows import first_per_key, latest_per_key
from statcube.operators.skew import KeyLoad, apply_by_key, lookup_join, salted_join
from statcube.sources.storage import staged

FACT_COLUMNS = (
    "territory",
    "period_code",
    "ref_year",
    "variable_id",
    "variable_name",
    "unit_name",
    "dimensions",
    "is_total",
    "amount",
)

_CLASSIFICATIONS = 6
_DIMENSION_CODES = ", ".join(
    f"coalesce(d{3 + slot}c, '')" for slot in range(_CLASSIFICATIONS + 1)
)
_MEMBER_KEY = ("table_id", "codes")
# The cell key suffix, shared by all rows of a cell and of a member. Different members can have the
# same ``tail`` only if their codes contain the key separator.
_KEY_SUFFIX = (
    f"substring_index(array_join(codes, '|'), '|', -{_CLASSIFICATIONS + 1}) AS tail"
)
_SUFFIX_JOIN_KEY = ["table_id", "tail"]
_NO_TERRITORY = "coalesce(nc, '') = '' OR coalesce(d1c, '') = ''"


def build_table_list(descriptors: DataFrame) -> DataFrame:
    """Return each table's name, subject, survey and category count per classification."""
    return descriptors.selectExpr(
        "table_id",
        "nome AS table_name",
        "assunto AS subject",
        "pesquisa AS survey",
        "transform(classificacoes, c -> size(c.categorias)) AS category_counts",
    )


def build_variable_list(descriptors: DataFrame) -> DataFrame:
    """Return each table's variables and units, keeping the first occurrence of a duplicate id."""
    variables = descriptors.selectExpr(
        "table_id", "posexplode(variaveis) AS (pos, v)"
    ).selectExpr(
        "table_id",
        "v.id AS variable_id",
        "v.nome AS variable_name",
        "v.unidade_medida AS unit_name",
        "pos + 1 AS variable_no",
    )
    return first_per_key(variables, ["table_id", "variable_id"], ["variable_no"])


def build_classification_list(descriptors: DataFrame) -> DataFrame:
    """Return each table's classifications, numbered from 1 in cube dimension order."""
    return _explode_classifications(descriptors).selectExpr(
        "* EXCEPT (categories)", "size(categories) AS category_count"
    )


def build_category_list(descriptors: DataFrame) -> DataFrame:
    """Return each classification's categories, keeping the first occurrence of a duplicate id."""
    classification_key = ["table_id", "classification_no", "classification_id"]
    categories = _explode_classifications(descriptors).selectExpr(
        *classification_key, "posexplode(categories) AS (pos, c)"
    )
    categories = categories.selectExpr(
        *classification_key,
        "c.id AS category_id",
        "c.nome AS category_name",
        f"{_is_total('c.nome')} AS is_total",
        "pos + 1 AS category_no",
    )
    return first_per_key(
        categories, [*classification_key, "category_id"], ["category_no"]
    )


def resolve_cells(
    cube: DataFrame, tables: DataFrame, variables: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the latest row per cell with its ``outcome`` and, if ``loaded``, its fact columns.

    The rejection outcomes, in order of precedence, are ``no_territory``, ``no_descriptor`` (the
    table is not in ``tables``) and ``undeclared``. A rejected cell has its source ``row`` instead
    of fact columns and, in the last case, the names of the ``undeclared`` columns. Codes must match
    an id's decimal string exactly. An empty code is valid only if its dimension has no categories.

    The cube is shuffled once, and the full source row is included only if it may be rejected.
    """
    rows = cube.select(
        "*", *named_columns(table_id="tabela_id", codes=f"array({_DIMENSION_CODES})")
    )
    member_keys = staged(rows.select(*_MEMBER_KEY).distinct(), "used")
    members = staged(
        _resolve_members(member_keys, tables, variables, categories), "members"
    )
    no_descriptor_keys = lookup_join(
        member_keys, tables.select("table_id"), ["table_id"], "codes", "anti"
    )
    invalid_keys = (
        members.filter("size(undeclared) > 0")
        .select(*_MEMBER_KEY)
        .unionByName(no_descriptor_keys)
    )
    fact_inputs = _project_fact_inputs(
        with_bloom_match(rows, staged(invalid_keys, "failed"), _MEMBER_KEY),
        cube.columns,
    )

    attributes_sql = f"struct({', '.join(name for name in members.columns if name not in _MEMBER_KEY)})"
    lookup = members.selectExpr("*", _KEY_SUFFIX).groupBy(*_SUFFIX_JOIN_KEY)
    lookup = lookup.agg(
        *named_columns(
            members=f"map_from_entries(collect_list((codes, {attributes_sql})))"
        )
    )
    load = KeyLoad.measure(rows.selectExpr("table_id", _KEY_SUFFIX), _SUFFIX_JOIN_KEY)

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, [*_SUFFIX_JOIN_KEY, "head"], ["harvested_at", "row_ord"]
        )

    cells = apply_by_key(
        fact_inputs,
        _SUFFIX_JOIN_KEY,
        lambda df: hint_shuffle_join(deduplicate(df)).join(
            lookup, _SUFFIX_JOIN_KEY, "left"
        ),
        lambda hot_df: salted_join(
            deduplicate(hot_df), lookup, _SUFFIX_JOIN_KEY, "head", "left", load
        ),
        load,
    )
    enriched = (
        cells.selectExpr("*", "concat(head, tail) AS cell_key")
        .selectExpr("*", r"coalesce(spelt_out, split(cell_key, '\\|')) AS parts")
        .select("*", *named_columns(nc="parts[0]", d1c="parts[1]", d2c="parts[2]"))
        .selectExpr(
            "*",
            f"try_element_at(members, slice(parts, 4, {_CLASSIFICATIONS + 1})) member",
        )
        .select("*", "member.*")
    )
    outcome_sql = f"""CASE
        WHEN {_NO_TERRITORY} THEN 'no_territory'
        WHEN undeclared IS NULL THEN 'no_descriptor'
        WHEN size(undeclared) > 0 THEN 'undeclared'
        ELSE 'loaded'
    END"""
    derived_exprs = {"territory": "concat('n', nc, '/', d1c)", "period_code": "d2c"}
    fact_exprs = {
        n: f"IF(outcome = 'loaded', {derived_exprs.get(n, n)}, NULL)"
        for n in FACT_COLUMNS
    }
    rejection_columns = named_columns(
        undeclared="IF(outcome = 'undeclared', undeclared, NULL)",
        row="IF(outcome = 'loaded', NULL, row)",
    )
    validated = enriched.select("*", *named_columns(outcome=outcome_sql))
    return validated.select(
        *CELL_ID_COLUMNS,
        "row_ord",
        "outcome",
        *named_columns(**fact_exprs),
        *rejection_columns,
    )


def filter_facts_by_classifications(
    facts: DataFrame, classification_ids: Sequence[int] = ()
) -> DataFrame:
    """Return the facts broken down by exactly these classifications, avoiding double counting.

    A matching fact has a non-total category in each given classification and the total in all
    others. With no classifications, this returns the grand totals.
    """
    expected_ids = ", ".join(
        f"{classification_id:d}L" for classification_id in sorted(classification_ids)
    )
    non_total_ids = (
        f"filter(dimensions, d -> NOT {_is_total('d.category_name')}).classification_id"
    )
    return facts.filter(f"sort_array({non_total_ids}) = array({expected_ids})")


def build_classification_breakdown(facts: DataFrame) -> DataFrame:
    """Compute the share, rank and change of each dated fact in each of its non-total dimensions.

    Sibling facts differ only in that dimension. ``total`` is their published total, never their
    sum, and ``amount_rank`` is the rank among them, with ties sharing a rank. ``change_pct`` is
    relative to the first year of the same variable, territory and categories. If several cells
    qualify, the first in source order is used. A missing or suppressed cell, or a zero divisor,
    gives null.

    Every metric is scoped to one table, territory and variable, so the facts are shuffled once.
    """
    partition_keys = ["table_id", "territory", "variable_id"]
    dated_facts = facts.filter("ref_year IS NOT NULL")
    series_keys = [*partition_keys, "ids"]
    ids_sql = "dimensions.category_id AS ids"
    baseline_aggs = {
        "first_year": "min(ref_year)",
        "baseline": "min_by(amount, struct(ref_year, row_ord))",
    }

    def compute_with_window(df: DataFrame) -> DataFrame:
        window_exprs = {
            n: f"{sql} OVER (PARTITION BY {', '.join(series_keys)})"
            for n, sql in baseline_aggs.items()
        }
        return _compute_sibling_metrics(
            df.selectExpr("*", ids_sql).select("*", *named_columns(**window_exprs))
        )

    def compute_with_salted_join(hot_df: DataFrame) -> DataFrame:
        hot_df = hot_df.selectExpr("*", ids_sql)
        baselines = hot_df.groupBy(*series_keys).agg(*named_columns(**baseline_aggs))
        return _compute_sibling_metrics(
            salted_join(hot_df, baselines, series_keys, "cell_key")
        )

    return apply_by_key(
        dated_facts, partition_keys, compute_with_window, compute_with_salted_join
    )


def _compute_sibling_metrics(facts: DataFrame) -> DataFrame:
    """Compute the breakdown for facts with category ``ids``, ``first_year`` and ``baseline``."""
    exploded = facts.selectExpr(
        "*", "posexplode(dimensions) AS (place, entry)"
    ).selectExpr("*", "entry.*", f"{_is_total('entry.category_name')} AS sums_up")
    # Window partitions are bounded: each holds one cell per category of a single classification,
    # and those categories all fit in one descriptor.
    other_ids_sql = "filter(ids, (id, i) -> i <> place)"
    sibling_window = f"PARTITION BY table_id, territory, period_code, variable_id, place, {other_ids_sql}"
    rank_window = f"{sibling_window} ORDER BY IF(sums_up, NULL, amount) DESC NULLS LAST"
    ranked = exploded.selectExpr(
        "*",
        f"min_by(amount, IF(sums_up, row_ord, NULL)) OVER ({sibling_window}) AS total",
        f"rank() OVER ({rank_window}) AS amount_rank",
    )
    return ranked.filter("NOT sums_up").selectExpr(
        *CELL_ID_COLUMNS,
        "place + 1 AS dimension_no",
        "territory",
        "ref_year",
        "variable_id",
        "entry.*",
        "amount",
        "total",
        f"{percent('amount', 'total')} AS pct_of_total",
        "nvl2(amount, amount_rank, NULL) AS amount_rank",
        "first_year",
        f"{percent_change('amount', 'baseline')} AS change_pct",
    )


def _project_fact_inputs(rows: DataFrame, source_columns: Sequence[str]) -> DataFrame:
    """Select only the columns needed to build facts.

    ``spelt_out`` holds the raw codes only if they cannot be recovered by splitting the cell key.
    """
    keyed = rows.selectExpr("*", _KEY_SUFFIX, f"{CELL_KEY} AS cell_key")
    projected_columns = named_columns(
        head="left(cell_key, length(cell_key) - length(tail))",
        spelt_out=f"IF(contains(concat({CELL_CODES}), '|'), array({CELL_CODES}), NULL)",
        row=f"IF(_possible OR {_NO_TERRITORY}, struct({', '.join(source_columns)}), NULL)",
        ref_year=parse_year("d2n"),
        amount=parse_amount("v"),
    )
    return keyed.select(
        *_SUFFIX_JOIN_KEY, "harvested_at", "row_ord", *projected_columns
    )


def _resolve_members(
    members: DataFrame, tables: DataFrame, variables: DataFrame, categories: DataFrame
) -> DataFrame:
    """Resolve member codes to variables and categories, for tables that have a descriptor.

    ``undeclared`` lists the columns whose codes have no match.
    """
    variable_struct = struct_expr(
        **{n: n for n in ("variable_id", "variable_name", "unit_name")}
    )
    category_struct = struct_expr(
        **{n: n for n in ("classification_id", "category_id", "category_name")}
    )
    declared_codes = variables.selectExpr(
        "table_id",
        "0 AS slot",
        "string(variable_id) AS code",
        f"{variable_struct} AS variable",
    ).unionByName(
        categories.selectExpr(
            "table_id",
            "classification_no AS slot",
            "string(category_id) AS code",
            f"{category_struct} c",
        ),
        allowMissingColumns=True,
    )
    needs_lookup = "slot = 0 OR code <> '' OR get(category_counts, slot - 1) > 0"
    category_counts = tables.select("table_id", "category_counts")
    member_codes = (
        lookup_join(members, category_counts, ["table_id"], "codes")
        .selectExpr("*", "posexplode(codes) AS (slot, code)")
        .filter(needs_lookup)
    )
    joined = lookup_join(
        member_codes, declared_codes, ["table_id", "slot", "code"], "codes", "left"
    )
    is_missing = "variable IS NULL AND c IS NULL"
    member_aggs = named_columns(
        variable="any_value(variable, true)",
        dimensions="sort_array(collect_list(nvl2(c, struct(slot, c), NULL))).c",
        undeclared=f"sort_array(collect_list(IF({is_missing}, concat('d', slot + 3, 'c'), NULL)))",
        is_total=f"count_if({_is_total('c.category_name')}) > 0",
    )
    return (
        joined.groupBy(*_MEMBER_KEY)
        .agg(*member_aggs)
        .selectExpr("* EXCEPT (variable)", "variable.*")
    )


def _explode_classifications(descriptors: DataFrame) -> DataFrame:
    return descriptors.selectExpr(
        "table_id", "posexplode(classificacoes) AS (pos, c)"
    ).selectExpr(
        "table_id",
        "pos + 1 AS classification_no",
        "c.id AS classification_id",
        "c.nome AS classification_name",
        "c.categorias AS categories",
    )


def _is_total(name_column: str) -> str:
    return f"(lower({name_column}) = 'total')"
