"""Detect structure changes between descriptor versions and count the cube rows they affect."""

from pyspark.sql import DataFrame

from statcube.functions.sql import named_columns, struct_expr
from statcube.functions.strict_json import is_json_object_response
from statcube.operators.descriptors import normalize_descriptors
from statcube.operators.joins import prefilter_by_keys
from statcube.operators.skew import KeyLoad, with_row_numbers, salted_join
from statcube.sources.storage import checkpoint

_ITEM_KEY = ("item_kind", "item_code")
# Join key from an item to the cube rows that use it; a classification matches every row of its table.
_USAGE_KEY = ("table_id", "held_in", "held_as")


def detect_structure_changes(responses: DataFrame) -> DataFrame:
    """Return the periods, variables, units, classifications and categories each version changed.

    Every valid response is a descriptor version and is compared with the previous one from the
    same endpoint. An item is ``added``, ``removed`` or ``renamed``. For duplicate items the first
    occurrence is used; otherwise item order is ignored.
    """
    valid_responses = responses.filter(
        f"endpoint IN ('primary', 'fallback') AND {is_json_object_response('http_status', 'body')}"
    )
    versions = valid_responses.dropDuplicates(["reply_id"]).selectExpr(
        "table_id",
        "endpoint AS origin",
        "body",
        "struct(fetched_at, reply_id, sha2(body, 256) AS digest) AS version",
    )
    load = KeyLoad.measure(responses, ["table_id"])
    sequenced = with_row_numbers(
        versions, ["table_id", "origin"], ["version"], "version", load
    )
    # Each version is the new side of its own diff and the old side of the next. Most versions are
    # byte-identical to their neighbours, so they are filtered out before parsing.
    new_side = struct_expr(newer="version", is_new="true")
    old_side = struct_expr(newer="following", is_new="false")
    sides_sql = f"""array_compact(array(
        IF(earlier.digest <> version.digest, {new_side}, NULL),
        IF(following.digest <> version.digest, {old_side}, NULL)))"""
    versions_to_diff = sequenced.select("*", *named_columns(sides=sides_sql)).filter(
        "size(sides) > 0"
    )
    items = (
        normalize_descriptors(versions_to_diff, keep=["sides"])
        .selectExpr(
            "table_id", "sides", f"posexplode({_descriptor_items_sql()}) AS (pos, item)"
        )
        .selectExpr("table_id", "pos", "item.*", "inline(sides)")
    )
    name_template = "min_by(name, pos) FILTER (WHERE {})"
    name_aggs = named_columns(
        old_name=name_template.format("NOT is_new"),
        new_name=name_template.format("is_new"),
    )
    changes = items.groupBy(
        "newer.reply_id", *_ITEM_KEY, "table_id", "newer.fetched_at"
    ).agg(*name_aggs)
    return changes.filter("old_name IS DISTINCT FROM new_name").selectExpr(
        "* EXCEPT (old_name, new_name)",
        """CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            ELSE 'renamed' END AS change_kind""",
        "old_name",
        "new_name",
    )


def with_stored_row_counts(changes: DataFrame, cube: DataFrame) -> DataFrame:
    """Add ``stored_rows``: the number of the table's cube rows using the item, including duplicates.

    A category id matches in any dimension and is counted at most once per row.
    """
    usage_key_columns = named_columns(
        held_in="IF(item_kind = 'unit', 'variable', item_kind)",
        held_as="""CASE item_kind WHEN 'classification' THEN ''
            WHEN 'category' THEN substring_index(item_code, '/', -1) ELSE item_code END""",
    )
    keyed_changes = checkpoint(changes.select("*", *usage_key_columns))
    categories_sql = (
        f"array_distinct(array({', '.join(f'd{slot}c' for slot in range(4, 10))}))"
    )
    usages_sql = f"""concat(
        array({_usage_struct_sql("classification", "''")}, {_usage_struct_sql("period", "d2c")}, {_usage_struct_sql("variable", "d3c")}),
        transform({categories_sql}, code -> {_usage_struct_sql("category", "code")}))"""
    cube_rows = prefilter_by_keys(
        cube.withColumnRenamed("tabela_id", "table_id"), keyed_changes, ["table_id"]
    )
    usage_counts = (
        cube_rows.selectExpr("table_id", f"inline({usages_sql})")
        .groupBy(*_USAGE_KEY)
        .count()
    )
    joined = salted_join(
        keyed_changes, usage_counts, _USAGE_KEY, "reply_id, item_code", "left"
    )
    return joined.selectExpr(*changes.columns, "coalesce(count, 0) AS stored_rows")


def _descriptor_items_sql() -> str:
    """Return SQL for an array of all items in a normalised descriptor, preserving their order."""

    def items_sql(
        array_sql: str, kind: str, code: str = "string(i.id)", name: str = "i.nome"
    ) -> str:
        return f"transform({array_sql}, i -> {struct_expr(item_kind=repr(kind), item_code=code, name=name)})"

    categories_sql = items_sql("c.categorias", "category", "concat(c.id, '/', i.id)")
    return f"""concat(
        {items_sql("periodos", "period", "i.codigo")},
        {items_sql("variaveis", "variable")},
        {items_sql("variaveis", "unit", name="i.unidade_medida")},
        {items_sql("classificacoes", "classification")},
        flatten(transform(classificacoes, c -> {categories_sql})))"""


def _usage_struct_sql(kind: str, code: str) -> str:
    return struct_expr(held_in=repr(kind), held_as=code)
