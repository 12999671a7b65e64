"""Parse table descriptors, which list a table's variables, periods and classifications.

The service has a ``primary`` endpoint and a ``fallback`` endpoint with a different JSON layout.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from statcube.functions.sql import named_columns, evaluate_once, struct_expr
from statcube.functions.strict_json import (
    get_variant_integer,
    is_json_object_response,
    get_variant_array,
    quote_numbers,
    get_variant_string,
)

_TEXT_FIELDS = (
    "Nome",
    "Assunto",
    "Pesquisa",
    "PeriodoDisponibilidade",
    "UnidadeMedida",
    "Unidade",
    "Codigo",
    "DataLiberacao",
)


def resolve_descriptors(responses: DataFrame) -> DataFrame:
    """Select each table's latest primary response if valid, otherwise its latest fallback.

    ``origin`` is ``none`` if neither is valid.
    """
    latest_template = """max_by(struct(reply_id, http_status, body), struct(fetched_at, reply_id))
        FILTER (WHERE endpoint = '{}')"""
    latest_by_endpoint = {
        name: latest_template.format(name) for name in ("primary", "fallback")
    }
    latest_responses = responses.groupBy("table_id").agg(
        *named_columns(**latest_by_endpoint, attempts="count(DISTINCT reply_id)")
    )
    when_clauses = " ".join(
        f"WHEN {is_json_object_response(f'`{name}`.http_status', f'`{name}`.body')}"
        f" THEN {struct_expr(origin=repr(name), reply=f'`{name}`')}"
        for name in latest_by_endpoint
    )
    return latest_responses.select(
        "*", evaluate_once(chosen=f"CASE {when_clauses} END")
    ).selectExpr(
        "table_id",
        "coalesce(chosen.origin, 'none') AS origin",
        "chosen.reply.reply_id",
        "chosen.reply.body",
        "attempts",
    )


def normalize_descriptors(resolved: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize either layout to one typed record per described table, with no null fields.

    Malformed strings become ``''``, malformed arrays become empty, and items without an id are
    dropped. The ``keep`` columns pass through.
    """
    unit = _by_layout_sql(
        _first_text_sql("item", "UnidadeMedida"),
        _first_text_sql("item", "UnidadeDeMedida[0].Unidade", "UnidadeDeMedida.Nome"),
    )
    categories = _items_sql("item", "Categorias", "member")
    period_struct = struct_expr(
        codigo=get_variant_string("item", "$.Codigo"),
        nome=_first_text_sql("item", "Nome"),
        data_liberacao=_first_text_sql("item", "DataLiberacao"),
    )
    periods = _by_layout_sql(
        get_variant_array("doc", "$.Periodos"),
        get_variant_array("doc", "$.Periodos.Periodos"),
    )
    passthrough_columns = ("table_id", "origin", *keep)
    documents = (
        resolved.filter("origin <> 'none'")
        .selectExpr(
            *passthrough_columns, f"{quote_numbers('body', _TEXT_FIELDS)} AS body"
        )
        .selectExpr(*passthrough_columns, f"{_parse_variant_sql('body')} AS doc")
        .selectExpr(
            "*", f"{_records_sql(periods, 'item', period_struct, 'codigo')} AS periodos"
        )
    )
    period_range = (
        "concat(array_min(periodos.codigo), ' a ', array_max(periodos.codigo))"
    )
    fields = named_columns(
        nome=_first_text_sql("doc", "Nome"),
        assunto=_by_layout_sql(
            _first_text_sql("doc", "Assunto"), _first_text_sql("doc", "Pesquisa.Nome")
        ),
        pesquisa=_by_layout_sql(
            _first_text_sql("doc", "Pesquisa"), _first_text_sql("doc", "Pesquisa.Nome")
        ),
        periodo_disponibilidade=_by_layout_sql(
            _first_text_sql("doc", "PeriodoDisponibilidade"),
            f"coalesce({period_range}, '')",
        ),
        variaveis=_items_sql("doc", "Variaveis", "item", unidade_medida=unit),
        classificacoes=_items_sql(
            "doc", "Classificacoes", "item", categorias=categories
        ),
    )
    return documents.select(*passthrough_columns, *fields, "periodos")


def describe_tables(responses: DataFrame) -> DataFrame:
    """Build normalized descriptors from recorded responses."""
    return normalize_descriptors(resolve_descriptors(responses))


def build_category_code_list(descriptors: DataFrame) -> DataFrame:
    """List every category in use with the category and classification names most tables use."""
    key_columns = ["classification_id", "category_id"]
    table_categories = descriptors.selectExpr(
        "table_id", "inline_outer(classificacoes)"
    ).selectExpr(
        "table_id",
        "id AS classification_id",
        "nome AS classification_name",
        "inline(categorias) AS (category_id, category_name)",
    )
    name_columns = ["classification_name", "category_name"]
    table_counts = table_categories.groupingSets(
        [key_columns, *([*key_columns, name] for name in name_columns)],
        *key_columns,
        *name_columns,
    ).agg(*named_columns(tables="count(DISTINCT table_id)"))
    most_frequent_template = (
        "min_by({0}, struct(-tables, {0})) FILTER (WHERE {0} IS NOT NULL)"
    )
    return table_counts.groupBy(*key_columns).agg(
        *named_columns(
            **{name: most_frequent_template.format(name) for name in name_columns},
            name_count="count(category_name)",
            table_count="max(tables)",
        )
    )


def _parse_variant_sql(body: str) -> str:
    """Build SQL that parses ``body`` as a variant.

    Variants reject duplicate keys, so the fallback removes them with a typed parse first.
    """
    leaf_fields = ", ".join(
        f"{name} variant" for name in ("Id", "UnidadeDeMedida", *_TEXT_FIELDS)
    )
    items_type = f"array<struct<{leaf_fields}, Categorias array<struct<Id variant, Nome variant>>>>"
    schema_prefix = (
        f"{leaf_fields}, Variaveis {items_type}, Classificacoes {items_type}, Periodos"
    )
    deduplicated_json = _by_layout_sql(
        f"to_json(from_json({body}, '{schema_prefix} {items_type}'))",
        f"to_json(from_json({body}, '{schema_prefix} struct<Periodos {items_type}>'))",
    )
    return f"coalesce(try_parse_json({body}), try_parse_json({deduplicated_json}))"


def _by_layout_sql(primary: str, fallback: str) -> str:
    return f"IF(origin = 'primary', {primary}, {fallback})"


def _first_text_sql(variant: str, *paths: str) -> str:
    """Build SQL for the first string found at any of ``paths``, defaulting to ``''``."""
    return f"coalesce({', '.join(get_variant_string(variant, f'$.{path}') for path in paths)}, '')"


def _items_sql(variant: str, path: str, item_var: str, **extra_fields: str) -> str:
    """Build SQL that maps the array at ``path`` to structs of ``id``, ``nome`` and ``extra_fields``.

    ``item_var`` names the SQL lambda variable bound to each element.
    """
    item_struct = struct_expr(
        id=get_variant_integer(item_var, "$.Id"),
        nome=_first_text_sql(item_var, "Nome"),
        **extra_fields,
    )
    return _records_sql(
        get_variant_array(variant, f"$.{path}"), item_var, item_struct, "id"
    )


def _records_sql(
    items: str, item_var: str, item_struct: str, required_field: str
) -> str:
    records = f"transform(coalesce({items}, array()), {item_var} -> {item_struct})"
    return f"filter({records}, kept -> kept.{required_field} IS NOT NULL)"
