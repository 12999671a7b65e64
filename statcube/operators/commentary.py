"""Generate and validate LLM commentary for dashboard selections."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from statcube.functions.numbers import percent_text
from statcube.functions.sql import (
    UTC_NOW,
    literal,
    literal_list,
    named_columns,
    evaluate_once,
    struct_expr,
)
from statcube.functions.strict_json import (
    get_variant_array,
    parse_object_fields,
    get_variant_string,
)
from statcube.operators.dashboard import resolve_selections
from statcube.operators.indicators import INDICATORS
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.rows import latest_per_key
from statcube.sources.reply_store import ResponseCache
from statcube.sources.storage import checkpoint
from statcube.spec import HOUSEHOLD_SIZE, CubeSpec

# A model maps (selection_id, payload) rows to rows with the ``commentary_replies`` schema.
Model = Callable[[DataFrame], DataFrame]

MIN_BULLETS, MAX_BULLETS = 3, 5
REPLY_FIELDS = ("title", "summary", "bullets", "caution")

_TEXT_SCHEMA = {"type": "string"}
_BULLETS_SCHEMA = {
    "type": "array",
    "items": _TEXT_SCHEMA,
    "minItems": MIN_BULLETS,
    "maxItems": MAX_BULLETS,
}
REPLY_SCHEMA = {
    "type": "object",
    "properties": dict.fromkeys(REPLY_FIELDS, _TEXT_SCHEMA)
    | {"bullets": _BULLETS_SCHEMA},
    "required": list(REPLY_FIELDS),
    "additionalProperties": False,
}

INSTRUCTION = (
    "Comente os indicadores do JSON a seguir para quem formula políticas para famílias."
    " Seja breve, cite apenas números que constam dele e não atribua causas."
    " Descreva a tendência, compare as faixas e diga o que os dados não permitem concluir."
    " Responda só com um objeto JSON com os campos title, summary,"
    f" bullets (de {MIN_BULLETS} a {MAX_BULLETS} textos) e caution."
)

PLACEHOLDER = {
    "title": "IA não configurada",
    "summary": "Nenhum modelo de linguagem foi indicado para esta execução.",
    "bullets": [
        "Escreva uma função que abra uma conexão com o modelo.",
        "Passe essa função ao trabalho de comentários.",
        "Execute o trabalho novamente.",
    ],
    "caution": "Este texto é um aviso e não uma análise dos dados.",
}


def build_commentary_requests(
    selections: DataFrame, readings: DataFrame, spec: CubeSpec = HOUSEHOLD_SIZE
) -> DataFrame:
    """Build one request per selection whose button was clicked, with the ``facts`` for the model.

    ``payload`` is ``facts`` serialized as JSON. Both are null if the selection's year has no data.
    """
    snapshot = struct_expr(
        year="ref_year",
        total="total",
        six_plus="six_plus",
        five="five",
        share="share_pct",
        **{name: name for name in INDICATORS},
    )
    series_point = struct_expr(
        ano="p.ref_year", categoria="p.category", valor="p.amount"
    )
    facts = struct_expr(
        focus=literal(spec.focus),
        year="ref_year",
        metric="metric",
        snapshot=snapshot,
        selected_categories="categories",
        series=f"transform(sort_array(compared), p -> {series_point})",
    )
    resolved = resolve_selections(selections.filter("n_clicks > 0"), readings, spec)
    return resolved.selectExpr(
        "selection_id",
        "has_data",
        f"IF(has_data, {facts}, NULL) AS facts",
        "to_json(facts, map('ignoreNullFields', 'false')) AS payload",
    )


def select_payloads(requests: DataFrame) -> DataFrame:
    """Select the JSON payload sent to the model for each request that has data."""
    return requests.filter("has_data").select("selection_id", "payload")


def placeholder_model(asked: DataFrame) -> DataFrame:
    """Return the same valid placeholder reply for every request; used when no model is set."""
    placeholder_body = literal(json.dumps(PLACEHOLDER, ensure_ascii=False))
    return _to_replies(asked.selectExpr("selection_id", f"{placeholder_body} AS body"))


def make_replay_model(replies: DataFrame) -> Model:
    """Create a model that returns previously recorded replies."""
    return lambda asked: replies


def make_client_model(cache: ResponseCache) -> Model:
    """Create a model that calls the LLM from the executors, only for payloads not in ``cache``.

    A failed call produces a reply with a null status and the failure in ``error``.
    """
    return lambda asked: _to_replies(
        cache.answer(asked, "selection_id", INSTRUCTION, REPLY_SCHEMA)
    )


def validate_replies(replies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each reply's validation ``verdict``, and the four parsed fields if it is ``ok``."""
    field_exprs = {name: get_variant_string(f"typed.{name}") for name in REPLY_FIELDS}
    field_exprs["bullets"] = (
        f"transform({get_variant_array('typed.bullets')}, item -> {get_variant_string('item')})"
    )
    schema = ", ".join(f"{name} variant" for name in REPLY_FIELDS)
    parsed_body = evaluate_once(
        names=f"array_distinct(map_keys({parse_object_fields('body', 'string')}))",
        typed=f"from_json(body, '{schema}')",
    )
    parsed = replies.select("*", parsed_body).select("*", *named_columns(**field_exprs))
    verdict = f"""CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'no_answer'
        WHEN names IS NULL THEN 'not_object'
        WHEN sort_array(names) <> array({literal_list(sorted(REPLY_FIELDS))}) THEN 'wrong_fields'
        WHEN {" OR ".join(f"{name} IS NULL" for name in REPLY_FIELDS)}
            OR exists(bullets, text -> text IS NULL) THEN 'wrong_types'
        WHEN size(bullets) NOT BETWEEN {MIN_BULLETS} AND {MAX_BULLETS} THEN 'bullet_count'
        ELSE 'ok'
    END"""
    return parsed.select("*", evaluate_once(verdict=verdict)).selectExpr(
        "reply_id",
        "selection_id",
        *passthrough_cols,
        "verdict",
        *(f"IF(verdict = 'ok', {name}, NULL) AS {name}" for name in REPLY_FIELDS),
    )


def with_markdown(validated: DataFrame) -> DataFrame:
    """Add ``markdown``: heading, summary, bullet list and caution; null for a rejected reply."""
    return validated.selectExpr(
        "*",
        r"""concat('### ', title, '\n\n', summary, '\n\n- ', array_join(bullets, '\n- '),
            '\n\n**Cautela:** ', caution) AS markdown""",
    )


def generate_commentary(requests: DataFrame, model: Model | None = None) -> DataFrame:
    """Call the model, validate the latest reply to each request and render it as Markdown.

    ``outcome`` is ``no_data``, ``no_reply`` or the reply's verdict, and ``error`` says why a call
    failed. Without a model, the text is a fixed notice and the outcome is ``placeholder``.
    """
    requests = checkpoint(requests)
    replies = (model or placeholder_model)(select_payloads(requests)).filter(
        "selection_id IS NOT NULL"
    )
    if "error" not in replies.columns:
        replies = replies.selectExpr("*", "string(NULL) AS error")
    latest_replies = latest_per_key(
        replies, ["selection_id"], ["received_at", "reply_id"]
    )
    validated = with_markdown(validate_replies(latest_replies, "error"))
    validated = validated.withColumnRenamed("selection_id", "answers")
    join_condition = expr("selection_id = answers AND has_data")
    joined = requests.join(hint_shuffle_join(validated), join_condition, "left")
    verdict = "coalesce(verdict, 'no_reply')" if model else "'placeholder'"
    outcome = f"IF(has_data, {verdict}, 'no_data')"
    return joined.withColumn("outcome", expr(outcome)).drop("answers", "verdict")


def check_figures(commentary: DataFrame) -> DataFrame:
    """List the percentages in accepted commentary that are not in its payload, ignoring sign."""
    percent_fields = ("share", "change_pct", "share_inside_five_plus", "ratio_vs_five")
    payload_percentages = f"""concat(
        array({", ".join(f"facts.snapshot.{name}" for name in percent_fields)}),
        IF(facts.metric <=> 'count', array(), facts.series.valor))"""
    figures = commentary.filter("outcome = 'ok'").selectExpr(
        "selection_id",
        "reply_id",
        "regexp_extract_all(markdown, '(?<![0-9.,])[0-9.,]++%', 0) AS figures",
        f"transform(array_compact({payload_percentages}), x -> {percent_text('abs(x)')}) AS supported",
    )
    return figures.selectExpr(
        "selection_id",
        "reply_id",
        "size(figures) AS figure_count",
        "filter(figures, figure -> NOT array_contains(supported, figure)) AS unsupported",
    ).selectExpr("*", "size(unsupported) = 0 AS grounded")


def _to_replies(responses: DataFrame) -> DataFrame:
    """Convert model responses to the reply schema.

    A run sends one request per selection, so ``selection_id`` also serves as ``reply_id``.
    """
    return responses.selectExpr(
        "selection_id AS reply_id",
        f"{UTC_NOW} AS received_at",
        "IF(body IS NULL, NULL, 200) AS http_status",
        "*",
    )
