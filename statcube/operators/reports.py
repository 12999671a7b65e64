"""Presentation of indicators as KPI cards, narrative sentences and a formatted detail table."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from statcube.functions.numbers import (
    decimal_text,
    percent_text,
    signed_text,
    whole_text,
)
from statcube.functions.sql import literal, named_columns, struct_expr
from statcube.operators.cube import pivot_cells
from statcube.operators.joins import broadcast_if_small
from statcube.spec import HOUSEHOLD_SIZE, SERIES_KEY, SERIES_YEAR_KEY, CubeSpec

_FORMATS = {
    "whole": whole_text,
    "signed": signed_text,
    "decimal": decimal_text,
    "percent": percent_text,
}


def fill_template(template: str) -> str:
    """Return SQL that renders a template; the result is null if any referenced value is null.

    ``{column}`` inserts a column unformatted, ``{column:percent}`` applies one of the formats
    ``whole``, ``signed``, ``decimal`` and ``percent``, and ``{column:rose|fell}`` inserts the first
    word for a non-negative value and the second for a negative one.
    """
    parts = []
    for text, column, format_spec, _ in Formatter().parse(template):
        parts.append(literal(text))
        if column and "|" in format_spec:
            if_non_negative, if_negative = map(literal, format_spec.split("|"))
            parts.append(
                f"CASE WHEN {column} >= 0 THEN {if_non_negative} WHEN {column} < 0 THEN {if_negative} END"
            )
        elif column:
            parts.append(
                _FORMATS[format_spec](column) if format_spec else f"string({column})"
            )
    return f"concat({', '.join(parts)})"


@dataclass(frozen=True)
class DashboardTemplates:
    """Dashboard text templates that reference columns of the indicator snapshot.

    ``cards`` holds (label, value) pairs. Cards whose label contains ``emphasis`` are highlighted,
    and ``focus_note`` annotates the focus band in the detail table.
    """

    cards: tuple[tuple[str, str], ...]
    sentences: tuple[str, ...]
    emphasis: str
    focus_note: str

    def cards_sql(self) -> str:
        """Return SQL for the array of cards."""
        card_exprs = (
            struct_expr(card_label=fill_template(label), shown=fill_template(value))
            for label, value in self.cards
        )
        return f"array({', '.join(card_exprs)})"

    def story_sql(self) -> str:
        """Return SQL for the array of narrative sentences."""
        return f"array({', '.join(map(fill_template, self.sentences))})"

    def detail_fields(
        self, band_sql: str, count_sql: str, share_sql: str, spec: CubeSpec
    ) -> dict[str, str]:
        """Return the SQL expression for each field of a detail table row."""
        return {
            "category": band_sql,
            "count_text": whole_text(count_sql),
            "share_text": percent_text(share_sql),
            "note": f"IF({band_sql} = {literal(spec.focus)}, {literal(self.focus_note)}, '')",
        }


# Text templates of the published household-size dashboard.
HOUSEHOLD_TEMPLATES = DashboardTemplates(
    cards=(
        ("Domicílios com 6+ moradores ({ref_year}, mil)", "{six_plus:whole}"),
        ("Participação no total de domicílios", "{share_pct:percent}"),
        ("Variação absoluta desde {first_year} (mil)", "{change_abs:signed}"),
        ("Variação percentual desde {first_year}", "{change_pct:percent}"),
        (
            "Peso dos domicílios 6+ entre os domicílios 5+",
            "{share_inside_five_plus:percent}",
        ),
        ("Diferença frente aos domicílios com 5 moradores", "{gap_vs_five:signed}"),
    ),
    sentences=(
        "Em {ref_year}, {place} registrou {six_plus:whole} mil domicílios com 6 ou mais moradores.",
        "Esse grupo representa {share_pct:percent} do total de domicílios,"
        " ou {share_pct:percent} a cada 100 domicílios.",
        "Desde {first_year}, esse contingente {change_abs:cresceu|caiu} {change_abs:signed} mil,"
        " equivalente a {change_pct:percent}.",
        "No ano selecionado, os domicílios 6+ estão {gap_vs_five:acima|abaixo} dos domicílios"
        " com 5 moradores em {gap_vs_five:signed} mil.",
    ),
    emphasis="6+",
    focus_note="Grupo focal",
)


def format_amounts(observations: DataFrame) -> DataFrame:
    """Format each observation's amount in all four publication formats."""
    format_exprs = {
        f"{format_name}_text": formatter("amount")
        for format_name, formatter in _FORMATS.items()
    }
    return observations.select("row_ord", "amount", *named_columns(**format_exprs))


def with_place_name(df: DataFrame, territories: DataFrame) -> DataFrame:
    """Add a ``place`` column with the territory's name, falling back to its code."""
    names_df = broadcast_if_small(territories.select("territory", "territory_name"))
    place_cols = named_columns(place="coalesce(territory_name, territory)")
    return df.join(names_df, "territory", "left").select(*df.columns, *place_cols)


def build_kpi_cards(
    snapshot: DataFrame, templates: DashboardTemplates = HOUSEHOLD_TEMPLATES
) -> DataFrame:
    """Render the KPI cards for each snapshot row, one row per card."""
    cards_df = snapshot.selectExpr(
        *SERIES_YEAR_KEY, f"posexplode({templates.cards_sql()}) AS (i, card)"
    )
    return cards_df.selectExpr(
        *SERIES_YEAR_KEY,
        "i + 1 AS pos",
        "card.*",
        f"contains(card.card_label, {literal(templates.emphasis)}) AS emphasised",
    )


def build_narrative(
    snapshot: DataFrame,
    territories: DataFrame,
    templates: DashboardTemplates = HOUSEHOLD_TEMPLATES,
) -> DataFrame:
    """Render the narrative for each snapshot row, one row per sentence."""
    sentences_df = with_place_name(snapshot, territories).selectExpr(
        *SERIES_YEAR_KEY, f"posexplode({templates.story_sql()}) AS (i, sentence)"
    )
    return sentences_df.selectExpr(*SERIES_YEAR_KEY, "i + 1 AS pos", "sentence")


def detail_table(
    readings: DataFrame,
    spec: CubeSpec = HOUSEHOLD_SIZE,
    templates: DashboardTemplates = HOUSEHOLD_TEMPLATES,
) -> DataFrame:
    """Return the formatted count and share per series, year and band.

    A band is included if the series has a count for it in any year.
    """
    yearly_df = pivot_cells(readings, spec).filter("counted <> 0")
    yearly_df = yearly_df.selectExpr(
        "*", f"bit_or(counted) OVER (PARTITION BY {', '.join(SERIES_KEY)}) AS present"
    )
    band_structs_sql = ", ".join(
        struct_expr(
            band=str(i), label=literal(label), count=f"count_{i}", share=f"share_{i}"
        )
        for i, label in enumerate(spec.bands)
    )
    bands_df = yearly_df.selectExpr(
        *SERIES_YEAR_KEY, "present", f"inline(array({band_structs_sql}))"
    )
    return bands_df.filter("getbit(present, band) = 1").select(
        *SERIES_YEAR_KEY,
        *named_columns(
            pos="bit_count(present & (shiftleft(2L, band) - 1))",
            **templates.detail_fields("label", "count", "share", spec),
        ),
    )
