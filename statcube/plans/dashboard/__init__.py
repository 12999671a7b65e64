"""Queries for the household-size dashboard: indicators, views and commentary."""

from pyspark.sql import DataFrame, SparkSession

from statcube.jobs.boards import write_boards
from statcube.operators import commentary, dashboard, indicators, reports, revisions
from statcube.plans.inputs import load_readings
from statcube.sources.storage import work_folder
from statcube.sources.tables import read_table


def indicator_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute large-household level, share, change and peer gap per table, territory and year."""
    return indicators.indicator_snapshot(load_readings(spark, folder))


def latest_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the peer band, focus band and total in each series' latest year."""
    return indicators.build_latest_comparison(load_readings(spark, folder))


def distribution_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the categories in each series' latest year by count."""
    return indicators.build_ranked_distribution(load_readings(spark, folder))


def summary_document(spark: SparkSession, folder: str) -> DataFrame:
    """Build a nested summary of each series: cards, trend, comparison and distribution."""
    territories = read_table(spark, folder, "territories")
    return indicators.summary_document(
        load_readings(spark, folder), territories=territories
    )


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six KPI cards for each series and year."""
    return reports.build_kpi_cards(indicator_snapshot(spark, folder))


def narrative_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four sentences that describe the indicators for each series and year."""
    territories = read_table(spark, folder, "territories")
    return reports.build_narrative(indicator_snapshot(spark, folder), territories)


def detail_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return formatted counts and shares by household size for each series and year."""
    return reports.detail_table(load_readings(spark, folder))


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the focus band's time series over each selection's year range."""
    return dashboard.build_trend_series(*_load_selections_and_readings(spark, folder))


def distribution_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the household-size distribution for each selection's year, in ascending size order."""
    return dashboard.build_ordinal_distribution(
        *_load_selections_and_readings(spark, folder)
    )


def comparison_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time series of each selection's chosen categories over its year range."""
    return dashboard.build_comparison_series(
        *_load_selections_and_readings(spark, folder)
    )


def dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cards, narrative, trend, distribution, comparison and details per selection."""
    territories = read_table(spark, folder, "territories")
    return dashboard.build_selection_views(
        *_load_selections_and_readings(spark, folder), territories
    )


def board_views(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the boards as bucketed tables and serve every selection from those tables."""
    selections, readings = _load_selections_and_readings(spark, folder)
    territories = read_table(spark, folder, "territories")
    return write_boards(readings, territories, work_folder(spark, "boards")).views(
        selections
    )


def default_views(spark: SparkSession, folder: str) -> DataFrame:
    """Build the default dashboard view for each series."""
    territories = read_table(spark, folder, "territories")
    return dashboard.build_default_views(load_readings(spark, folder), territories)


def selection_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the focus value as of each selection's time, and whether it was later revised."""
    selections = read_table(spark, folder, "selections")
    return revisions.get_focus_as_of(
        selections, read_table(spark, folder, "cube_cells")
    )


def commentary_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON payload sent to the model for each commentary request."""
    return commentary.select_payloads(_build_commentary_requests(spark, folder))


def commentary_generate(
    spark: SparkSession, folder: str, model: commentary.Model | None = None
) -> DataFrame:
    """Return each request's payload and generated text, or a fixed notice if ``model`` is None."""
    results = commentary.generate_commentary(
        _build_commentary_requests(spark, folder), model
    )
    return results.select(
        "selection_id", "payload", "outcome", "error", *commentary.REPLY_FIELDS
    )


def commentary_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each recorded model response and extract the fields of the valid ones."""
    responses = read_table(spark, folder, "commentary_replies")
    return commentary.validate_replies(responses.dropDuplicates(["reply_id"]))


def commentary_markdown(spark: SparkSession, folder: str) -> DataFrame:
    """Render every valid response as Markdown, including superseded ones."""
    rendered = commentary.with_markdown(commentary_validate(spark, folder))
    return rendered.filter("verdict = 'ok'").select(
        "reply_id", "selection_id", "markdown"
    )


def commentary_run(spark: SparkSession, folder: str) -> DataFrame:
    """Replay recorded model responses and return validated Markdown for each request."""
    results = _replay_commentary(spark, folder)
    return results.select("selection_id", "outcome", "reply_id", "markdown")


def commentary_number_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find percentages in accepted commentary that the model's input data does not support."""
    return commentary.check_figures(_replay_commentary(spark, folder))


def _load_selections_and_readings(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "selections"), load_readings(spark, folder)


def _build_commentary_requests(spark: SparkSession, folder: str) -> DataFrame:
    return commentary.build_commentary_requests(
        *_load_selections_and_readings(spark, folder)
    )


def _replay_commentary(spark: SparkSession, folder: str) -> DataFrame:
    model = commentary.make_replay_model(
        read_table(spark, folder, "commentary_replies")
    )
    return commentary.generate_commentary(
        _build_commentary_requests(spark, folder), model
    )
