"""Queries that run a streaming job over the available input files and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from statcube.plans.inputs import load_readings
from statcube.sources.storage import work_folder
from statcube.sources.tables import stream_table
from statcube.spec import SERIES_KEY
from statcube.streaming.cube import CurrentIndicators, LatestCells
from statcube.streaming.dashboard import CommentaryPairing, SelectionAnswers
from statcube.streaming.harvest import HarvestHealth, ReplyIngest
from statcube.streaming.site import LiveSearchIndex


def stream_cube_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each cell."""
    return _run_available_now(LatestCells, stream_table(spark, folder, "cube_cells"))


def stream_indicator_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' current headline indicators, updated with revisions and new years."""
    indicators = _run_available_now(
        CurrentIndicators, stream_table(spark, folder, "cube_cells")
    )
    return indicators.drop("per_100_households")


def stream_reply_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells from the latest usable response to each request."""
    cells = _run_available_now(
        ReplyIngest, stream_table(spark, folder, "value_replies")
    )
    return cells.select(
        *SERIES_KEY,
        "sliced",
        "chunk_no",
        "cell_no",
        "reply_id",
        "d2n",
        "d3n",
        "d4n",
        "v",
        "amount"
    )


def stream_harvest_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly metrics: responses, timeouts, rejections, invalid bodies, cells and latency."""
    return _run_available_now(
        HarvestHealth, stream_table(spark, folder, "value_replies")
    )


def stream_selection_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cards and trend once for each incoming selection."""
    selections = stream_table(spark, folder, "selections")
    return _run_available_now(
        SelectionAnswers, selections, load_readings(spark, folder)
    )


def stream_commentary_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Join commentary requests to on-time responses to find slow and unanswered requests."""
    streams = (
        stream_table(spark, folder, name)
        for name in ("selections", "commentary_replies")
    )
    return _run_available_now(CommentaryPairing, *streams)


def stream_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Update the search index incrementally as pages are rendered, changed and deleted."""
    return _run_available_now(
        LiveSearchIndex, stream_table(spark, folder, "site_pages")
    )


def _run_available_now(job_class: type, *inputs: DataFrame) -> DataFrame:
    spark = inputs[0].sparkSession
    job = job_class(spark, work_folder(spark, job_class.__name__))
    job.start(*inputs).awaitTermination()
    return job.result()
