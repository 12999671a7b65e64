"""Streaming jobs that process dashboard selections."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from statcube.functions.sql import named_columns
from statcube.operators.dashboard import build_headline_views, build_series_boards
from statcube.operators.joins import prefilter_by_keys, hint_shuffle_join
from statcube.operators.reports import HOUSEHOLD_TEMPLATES, DashboardTemplates
from statcube.sources.keyed_table import AppendOnlyTable
from statcube.sources.storage import checkpoint
from statcube.spec import HOUSEHOLD_SIZE, CubeSpec
from statcube.streaming.job import StreamJob


@dataclass(frozen=True)
class SelectionAnswers(StreamJob):
    """Append the cards and trend for each incoming selection, deduplicated by ``selection_id``."""

    spec: CubeSpec = HOUSEHOLD_SIZE
    wording: DashboardTemplates = HOUSEHOLD_TEMPLATES

    def start(self, selections_df: DataFrame, readings_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream with the ``selections`` schema.

        The cube is aggregated once up front rather than per micro-batch.
        """
        boards_df = checkpoint(build_series_boards(readings_df, self.spec))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            processed_df = prefilter_by_keys(
                self._answers.read(), batch_df, ["selection_id"]
            )
            deduped_df = batch_df.dropDuplicates(["selection_id"])
            new_df = checkpoint(
                deduped_df.join(hint_shuffle_join(processed_df), "selection_id", "anti")
            )
            self._answers.append(
                build_headline_views(new_df, boards_df, self.spec, self.wording),
                batch_id,
            )

        return self._start(selections_df.writeStream.foreachBatch(process_batch))

    def result(self) -> DataFrame:
        """Return one row per selection."""
        return self._answers.read()

    @property
    def _answers(self) -> AppendOnlyTable:
        schema = (
            "selection_id bigint, selected_at timestamp_ntz, outcome string,"
            " cards array<struct<card_label:string,shown:string>>,"
            " trend array<struct<ref_year:int,amount:double>>"
        )
        return self._log("answers", schema)


@dataclass(frozen=True)
class CommentaryPairing(StreamJob):
    """Join commentary requests to the replies received within the ``patience`` timeout.

    Either side may arrive first, so this is a stream-stream join. An outer join would require a
    watermark; instead, each request is also stored as a separate row, so unanswered requests are
    visible immediately.
    """

    patience: timedelta = timedelta(minutes=10)

    def start(self, selections_df: DataFrame, replies_df: DataFrame) -> StreamingQuery:
        """Start the query on streams with the ``selections`` and ``commentary_replies`` schemas."""
        timeout_us = self.patience // timedelta(microseconds=1)
        micros_template = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', {})"
        requests_df = selections_df.filter("n_clicks > 0").selectExpr(
            "selection_id", f"{micros_template.format('selected_at')} AS asked"
        )
        successful_df = replies_df.filter(
            "http_status < 400 AND selection_id IS NOT NULL"
        )
        received_df = successful_df.dropDuplicates(["reply_id"]).selectExpr(
            "selection_id",
            "reply_id",
            f"{micros_template.format('received_at')} AS came",
        )
        # Add a time bucket to the join key to reduce state skew for selections with many replies.
        buckets_expr = f"explode(sequence(asked div {timeout_us}, asked div {timeout_us} + 1)) AS slot"
        matched_df = (
            requests_df.dropDuplicates(["selection_id"])
            .selectExpr("*", buckets_expr)
            .join(
                received_df.selectExpr("*", f"came div {timeout_us} AS slot"),
                ["selection_id", "slot"],
            )
            .filter(f"came - asked BETWEEN 0 AND {timeout_us}")
            .selectExpr("selection_id", "reply_id", "came - asked AS wait_micros")
        )
        events_df = matched_df.unionByName(
            requests_df.select("selection_id"), allowMissingColumns=True
        )
        return self._start(events_df.writeStream.foreachBatch(self._events.append))

    def result(self) -> DataFrame:
        """Return one row per request, with its earliest reply within the timeout, if any."""
        earliest_reply = (
            "min(struct(wait_micros, reply_id)) FILTER (WHERE reply_id IS NOT NULL)"
        )
        aggregations = named_columns(
            timely_replies="count(reply_id)",
            reply_id=f"({earliest_reply}).reply_id",
            wait_ms="min(wait_micros) div 1000",
        )
        return self._events.read().groupBy("selection_id").agg(*aggregations)

    @property
    def _events(self) -> AppendOnlyTable:
        schema = "selection_id bigint, reply_id bigint, wait_micros bigint"
        return self._log("events", schema)
