"""Streaming jobs that process value replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from statcube.functions.numbers import parse_amount
from statcube.functions.sql import named_columns
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.replies import (
    REPLY_KEY,
    REQUEST_KEY,
    SERVICE_FIELDS,
    deduplicate_replies,
    classify_replies,
    parse_cells_sql,
)
from statcube.operators.rows import latest_per_key
from statcube.sources.keyed_table import KeyedTable
from statcube.sources.storage import checkpoint
from statcube.streaming.job import StreamJob, filter_newer_than_stored

_REPLY_SCHEMA = (
    "table_id bigint, territory string, sliced boolean, chunk_no int, reply_id bigint,"
    " fetched_at timestamp_ntz"
)


class ReplyIngest(StreamJob):
    """Ingest the cells of each request's latest valid reply and quarantine invalid replies.

    Each request is stored as one row with nested cells, so a newer reply replaces them all. Cells
    are parsed only for the replies that will be upserted.
    """

    def start(self, replies_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream with the ``value_replies`` schema."""
        return self._start(replies_df.writeStream.foreachBatch(self._apply))

    def result(self) -> DataFrame:
        """Return one row per current cell, with its value also parsed as ``amount``."""
        cells_df = self._current.read().selectExpr(
            "*", "posexplode(cells) AS (i, cell)"
        )
        return cells_df.selectExpr(
            *REQUEST_KEY,
            "i + 1 AS cell_no",
            "reply_id",
            *(
                f"coalesce(cell.{name}, '') AS {name.lower()}"
                for name in SERVICE_FIELDS
            ),
            f"{parse_amount('cell.V')} AS amount",
        )

    def quarantine(self) -> DataFrame:
        """Return one row per invalid reply, with the rejection ``reason``."""
        return self._quarantine.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version_cols = ("fetched_at", "reply_id")
        classified_df = checkpoint(
            classify_replies(batch_df).selectExpr(
                *REQUEST_KEY, *version_cols, "outcome AS reason"
            )
        )
        self._quarantine.upsert(
            classified_df.filter("reason <> 'ok'").distinct(), batch_id
        )

        latest_df = latest_per_key(
            classified_df.filter("reason = 'ok'").drop("reason"),
            REQUEST_KEY,
            version_cols,
        )
        newer_df = filter_newer_than_stored(latest_df, self._current, *version_cols)
        bodies_df = deduplicate_replies(batch_df).join(
            hint_shuffle_join(newer_df), list(REPLY_KEY), "semi"
        )
        parsed_df = bodies_df.selectExpr(
            *REQUEST_KEY, *version_cols, f"{parse_cells_sql()} AS cells"
        )
        self._current.upsert(parsed_df, batch_id)

    @property
    def _current(self) -> KeyedTable:
        cell_ddl = ",".join(f"{name}:string" for name in SERVICE_FIELDS)
        return self._table(
            "current", f"{_REPLY_SCHEMA}, cells array<struct<{cell_ddl}>>", *REQUEST_KEY
        )

    @property
    def _quarantine(self) -> KeyedTable:
        return self._table("quarantine", f"{_REPLY_SCHEMA}, reason string", "reply_id")


class HarvestHealth(StreamJob):
    """Aggregate reply, failure and cell counts and response times over hourly tumbling windows.

    Reply bodies are never written to the state store.
    """

    def start(self, replies_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream with the ``value_replies`` schema."""
        metrics = named_columns(
            replies="count(*)",
            timeouts="count_if(outcome = 'timeout')",
            refusals="count_if(outcome = 'bad_status')",
            bad_bodies="count_if(outcome = 'bad_body')",
            cell_count="sum(coalesce(cell_count, 0))",
            mean_elapsed_ms="avg(elapsed_ms)",
            max_elapsed_ms="max(elapsed_ms)",
        )
        deduped_df = classify_replies(replies_df).dropDuplicates(["reply_id"])
        hourly_df = deduped_df.groupBy(window("fetched_at", "1 hour")).agg(*metrics)
        hourly_df = hourly_df.selectExpr(
            "window.start AS hour_start", "* EXCEPT (window)"
        )
        return self._start(
            hourly_df.writeStream.outputMode("update").foreachBatch(self._hours.upsert)
        )

    def result(self) -> DataFrame:
        """Return one row per hour that has at least one reply."""
        return self._hours.read()

    @property
    def _hours(self) -> KeyedTable:
        schema = (
            "hour_start timestamp_ntz, replies bigint, timeouts bigint, refusals bigint,"
            " bad_bodies bigint, cell_count bigint, mean_elapsed_ms double, max_elapsed_ms int"
        )
        return self._table("hours", schema, "hour_start")
