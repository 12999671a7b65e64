"""Base class and shared helpers for the streaming jobs."""

from contextlib import ExitStack
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from statcube.operators.joins import prefilter_by_keys, hint_shuffle_join
from statcube.sources.keyed_table import AppendOnlyTable, KeyedTable

# State is never evicted, so keep it on disk in RocksDB and upload only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """Base class for streaming jobs that store their checkpoint and tables in ``folder``.

    Call ``start`` to run the job and ``result`` to read its output. ``interval`` is the trigger
    interval, such as ``"1 minute"``. Without one, the job processes the available data and stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def _table(self, name: str, schema: str, *key_cols: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_cols)

    def _log(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the job's trigger, checkpoint location and state store defaults.

        The query copies the session config, so the defaults are set only during startup.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _START_LOCK, ExitStack() as cleanup:
            for name in _STATE_SETTINGS.keys() - self.spark.conf.getAll.keys():
                self.spark.conf.set(name, _STATE_SETTINGS[name])
                cleanup.callback(self.spark.conf.unset, name)
            return writer.start()


def filter_newer_than_stored(
    df: DataFrame, table: KeyedTable, *version_cols: str
) -> DataFrame:
    """Return the rows whose key is new or whose ``version_cols`` exceed the stored version.

    Only the key and version columns of the affected partitions are read, and only the batch's keys
    are shuffled.
    """
    if table.is_empty():
        return df
    stored_df = prefilter_by_keys(table.read_around(df), df, table.key)
    versions_df = stored_df.select(
        *table.key, struct(*version_cols).alias("stored_stamp")
    )
    is_newer = (
        f"stored_stamp IS NULL OR struct({', '.join(version_cols)}) > stored_stamp"
    )
    return (
        df.join(hint_shuffle_join(versions_df), list(table.key), "left")
        .filter(is_newer)
        .drop("stored_stamp")
    )
