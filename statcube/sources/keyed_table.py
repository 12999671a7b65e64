"""Versioned Parquet tables for batch and streaming writes, with one release per commit.

Each commit is a single Spark write to a new version folder, so an interrupted write leaves the
previous version readable. Streams pass ``batch_no`` to make replayed micro-batches idempotent.
Concurrent writers are not supported.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from statcube.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    key_hash_sql,
    prefilter_by_keys,
    with_bloom_match,
)
from statcube.operators.skew import ROWS_PER_TASK
from statcube.sources import storage
from statcube.sources.releases import (
    find_latest_release,
    new_release,
    list_release_versions,
)

# Reduces rows with duplicate keys to the final rows. Must group by and retain the given columns.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class _StoredTable:
    spark: SparkSession
    path: str
    schema: str

    def _facts(self) -> dict:
        release = find_latest_release(self.spark, self.path)
        return release.facts if release else {"batch_no": -1, "folders": {}}

    def _is_repeated(self, rows: DataFrame, batch_no: int | None) -> bool:
        if batch_no is None or batch_no > self._facts()["batch_no"]:
            return False
        # A stateful stream must still execute a replayed batch to commit its state.
        rows.write.format("noop").mode("append").save()
        return True

    def _last_batch(self, batch_no: int | None) -> int:
        return self._facts()["batch_no"] if batch_no is None else batch_no

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := [f"{self.path}/{folder}" for folder in folders]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return storage.create_empty_df(self.spark, self.schema)


class AppendOnlyTable(_StoredTable):
    """A table that supports inserts only."""

    def read(self) -> DataFrame:
        """Read the rows of all committed appends."""
        return self._scan(
            f"version={n}/rows" for n in list_release_versions(self.spark, self.path)
        )

    def append(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Append ``rows`` atomically."""
        if not self._is_repeated(rows, batch_no):
            with new_release(self.spark, self.path) as release:
                rows.write.parquet(f"{release.location}/rows")
                release.facts["batch_no"] = self._last_batch(batch_no)


@dataclass(frozen=True)
class KeyedTable(_StoredTable):
    """A table that supports upserts on a non-null ``key``.

    The table is hash-partitioned by ``partition_key`` (the full key by default), and a write
    rewrites only the affected partitions. A write that affects all of them also resets the
    partition count to the session's number of shuffle partitions.

    If ``hashed`` is false, rows are written without a shuffle and each file is treated as a
    partition. A write then scans the table's key columns to find the affected files. This suits
    wide rows that arrive already clustered by key.
    """

    key: tuple[str, ...]
    partition_key: tuple[str, ...] = ()
    hashed: bool = True

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._facts()["folders"].values())

    def is_empty(self) -> bool:
        """Return whether the table is empty, without triggering a Spark job."""
        return not self._facts()["folders"]

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that the keys in ``keys_df`` map to."""
        return self._scan(self._touched(keys_df).values())

    def overwrite(self, rows: DataFrame, reducer: Reducer | None = None) -> None:
        """Overwrite the table with ``rows``. ``reducer`` reuses the partitioning shuffle."""
        self._write(rows, {}, None, reducer)

    def upsert(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Insert or replace one row per key."""

        def union_with_flag(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            updates_df = updates_df.withColumn("_new", lit(True))
            return existing_df.withColumn("_new", lit(False)).unionByName(updates_df)

        def drop_replaced_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
            flagged_df = df.withColumn(
                "_given", F.max("_new").over(Window.partitionBy(*key))
            )
            has_null_key = " OR ".join(f"{name} IS NULL" for name in self.key)
            return flagged_df.filter(f"_new OR NOT _given OR {has_null_key}").drop(
                "_new", "_given"
            )

        self.merge(rows, union_with_flag, batch_no, drop_replaced_rows)

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace all rows matching ``keys_df`` with ``rows``, which must contain no other keys."""
        affected = self._touched(keys_df)
        retained_df = self._without(self._scan(affected.values()), keys_df)
        self._write(retained_df.unionByName(rows), self._apart_from(affected), None)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_no: int | None = None,
        reducer: Reducer | None = None,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, rows)``.

        ``reducer`` is applied to the output of ``merge_fn`` and reuses the partitioning shuffle.
        If the table is empty, ``rows`` is written as is.
        """
        if self._is_repeated(rows, batch_no):
            return
        if self.is_empty():
            self._write(rows, {}, batch_no)
            return
        rows = storage.checkpoint(rows)
        affected = self._touched(rows)
        rows = merge_fn(self._scan(affected.values()), rows)
        self._write(rows, self._apart_from(affected), batch_no, reducer)

    def superseded(self) -> list[str]:
        """List the version folders that are no longer referenced, for a retention job to expire."""
        active = {
            folder.partition("/")[0] for folder in self._facts()["folders"].values()
        }
        previous = (
            f"version={n}" for n in list_release_versions(self.spark, self.path)[:-1]
        )
        return [
            f"{self.path}/{version}" for version in previous if version not in active
        ]

    def _without(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        keys_df = keys_df.select(*self.key)

        def anti_join(rows: DataFrame) -> DataFrame:
            return rows.join(broadcast_if_small(keys_df), list(self.key), "anti")

        if fits_broadcast(keys_df.count()):
            return anti_join(existing_df)
        # Use a Bloom filter so that only possible matches are shuffled for the join.
        flagged_df = with_bloom_match(existing_df, keys_df, self.key)
        retained_df = flagged_df.filter("NOT _possible").unionByName(
            anti_join(flagged_df.filter("_possible"))
        )
        return retained_df.drop("_possible")

    def _touched(self, rows: DataFrame) -> dict[str, str]:
        metadata = self._facts()
        if not metadata["folders"]:
            return {}
        if metadata["partitions"]:
            part_ids = rows.select(
                collect_set(self._partition(metadata["partitions"]))
            ).first()[0]
            names = {f"part={part_id}" for part_id in part_ids}
        else:
            key = self.partition_key or self.key
            matches_df = prefilter_by_keys(
                self.read().select(*key, "_metadata.file_name"), rows, key
            )
            names = {
                name for (name,) in matches_df.select("file_name").distinct().collect()
            }
        return {
            name: folder
            for name, folder in metadata["folders"].items()
            if name in names
        }

    def _apart_from(self, affected: dict[str, str]) -> dict[str, str]:
        return {
            name: path
            for name, path in self._facts()["folders"].items()
            if name not in affected
        }

    def _write(
        self,
        rows: DataFrame,
        unaffected: dict[str, str],
        batch_no: int | None,
        reducer: Reducer | None = None,
    ) -> None:
        partitions = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if self.hashed
            else 0
        )
        if unaffected:
            partitions = self._facts()["partitions"]
        output_df = self._placed(rows, partitions, reducer)
        with new_release(self.spark, self.path) as release:
            output_path = f"{release.location}/rows"
            if partitions:
                output_df.write.parquet(output_path, partitionBy="part")
                names = storage.list_names(self.spark, output_path, "part=*")
            else:
                output_df.write.parquet(output_path)
                names = self._files_with_rows(output_path)
            folders = unaffected | {
                name: f"version={release.number}/rows/{name}" for name in names
            }
            release.facts.update(
                batch_no=self._last_batch(batch_no),
                partitions=partitions,
                folders=folders,
            )

    def _files_with_rows(self, folder: str) -> list[str]:
        """List the non-empty part files. Only the first task of a write can emit an empty file."""
        first, *rest = sorted(storage.list_names(self.spark, folder, "part-*"))
        is_empty = (
            self.spark.read.schema(self.schema).parquet(f"{folder}/{first}").isEmpty()
        )
        return rest if is_empty else [first, *rest]

    def _placed(
        self, rows: DataFrame, partitions: int, reducer: Reducer | None
    ) -> DataFrame:
        if not partitions:
            return reducer(rows, self.key) if reducer else rows
        rows = rows.withColumn("part", self._partition(partitions))
        if reducer is None:
            if (
                rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower()
                != "true"
            ):
                # Without AQE (as in stateful streams) Spark ignores the rebalance hint, so every
                # task would write a file for every partition.
                return rows.repartitionById(partitions, "part")
            # Rebalancing writes one file per small partition and splits skewed ones across tasks.
            return rows.hint("rebalance", "part")
        # The task count is a multiple of the partition count, so no task spans two partitions.
        num_tasks = partitions * max(
            1, math.ceil(rows.count() / (partitions * ROWS_PER_TASK))
        )
        shuffled_df = rows.withColumn(
            "_task", self._partition(num_tasks)
        ).repartitionById(num_tasks, "_task")
        return reducer(shuffled_df, ["part", "_task", *self.key]).drop("_task")

    def _partition(self, partitions: int) -> Column:
        key_hash = key_hash_sql(self._scan([]), self.partition_key or self.key)
        return expr(f"int(pmod({key_hash}, {partitions}))")
