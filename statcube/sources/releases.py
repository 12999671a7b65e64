"""Atomic publishing of multiple datasets as a versioned release.

A job writes all its datasets to a new ``<folder>/version=N``, then commits them as the current
release by writing a single marker file. Nothing is overwritten in place, so a failed job leaves
the previous release intact and a reader that has opened a release sees a consistent snapshot.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession

from statcube.functions.sql import named_columns
from statcube.sources import storage

_STARTED, _PUBLISHED = "_STARTED", "_PUBLISHED"


@dataclass(frozen=True)
class Release:
    """One version of a folder's datasets, with its published metadata in ``facts``."""

    spark: SparkSession
    folder: str
    number: int
    facts: dict = field(default_factory=dict)

    @property
    def location(self) -> str:
        """The version folder, which contains one subfolder per dataset."""
        return f"{self.folder}/version={self.number}"

    def write(
        self, rows: DataFrame, name: str, as_json: bool = False, **metrics: str
    ) -> DataFrame:
        """Write a dataset as Parquet or JSON Lines and read it back.

        The row count (``rows``) and any additional ``metrics`` are observed during the write and
        stored in ``facts[name]``.
        """
        observation = Observation()
        observed_df = rows.observe(
            observation, *named_columns(rows="count(*)", **metrics)
        )
        write_fn = storage.publish_json if as_json else storage.publish_parquet
        write_fn(observed_df, f"{self.location}/{name}")
        metadata = {"schema": rows.schema.toNullable().toDDL(), "json": as_json}
        self.facts[name] = metadata | observation.get
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a dataset with the schema it was written with, even if it is empty."""
        path = f"{self.location}/{name}"
        schema = self.facts[name]["schema"]
        if self.facts[name]["json"]:
            return storage.read_json(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)


@contextmanager
def new_release(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield a new release and commit it if the block exits without an error.

    If two jobs start on the same folder simultaneously, the second fails fast.
    """
    release = Release(spark, folder, storage.next_version(spark, folder))
    storage.write_text_atomic(spark, f"{release.location}/{_STARTED}", "")
    yield release
    storage.write_text_atomic(
        spark, f"{release.location}/{_PUBLISHED}", json.dumps(release.facts)
    )


def list_release_versions(spark: SparkSession, folder: str) -> list[int]:
    """List the version numbers of the folder's committed releases in ascending order."""
    return storage.list_versions_with_file(spark, folder, _PUBLISHED)


def find_latest_release(spark: SparkSession, folder: str) -> Release | None:
    """Return the folder's latest committed release, or ``None`` if there is none."""
    for version in reversed(range(storage.next_version(spark, folder))):
        marker_path = f"{folder}/version={version}/{_PUBLISHED}"
        if storage.exists(spark, marker_path):
            return Release(
                spark,
                folder,
                version,
                json.loads(storage.read_text(spark, marker_path)),
            )
    return None


def open_release(spark: SparkSession, folder: str) -> Release:
    """Return the folder's latest committed release, or raise ``FileNotFoundError``."""
    if release := find_latest_release(spark, folder):
        return release
    raise FileNotFoundError(f"nothing has been published in {folder}")


def publish(
    rows: DataFrame, folder: str, name: str, as_json: bool = False
) -> DataFrame:
    """Publish a single dataset as a new release and read it back."""
    with new_release(rows.sparkSession, folder) as release:
        return release.write(rows, name, as_json)


def materialize(
    spark: SparkSession,
    folder: str,
    name: str,
    build_fn: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Read the JSON dataset, building it first if none is published or ``refresh`` is set."""
    release = None if refresh else find_latest_release(spark, folder)
    return (
        release.read(name)
        if release
        else publish(build_fn(), folder, name, as_json=True)
    )
