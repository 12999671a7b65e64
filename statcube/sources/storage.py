"""Helpers for shared scratch storage and for datasets that are ignored until committed.

Paths are resolved through the Hadoop FileSystem API, so any storage that Spark can write to is
supported. A dataset is complete once Spark has committed it with a ``_SUCCESS`` marker.
"""

import re
import tempfile
import uuid
from contextlib import closing

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="statcube-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Stage ``frame`` as Parquet, which is smaller than a :func:`checkpoint` and allows pruning."""
    path = work_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match a glob pattern; empty if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising ``OSError`` instead of overwriting an existing path."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_complete_versions(
    spark: SparkSession, path: str, dataset: str = "."
) -> list[int]:
    """List the versions N, ascending, for which ``<path>/version=N/<dataset>`` is complete."""
    return list_versions_with_file(spark, path, f"{dataset}/_SUCCESS")


def list_versions_with_file(spark: SparkSession, path: str, file: str) -> list[int]:
    """List the versions N, ascending, for which ``<path>/version=N/<file>`` exists."""
    return _glob_versions(spark, f"{path}/version=*/{file}")


def next_version(spark: SparkSession, path: str) -> int:
    """Return the next version number under ``path``, counting incomplete versions as used."""
    return max(_glob_versions(spark, f"{path}/version=*"), default=-1) + 1


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with the scheme and authority that Spark would resolve it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_executor_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :func:`qualify_path` URI to a PyArrow file system and path for use on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).filter("false")


def publish_parquet(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with Parquet, writing ``_SUCCESS`` even if markers are disabled."""
    frame.write.option(_MARK_SUCCESS_KEY, True).parquet(path, mode="overwrite")


def publish_json(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 JSON Lines, keeping null fields and unescaped accents."""
    frame.write.option(_MARK_SUCCESS_KEY, True).json(
        path, mode="overwrite", ignoreNullFields=False
    )


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read published JSON Lines, failing on a malformed record instead of returning nulls."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _glob_versions(spark: SparkSession, pattern: str) -> list[int]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]
    return sorted(int(re.findall(r"/version=(\d+)", path)[-1]) for path in paths)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
