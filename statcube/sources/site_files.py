"""Load a blog's source folder into a DataFrame with the ``post_files`` schema."""

from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from statcube.functions.arrow import map_values
from statcube.sources.storage import checkpoint, resolve_executor_path, qualify_path

DEFAULTS_FILE = "_metadata.yml"
IS_DEFAULTS_FILE = f"substring_index(file_path, '/', -1) = '{DEFAULTS_FILE}'"


def read_site_folder(spark: SparkSession, folder: str, site_id: int = 1) -> DataFrame:
    """Read the ``.qmd`` files and per-folder defaults files under ``folder``.

    Spark's file sources skip empty files and names that start with an underscore, and a blog has
    both, so the executors traverse the directory tree breadth-first instead.
    """
    root = qualify_path(spark, folder)
    child_paths = map_values(partial(_list_folder, root), "file_path", "array<string>")
    paths_df = folders_df = spark.range(1).select(lit("").alias("file_path"))
    while not folders_df.isEmpty():
        children_df = checkpoint(
            _repartition_paths(folders_df).select(
                explode(child_paths).alias("file_path")
            )
        )
        paths_df = paths_df.union(children_df)
        folders_df = children_df.filter("endswith(file_path, '/')")
    sources_df = _repartition_paths(
        paths_df.filter(f"endswith(file_path, '.qmd') OR {IS_DEFAULTS_FILE}")
    )
    contents_df = sources_df.withColumn(
        "file_text", map_values(partial(_read_file, root), "file_path", "string")
    )
    # A folder holds one version of each file, so IDs and timestamps need not distinguish versions.
    return checkpoint(contents_df).selectExpr(
        "xxhash64(file_path) AS file_id",
        "TIMESTAMP_NTZ '1970-01-01' AS modified_at",
        f"{site_id:d}L AS site_id",
        "*",
    )


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition across all cores, because each path is tiny but costs a file system call."""
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _list_folder(root: str, folder: str) -> list[str]:
    """List a folder's non-hidden entries relative to ``root``; subfolders end in a slash."""
    file_system, path = resolve_executor_path(root)
    return [
        folder + entry.base_name + ("/" if entry.type == fs.FileType.Directory else "")
        for entry in file_system.get_file_info(fs.FileSelector(f"{path}/{folder}"))
        if not entry.base_name.startswith(".")
    ]


def _read_file(root: str, file_path: str) -> str:
    file_system, path = resolve_executor_path(root)
    with file_system.open_input_stream(f"{path}/{file_path}") as stream:
        return stream.read().decode("utf-8-sig", errors="replace")
