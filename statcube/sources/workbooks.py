"""Spark sink and source for folders of XLSX workbooks. File I/O runs on the executors.

``<folder>/current`` contains only the workbooks of the last completed export. An export is staged
under ``drafts`` and renamed to ``current`` once complete; the previous export is archived as
``earlier/version=N``.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from statcube.operators.skew import with_row_numbers
from statcube.sources import storage, xlsx

_PROVENANCE_COLUMNS = ("file_name", "file_rank", "sheet_name", "row_no", "is_last")
CURRENT_FOLDER = "current"
_MANIFEST_SCHEMA = "file_name string, sheet_name string, row_count bigint"
_ROWS_PER_BATCH = 10_000


def write_workbooks(
    df: DataFrame, folder: str, one_sheet: bool = False, pieces: DataFrame | None = None
) -> DataFrame:
    """Write each row of ``df`` to its target file and sheet, and return the manifest.

    The first two columns are ``file_name`` and ``sheet_name``; the rest are data columns. A file's
    rows must be contiguous within one partition and in output order, as they are after
    ``repartition`` and ``sortWithinPartitions``. Rows are streamed, so a task holds only the
    compressed workbook in memory. With ``one_sheet``, each file has a single sheet, named after the
    ``sheet_name`` of its first row.

    ``pieces`` holds the rows of additional files that are too large to sort in one task. These may
    span consecutive partitions, as they do after ``repartitionByRange``.
    """
    if df.columns[:2] != ["file_name", "sheet_name"]:
        raise ValueError("the first two columns must be file_name and sheet_name")
    spark = df.sparkSession
    staging_dir = storage.qualify_path(spark, f"{folder}/drafts/{uuid.uuid4().hex}")
    file_system, fs_path = storage.resolve_executor_path(staging_dir)
    file_system.create_dir(fs_path)
    written_df = df.mapInArrow(
        lambda batches: _write_files(batches, staging_dir, one_sheet), _MANIFEST_SCHEMA
    )
    if pieces is not None:
        written_df = _write_chunks(pieces, staging_dir, one_sheet).union(written_df)
    manifest_df = storage.checkpoint(written_df)
    current_dir = f"{folder}/{CURRENT_FOLDER}"
    archive_dir = f"{folder}/earlier"
    if storage.exists(spark, current_dir):
        version = storage.next_version(spark, archive_dir)
        storage.rename(spark, current_dir, f"{archive_dir}/version={version}")
    storage.rename(spark, staging_dir, current_dir)
    return manifest_df


def read_workbooks(
    spark: SparkSession, folder: str, schema: str, sheet: str | None = None
) -> DataFrame:
    """Read the ``schema`` columns from the named sheet, or all sheets, of a folder's workbooks.

    ``file_name``, ``sheet_name`` and ``row_no`` record each row's provenance, ``is_last`` flags the
    last row of a sheet, and ``file_rank`` ranks the files by name. The folder may be an export from
    :func:`write_workbooks` or contain external workbooks. A missing folder returns no rows.
    """
    fields = StructType.fromDDL(schema).fields
    names = [field.name for field in fields]
    provenance_schema = "file_name string, file_rank bigint, sheet_name string, row_no bigint, is_last boolean"
    source_dir = _resolve_published_folder(spark, folder)
    if not storage.exists(spark, source_dir):
        return storage.create_empty_df(spark, f"{provenance_schema}, {schema}")

    # Spark would bin-pack the largest files into one task, and they decompress to many times their
    # size. Repartition only the paths instead, and let each task open its own files.
    paths_df = spark.read.load(
        source_dir, "binaryFile", pathGlobFilter="*.xlsx"
    ).select("path")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked_df = with_row_numbers(
        paths_df.selectExpr("path", "0 AS folder"), ["folder"], ["path"]
    )
    repartitioned_df = ranked_df.select("path", "pos").repartition(num_partitions)
    raw_df = repartitioned_df.mapInArrow(
        lambda batches: _read_files(batches, names, sheet),
        ", ".join([provenance_schema, *(f"`{name}` string" for name in names)]),
    )
    casts = (
        f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in fields
    )
    return raw_df.selectExpr(*_PROVENANCE_COLUMNS, *casts)


def _resolve_published_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder of the last published export, or ``folder`` itself if there is none.

    If an export was interrupted between its two renames, fall back to the previous one.
    """
    if storage.exists(spark, f"{folder}/{CURRENT_FOLDER}"):
        return f"{folder}/{CURRENT_FOLDER}"
    next_version = storage.next_version(spark, f"{folder}/earlier")
    return f"{folder}/earlier/version={next_version - 1}" if next_version else folder


def _write_chunks(pieces: DataFrame, output_dir: str, one_sheet: bool) -> DataFrame:
    """Stage the chunks as partitioned, then stream each file's chunks in order through one task."""
    columns = pieces.columns
    staged_df = storage.staged(
        pieces.withColumn("_serial", monotonically_increasing_id()), "pieces"
    )
    paths_df = staged_df.groupBy("file_name", "_metadata.file_path").agg(
        F.min("_serial").alias("start")
    )
    repartitioned_df = paths_df.repartition(
        max(len(staged_df.inputFiles()), 1), "file_name"
    )
    return repartitioned_df.sortWithinPartitions("file_name", "start").mapInArrow(
        lambda batches: _write_files(
            _read_chunks(batches, columns), output_dir, one_sheet
        ),
        _MANIFEST_SCHEMA,
    )


def _read_chunks(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        file_system, fs_path = storage.resolve_executor_path(
            unquote(chunk["file_path"])
        )
        with file_system.open_input_file(fs_path) as stream:
            parquet_file = pq.ParquetFile(stream)
            for rows in parquet_file.iter_batches(
                _ROWS_PER_BATCH, columns=columns, use_threads=False
            ):
                yield rows.filter(pc.equal(rows["file_name"], chunk["file_name"]))


def _write_files(
    batches: Iterator[pa.RecordBatch], output_dir: str, one_sheet: bool
) -> Iterator[pa.RecordBatch]:
    file_system, folder = storage.resolve_executor_path(output_dir)
    for file_name, runs in groupby(
        _split_batches_by_sheet(batches), key=lambda run: run[0]
    ):
        if not file_name or "/" in file_name or file_name[0] in "._":
            raise ValueError(f"{file_name!r} cannot be the name of a workbook")
        first_run = next(runs)
        runs = chain([first_run], runs)
        sheets = (
            [(first_run[1], runs)]
            if one_sheet
            else groupby(runs, key=lambda run: run[1])
        )
        content, row_counts = xlsx.encode_workbook(
            (s, (run[2] for run in group)) for s, group in sheets
        )
        # Write to a temporary path and rename, so a retried task cannot leave a partial workbook.
        temp_path = f"{folder}-{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(content)
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [
                {"file_name": file_name, "sheet_name": s, "row_count": n}
                for s, n in row_counts.items()
            ]
        )


def _split_batches_by_sheet(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str, pa.RecordBatch]]:
    """Split batches wherever the file or sheet changes, yielding (file, sheet, content)."""
    for batch in filter(len, batches):
        files, sheets = batch[0], batch[1]
        is_boundary = pc.or_(
            *(pc.not_equal(names[1:], names[:-1]) for names in (files, sheets))
        )
        boundaries = np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1
        content = batch.select(range(2, batch.num_columns))
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            yield files[start].as_py(), sheets[start].as_py(), content[start:end]


def _read_files(
    batches: Iterator[pa.RecordBatch], names: list[str], sheet: str | None
) -> Iterator[pa.RecordBatch]:
    for path, rank in (row.values() for batch in batches for row in batch.to_pylist()):
        file_system, fs_path = storage.resolve_executor_path(path)
        with file_system.open_input_file(fs_path) as stream:
            file_name, content = path.rpartition("/")[2], stream.read()
        decoded = chain(xlsx.decode_workbook(content, names, sheet), [(None, 0, [])])
        for (sheet_name, row_offset, columns), (next_sheet_name, _, _) in pairwise(
            decoded
        ):
            num_rows = len(columns[0])
            row_no = row_offset + 1 + np.arange(num_rows)
            provenance = [
                pa.repeat(value, num_rows) for value in (file_name, rank, sheet_name)
            ]
            provenance += [
                row_no,
                (row_no == row_offset + num_rows) & (next_sheet_name != sheet_name),
            ]
            yield pa.record_batch(provenance + columns, [*_PROVENANCE_COLUMNS, *names])
