"""Read and write release datasets as bucketed tables, so that joins avoid shuffling them."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from statcube.functions.sql import literal
from statcube.sources.releases import Release
from statcube.sources.storage import qualify_path


def write_bucketed(
    release: Release, df: DataFrame, name: str, bucket_cols: Sequence[str]
) -> None:
    """Add a dataset to the release, with one bucket (a single sorted file) per shuffle partition."""
    num_buckets = int(release.spark.conf.get("spark.sql.shuffle.partitions"))
    table_name = f"statcube_{name}_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *bucket_cols)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols)
    )
    writer.saveAsTable(table_name, "parquet", path=_dataset_path(release, name))
    schema = df.schema.toNullable().toDDL()
    release.facts[name] = {
        "table": table_name,
        "schema": schema,
        "key": list(bucket_cols),
        "buckets": num_buckets,
    }


def read_bucketed(release: Release, name: str) -> DataFrame:
    """Read a bucketed dataset, registering its table in the session catalog if it is missing."""
    metadata = release.facts[name]
    bucket_cols_sql = ", ".join(metadata["key"])
    release.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {metadata["table"]} ({metadata["schema"]}) USING parquet
        CLUSTERED BY ({bucket_cols_sql}) SORTED BY ({bucket_cols_sql}) INTO {metadata["buckets"]:d} BUCKETS
        LOCATION {literal(_dataset_path(release, name))}"""
    )
    return release.spark.table(metadata["table"])


def _dataset_path(release: Release, name: str) -> str:
    return qualify_path(release.spark, f"{release.location}/{name}")
