"""Skew-aware joins and window functions that stay parallel when one key holds much of the data.

Both rely on :class:`KeyLoad`, a cheap estimate of the key distribution. Data without skew uses a
plain join or window. Results are the same either way; only the query plan differs.

Adaptive query execution (AQE) is not enough here: it never splits a window partition, and it skips
skew join optimisation when one side comes directly from an aggregation, as ours mostly do.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    last,
    lead,
    row_number,
    struct,
)

from statcube.functions.sql import named_columns
from statcube.operators.joins import fits_broadcast, key_hash_sql, hint_shuffle_join
from statcube.sources.storage import checkpoint

SortOrder = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]

# Number of narrow rows that one task can sort or aggregate without spilling.
ROWS_PER_TASK = 500_000
MIN_HOT_ROWS_SETTING = "spark.statcube.skew.minHotRows"
_MIN_HOT_ROWS = 20_000
_BUCKETS_PER_PARTITION = 16
_BUCKETS_PER_PIECE = 4


@dataclass(frozen=True)
class KeyLoad:
    """Key skew statistics: the number of splits needed for each hash bucket of the key columns."""

    bucket: str
    pieces: tuple[int, ...]
    rows: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "KeyLoad":
        """Count rows per hash bucket. This triggers a job that reads only the key columns.

        The bucket count depends on the number of shuffle partitions, not on the data. A bucket is
        hot when its row count exceeds both a quarter of the average partition size and the
        configured minimum.
        """
        conf = df.sparkSession.conf
        num_buckets = _BUCKETS_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        bucket_sql = f"int(pmod({key_hash_sql(df, keys)}, {num_buckets}))"
        bucket_counts = dict(df.groupBy(expr(bucket_sql)).count().collect())
        rows_per_split = max(
            int(conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
            _BUCKETS_PER_PIECE * sum(bucket_counts.values()) / num_buckets,
        )
        split_counts = tuple(
            math.ceil(bucket_counts.get(b, 1) / rows_per_split)
            for b in range(num_buckets)
        )
        return cls(bucket_sql, split_counts, sum(bucket_counts.values()))

    @property
    def is_even(self) -> bool:
        """Whether the data is free of skew, so that no key needs splitting."""
        return max(self.pieces) == 1

    def pieces_of_row(self) -> str:
        """Return a SQL expression for the number of splits of a row's key."""
        split_counts_csv = ",".join(map(str, self.pieces))
        return f"CAST(split('{split_counts_csv}', ',') AS array<int>)[{self.bucket}]"


def apply_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
    load: KeyLoad | None = None,
) -> DataFrame:
    """Repartition by ``keys`` and apply ``transform``, which must only combine rows with equal keys.

    Rows are shuffled once, up front, with a partition count that scales with the row count.
    Otherwise Spark would sort or partially aggregate each input split before the shuffle, which
    saves little when most keys are distinct, and a split of a well-compressed table holds millions
    of rows. Rows with hot keys skip the repartition and go through ``hot_transform``, which
    defaults to ``transform`` with Spark's own plan.
    """
    load = load or KeyLoad.measure(df, keys)
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, math.ceil(load.rows / ROWS_PER_TASK))
    if load.is_even:
        return transform(df.repartition(num_partitions, *keys))
    is_hot = expr(f"{load.pieces_of_row()} > 1")
    hot_result = (hot_transform or transform)(df.filter(is_hot))
    return transform(df.filter(~is_hot).repartition(num_partitions, *keys)).unionByName(
        hot_result
    )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    load: KeyLoad | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``other``, salting the hot keys of ``df`` with the hash of ``salt_by``.

    Only the rows of ``other`` in hot buckets are replicated, and neither side is broadcast unless
    the caller adds a hint. ``load`` may be measured on any cheaper table with a similar key
    distribution, and on any subset of ``on``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    load = load or KeyLoad.measure(df, on)
    if load.is_even:
        return hint_shuffle_join(df).join(other, list(on), how)
    num_salts_sql = load.pieces_of_row()
    salted = df.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({salt_by}), {num_salts_sql}))")
    )
    replicated = other.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )
    return hint_shuffle_join(salted).join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Join to a narrow, materialised lookup table: a broadcast join if it fits, else a salted join.

    ``proxy_df`` is a cheaper table to measure skew on, with a key distribution similar to ``df``.
    """
    if fits_broadcast(lookup.count()):
        return df.join(broadcast(lookup), list(on), how)
    load = KeyLoad.measure(df if proxy_df is None else proxy_df, on)
    return salted_join(df, lookup, on, salt_by, how, load)


def bucketed_join(
    df: DataFrame, bucketed: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialised table to one that is bucketed by ``on`` and has few rows per key.

    The bucketed table is not shuffled, so it cannot be salted. Instead, its rows for the hot keys
    of ``df`` are broadcast; there are at most four hot keys per shuffle partition.
    """
    conf, on = df.sparkSession.conf, list(on)
    max_hot_keys = _BUCKETS_PER_PIECE * int(conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = max(
        int(conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
        df.count() / max_hot_keys,
    )
    hot_keys = checkpoint(
        df.groupBy(on).count().filter(col("count") > hot_threshold).select(on)
    )
    if hot_keys.isEmpty():
        return hint_shuffle_join(df).join(bucketed, on, how)
    hot_keys = broadcast(hot_keys.select(struct(on).alias("_hot")))
    is_hot = struct(on) == col("_hot")
    hot_lookup = broadcast(bucketed.join(hot_keys, is_hot, "semi"))
    hot_result = df.join(hot_keys, is_hot, "semi").join(hot_lookup, on, how)
    return (
        hint_shuffle_join(df.join(hot_keys, is_hot, "anti"))
        .join(bucketed, on, how)
        .unionByName(hot_result)
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    carry: str | None = None,
    load: KeyLoad | None = None,
) -> DataFrame:
    """Add the row number (``pos``) and row count (``group_size``) within each key.

    ``order_by`` must not have ties. If a ``carry`` column is given, also add ``earlier`` (its last
    non-null value before the row), ``following`` (its value in the next row) and ``final`` (its
    last non-null value for the key).

    Rows with hot keys are range-partitioned by the sort order and each range is processed
    independently. One summary row per key and range propagates counts and values across partition
    boundaries.
    """
    load = load or KeyLoad.measure(df, keys)
    if load.is_even:
        return _scan(df, keys, order_by, carry)
    is_hot = expr(f"{load.pieces_of_row()} > 1")
    hot_result = _scan_in_ranges(df.filter(is_hot), keys, order_by, carry)
    return _scan(df.filter(~is_hot), keys, order_by, carry).unionByName(hot_result)


def _scan(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, carry: str | None
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {"pos": row_number().over(window).cast("long")}
    new_columns["group_size"] = count("*").over(full_window)
    if carry:
        last_non_null = last(carry, ignorenulls=True)
        new_columns["earlier"] = last_non_null.over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_columns["following"] = lead(carry).over(window)
        new_columns["final"] = last_non_null.over(full_window)
    return df.withColumns(new_columns)


def _scan_in_ranges(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, carry: str | None
) -> DataFrame:
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_columns = named_columns(
        _range="spark_partition_id()", _serial="monotonically_increasing_id()"
    )
    # Range boundaries come from a random sample, so checkpoint before anything depends on them.
    indexed = checkpoint(partitioned.select("*", *id_columns)).withColumn(
        "_key", struct(*keys)
    )
    range_keys = ["_range", "_key"]

    window_spec = "PARTITION BY _key ORDER BY _range"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_all = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    range_aggs = {"size": "count(*)", "start": "min(_serial)"}
    boundary_exprs = {
        "_shift": f"coalesce(sum(size) {over_preceding}, 0) - start",
        "_size": f"sum(size) {over_all}",
    }
    output_exprs = {"pos": "_serial + _shift + 1", "group_size": "_size"}
    if carry:
        range_aggs["head"] = f"min_by({carry}, _serial)"
        range_aggs["tail"] = f"max_by({carry}, nvl2({carry}, _serial, NULL))"
        boundary_exprs["_end"] = "start + size - 1"
        boundary_exprs["_earlier"] = f"last(tail, true) {over_preceding}"
        boundary_exprs["_following"] = f"lead(head) OVER ({window_spec})"
        boundary_exprs["_final"] = f"last(tail, true) {over_all}"
        output_exprs["earlier"] = "coalesce(earlier, _earlier)"
        output_exprs["following"] = "IF(_serial = _end, _following, following)"
        output_exprs["final"] = "_final"
    summaries = (
        indexed.groupBy(*range_keys)
        .agg(*named_columns(**range_aggs))
        .select(*range_keys, *named_columns(**boundary_exprs))
    )
    scanned = _scan(indexed, range_keys, ["_serial"], carry) if carry else indexed
    return scanned.join(hint_shuffle_join(summaries), range_keys).select(
        *df.columns, *named_columns(**output_exprs)
    )
