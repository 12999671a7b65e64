"""Helpers that choose between broadcast and shuffle joins based on actual row counts.

Spark estimates the size of a derived table from its Parquet files. A cube compresses about 50:1,
so without hints Spark would broadcast millions of rows that it estimates at a few megabytes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from statcube.functions.sql import named_columns
from statcube.sources.storage import checkpoint

MAX_BROADCAST_ROWS = 500_000

_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 12


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, to prevent a broadcast when both sides grow with the data."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, counted_as: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast join if a narrow table has few enough rows, otherwise a shuffle join.

    The count must not trigger recomputation: either ``df`` is materialized, or ``counted_as`` is a
    materialized table with at least as many rows.
    """
    is_small = fits_broadcast((df if counted_as is None else counted_as).count())
    return broadcast(df) if is_small else hint_shuffle_join(df)


def fits_broadcast(rows: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return rows <= MAX_BROADCAST_ROWS


def prefilter_by_keys(
    large_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows of ``large_df`` whose ``key`` is not in ``keys_df``, before any shuffle.

    This is only an optimization: unmatched rows may remain, and nothing is filtered if there are
    too many keys to broadcast.
    """
    key_hash = expr(key_hash_sql(large_df, key))
    hashes = checkpoint(keys_df.select(key_hash.alias("_hash")).distinct())
    if not fits_broadcast(hashes.count()):
        return large_df
    return large_df.join(broadcast(hashes), key_hash == col("_hash"), "semi")


def with_bloom_match(
    large_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``_possible``: whether the row's ``key`` may be in the materialized table ``keys_df``.

    ``large_df`` is not shuffled. It is joined to a blocked Bloom filter of the keys, with one block
    per row and capped at the broadcast limit. There are no false negatives. False positives are
    rare, but their rate grows beyond about 20 million keys.
    """
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, MAX_BROADCAST_ROWS)
    if not num_blocks:
        return large_df.withColumn("_possible", lit(True))
    key_hash = f"{key_hash_sql(large_df, key)} AS _hash"
    block = expr(f"pmod(_hash >> {6 * _WORDS_PER_BLOCK}, {num_blocks})")
    bits = {
        f"_word{n}": f"(1L << int(_hash >> {6 * n} & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    words = named_columns(**{word: f"bit_or({bit})" for word, bit in bits.items()})
    bloom = keys_df.selectExpr(key_hash).groupBy(block.alias("_block")).agg(*words)
    joined = large_df.selectExpr("*", key_hash).join(
        broadcast(bloom), block == col("_block"), "left"
    )
    all_bits_set = " AND ".join(f"{word} & {bit} <> 0" for word, bit in bits.items())
    return joined.select(
        *large_df.columns, *named_columns(_possible=f"coalesce({all_bits_set}, false)")
    )


def apply_bloom_filter(
    large_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``large_df`` that :func:`with_bloom_match` flags as possible matches."""
    return (
        with_bloom_match(large_df, keys_df, key).filter("_possible").drop("_possible")
    )


def key_hash_sql(df: DataFrame, key: Sequence[str]) -> str:
    """Return SQL that hashes ``key`` cast to its types in ``df``, as int and long hash differently."""
    types = dict(df.dtypes)
    return f"xxhash64({', '.join(f'CAST({name} AS {types[name]})' for name in key)})"
