"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996), built and stored as a DataFrame.

Each sequence is keyed by its words joined with ``SEPARATOR``.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, substring_index

from statcube.functions.sql import named_columns
from statcube.llm.corpus import staged
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.skew import salted_join

SEPARATOR = "\t"


def build_suffix_tree(
    levels: list[DataFrame], discount: float, min_divergence: float
) -> DataFrame:
    """Smooth and prune the contexts, returning sequence, length, count, retained and log_ratio.

    ``levels[n]`` holds the sequence and count of each frequent ``n + 1``-word sequence. The first
    level also has ``predicted``, the root (unigram) probability.

    Each context assigns discounted probabilities to its frequent continuations and distributes the
    remaining mass over all other words by backing off to its suffix. A context is retained if its
    count times its Kullback-Leibler divergence from that suffix is at least ``min_divergence`` nats
    per continuation. Otherwise it uses its suffix's distribution; longer contexts are still tested.

    ``log_ratio`` is a sequence's log10 probability adjustment, both as a continuation (for its last
    word) and as a context (for any next word). Summing it over all sequences in a text converts each
    word's root probability into its probability under the longest retained context.
    """
    prev_level_df = levels[0].withColumn("gain", lit(0.0))
    output_dfs = [_to_continuation_rows(prev_level_df, 1)]
    for depth, level_df in enumerate(levels[1:], 1):
        level_df = level_df.select(
            "sequence",
            "count",
            (col("count") - float(discount)).alias("kept"),
            substring_index("sequence", SEPARATOR, depth).alias("context"),
            substring_index("sequence", SEPARATOR, -depth).alias("suffix"),
        )
        suffixes_df = prev_level_df.selectExpr(
            "sequence AS suffix", "predicted AS inherited"
        )
        level_df = staged(
            salted_join(level_df, suffixes_df, ["suffix"], "sequence").drop("suffix"),
            "level",
        )
        contexts_df = staged(
            _select_retained_contexts(level_df, prev_level_df, min_divergence),
            "contexts",
        )
        level_df = salted_join(
            level_df, contexts_df, ["context"], "sequence", "left"
        ).select(
            "sequence",
            "count",
            *named_columns(
                predicted="coalesce(kept / total, inherited)",
                gain="coalesce(log10(kept / total / inherited / leftover), 0)",
            ),
        )
        prev_level_df = staged(level_df, "level")
        output_dfs += [
            _to_context_rows(contexts_df, depth),
            _to_continuation_rows(prev_level_df, depth + 1),
        ]
    agg_exprs = named_columns(
        count="max(count)", retained="bool_or(retained)", log_ratio="sum(gain)"
    )
    return (
        reduce(DataFrame.union, output_dfs)
        .groupBy("sequence", "length")
        .agg(*agg_exprs)
    )


def _select_retained_contexts(
    level_df: DataFrame, prev_level_df: DataFrame, min_divergence: float
) -> DataFrame:
    """Return each retained context with its total count and backoff weight (``leftover``)."""
    agg_exprs = named_columns(
        listed="count(*)",
        kept="sum(kept)",
        inherited="sum(inherited)",
        surprise="sum(kept * ln(kept / inherited))",
    )
    totals_df = prev_level_df.selectExpr("sequence AS context", "count AS total")
    contexts_df = hint_shuffle_join(level_df.groupBy("context").agg(*agg_exprs)).join(
        totals_df, "context"
    )
    contexts_df = contexts_df.withColumn(
        "leftover", expr("(1 - kept / total) / (1 - inherited)")
    )
    weighted_divergence = expr(
        "surprise - kept * ln(total) + (total - kept) * ln(leftover)"
    )
    is_retained = weighted_divergence >= min_divergence * col("listed")
    return contexts_df.filter(is_retained).select("context", "total", "leftover")


def _to_continuation_rows(level_df: DataFrame, length: int) -> DataFrame:
    return level_df.selectExpr(
        "sequence", f"{length} AS length", "count", "false AS retained", "gain"
    )


def _to_context_rows(contexts_df: DataFrame, length: int) -> DataFrame:
    return contexts_df.selectExpr(
        "context", f"{length}", "total", "true", "log10(leftover)"
    )
