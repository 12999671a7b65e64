"""A multi-site inverted index for batches of exact and fuzzy substring searches.

The postings yield every candidate text and an upper bound on its score. Candidates are then
verified in order of that bound, stopping once no remaining candidate can enter the top k.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from statcube.functions.fuzzy import each_within_edits
from statcube.functions.sql import named_columns, evaluate_once
from statcube.functions.text import fold_case
from statcube.operators.joins import fits_broadcast
from statcube.operators.postings import (
    CHARACTERS_PER_EDIT,
    NEEDLE_WEIGHT,
    count_gram_frequencies,
    find_candidate_positions,
    build_postings,
)
from statcube.operators.skew import KeyLoad, salted_join
from statcube.sources.storage import checkpoint, staged

QUERY_KEY = ("site_id", "needle")

# Candidate positions are grouped into buckets of this many characters and verified together.
_STRETCH = 16
# The first pass fetches this many texts per requested hit, as some candidates are false positives.
_READ_PER_HIT = 2
# Number of ids in an array that count as one narrow row when estimating broadcast size.
_IDS_PER_SHORT_ROW = 3


@dataclass(frozen=True)
class TextIndex:
    """A positional n-gram index over text fields.

    ``texts`` holds the indexed rows, their case-folded ``fields`` and an ascending ``text_no``.
    """

    texts: DataFrame
    postings: DataFrame
    grams: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        fields: Sequence[str],
        materialize: Callable[[DataFrame, str], DataFrame] = staged,
    ) -> "TextIndex":
        """Index ``fields`` of ``df``. ``order_by`` must order each site's rows without ties.

        ``materialize`` writes a named table and reads it back. Files are range-partitioned by site,
        so a search skips the files of other sites, and a large site is spread over many files.
        """
        # Indexing is expensive per byte, so set the partition count explicitly, not by data size.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = df.repartitionByRange(num_partitions, "site_id", *order_by)
        index_cols = named_columns(
            text_no="monotonically_increasing_id()",
            fields=f"array({', '.join(map(fold_case, fields))})",
        )
        texts = materialize(
            partitioned.sortWithinPartitions("site_id", *order_by).select(
                "*", *index_cols
            ),
            "texts",
        )
        postings = materialize(build_postings(texts), "postings")
        return cls(
            texts,
            postings,
            materialize(count_gram_frequencies(texts, postings), "grams"),
        )

    def matches(
        self,
        queries: DataFrame,
        weights: Sequence[int],
        keep: Sequence[str],
        fuzzy: bool = False,
    ) -> DataFrame:
        """Return each query with the ``keep`` columns of every matching text on its site.

        ``queries`` has ``site_id`` and a case-folded, non-empty ``needle``. If ``fuzzy``, one edit
        is allowed per ``CHARACTERS_PER_EDIT`` characters. ``score`` is the sum of the ``weights``
        of the matching fields. Weights must be positive, and a null field never matches.
        """
        candidates = self._candidates(queries, weights, fuzzy)
        scored = _score_candidates(self.with_texts(candidates), weights, keep, fuzzy)
        return scored.filter("score > 0").select(*QUERY_KEY, *keep, "score")

    def best_matches(
        self,
        queries: DataFrame,
        weights: Sequence[int],
        keep: Sequence[str],
        limit: int,
    ) -> DataFrame:
        """Return the exact top ``limit`` fuzzy :meth:`matches` per query, with ``hit_pos``.

        Matches are ranked by score, with ties broken by index order.
        """
        candidates = self._candidates(queries, weights, True)
        fetch_size = _READ_PER_HIT * limit
        top_candidates = self.with_texts(
            _select_top_candidates(candidates, fetch_size), counted_as=candidates
        )
        first_pass = checkpoint(
            _score_candidates(top_candidates, weights, [*keep, "may_have_more"], True)
        )
        scored = first_pass.drop("may_have_more")

        hits = f"sort_array(collect_list({_rank_key_sql('score')}) FILTER (WHERE score > 0))"
        rank_bounds = named_columns(
            last=f"max({_rank_key_sql('reach')})", bar=f"get({hits}, {limit - 1:d})"
        )
        pending_queries = (
            first_pass.filter("may_have_more").groupBy(*QUERY_KEY).agg(*rank_bounds)
        )
        pending_queries = pending_queries.filter("bar IS NULL OR last < bar")
        if not pending_queries.isEmpty():
            pending_candidates = salted_join(
                candidates, pending_queries, QUERY_KEY, "text_no"
            )
            can_enter_top_k = "{0} > last AND (bar IS NULL OR {0} < bar)".format(
                _rank_key_sql("reach")
            )
            remaining = checkpoint(
                pending_candidates.filter(can_enter_top_k).select(candidates.columns)
            )
            scored = scored.union(
                _score_candidates(self.with_texts(remaining), weights, keep, True)
            )
        top_hits = _top_k_per_query(scored.filter("score > 0"), "score", limit)
        return top_hits.select(*QUERY_KEY, "hit_pos", "text_no", *keep, "score")

    def with_texts(
        self,
        df: DataFrame,
        counted_as: DataFrame | None = None,
        listed: str | None = None,
    ) -> DataFrame:
        """Join rows that have a ``needle`` and a ``text_no`` to the columns of that text.

        ``df`` must be materialized, or be a subset of the materialized table ``counted_as``.
        ``listed`` names an id array column that distinguishes rows with the same needle and text,
        and counts towards the broadcast size estimate.
        """
        stats_source = df if counted_as is None else counted_as
        join_keys = ["site_id", "text_no"]
        size_sql, salt_by = NEEDLE_WEIGHT, "needle"
        if listed:
            size_sql += f" + coalesce(sum(size({listed}) div {_IDS_PER_SHORT_ROW}), 0)"
            salt_by += f", {listed}"
        weighted_rows, min_id, max_id = stats_source.selectExpr(
            size_sql, "min(text_no)", "max(text_no)"
        ).first()
        texts = self.texts.filter(col("text_no").between(min_id, max_id))
        texts = texts.drop(*set(df.columns) - set(join_keys))
        if fits_broadcast(weighted_rows):
            return texts.join(broadcast(df), join_keys)
        return salted_join(
            df,
            texts,
            join_keys,
            salt_by,
            load=KeyLoad.measure(stats_source, ["text_no"]),
        )

    def _candidates(
        self, queries: DataFrame, weights: Sequence[int], fuzzy: bool
    ) -> DataFrame:
        """Return one row per query and candidate text.

        ``reach`` is the upper bound on the score, and ``spots`` holds the position buckets to
        verify by edit distance.
        """
        max_edits = f"int(length(needle) div {CHARACTERS_PER_EDIT})" if fuzzy else "0"
        queries = (
            queries.select(*QUERY_KEY)
            .distinct()
            .select("*", *named_columns(edits=max_edits))
        )
        bucket = f"floor(start / {_STRETCH}) * {len(weights)} + field_no"
        aggregations = named_columns(
            reach=" + ".join(
                f"IF(any(field_no = {n}), {w:d}, 0)" for n, w in enumerate(weights)
            ),
            spots=f"collect_set(IF(edits > 0, {bucket}, NULL))",
        )
        positions = find_candidate_positions(self.postings, self.grams, queries)
        return checkpoint(
            positions.groupBy(*QUERY_KEY, "edits", "text_no").agg(*aggregations)
        )


def _score_candidates(
    candidates: DataFrame, weights: Sequence[int], keep: Sequence[str], fuzzy: bool
) -> DataFrame:
    """Compute each candidate's actual score. Only fields without an exact match go to the UDF."""

    def compute_score(df: DataFrame, match_template: str) -> DataFrame:
        score = " + ".join(
            f"IF({match_template.format(n)}, {w:d}, 0)" for n, w in enumerate(weights)
        )
        return df.select(
            *QUERY_KEY, "text_no", "reach", *keep, evaluate_once(score=score)
        )

    exact_scores = compute_score(
        candidates.filter("edits = 0"), "contains(fields[{}], needle)"
    )
    if not fuzzy:
        return exact_scores
    field_no = f"int(pmod(spot, {len(weights)}))"
    start = f"int(floor(spot / {len(weights)})) * {_STRETCH} - edits"
    width = f"{_STRETCH} + length(needle) + 2 * edits"
    context = f"substring(fields[{field_no}], greatest({start}, 0) + 1, {width})"
    fuzzy_candidates = (
        candidates.filter("edits > 0")
        .select(
            "*",
            evaluate_once(literal="transform(fields, text -> contains(text, needle))"),
        )
        .withColumn("spots", expr(f"filter(spots, spot -> NOT literal[{field_no}])"))
        .select("*", evaluate_once(contexts=f"transform(spots, spot -> {context})"))
    )
    within_edits_udf = arrow_udf(each_within_edits, "array<boolean>")
    verified = fuzzy_candidates.withColumn(
        "near", within_edits_udf("needle", "contexts", "edits")
    )
    matched_fields = (
        f"transform(filter(spots, (spot, i) -> near[i]), spot -> {field_no})"
    )
    verified = verified.select("*", evaluate_once(near_fields=matched_fields))
    return exact_scores.union(
        compute_score(verified, "literal[{0}] OR array_contains(near_fields, {0})")
    )


def _select_top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` candidates per query, with a ``may_have_more`` flag."""
    # Partitioning by ``edits`` lets Spark push the exact/fuzzy filters below the shuffle, so each
    # row is shuffled only once.
    partition_by = [*QUERY_KEY, "edits"]
    at_limit = f"count(*) OVER (PARTITION BY {', '.join(partition_by)}) = {limit:d}"
    return _top_k_per_query(candidates, "reach", limit, partition_by).select(
        "*", *named_columns(may_have_more=at_limit)
    )


def _top_k_per_query(
    df: DataFrame, score_col: str, limit: int, partition_by: Sequence[str] = QUERY_KEY
) -> DataFrame:
    """Return the top ``limit`` rows per query. Spark applies the limit per task before shuffling."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {score_col} DESC, text_no)"
    return df.selectExpr("*", f"{row_number} AS hit_pos").filter(
        f"hit_pos <= {limit:d}"
    )


def _rank_key_sql(score_col: str) -> str:
    """Return SQL for a sort key that is smaller for higher-ranked texts."""
    return f"named_struct('tier', -{score_col}, 'text_no', text_no)"
