"""Suggest a tag for new and untagged posts.

Each word votes for the tag with which it has the highest lift in the training posts. The vote's
weight is the smoothed log lift, cubed so that a few discriminative words outweigh many incidental
ones. Keeping one tag per word bounds the model by the vocabulary size, regardless of the tag count.
"""

from datetime import date

from pyspark.sql import DataFrame

from statcube.functions.sql import named_columns
from statcube.functions.text import fold_case
from statcube.operators.joins import hint_shuffle_join
from statcube.operators.posts import DOCUMENT_KEY
from statcube.operators.rows import first_per_key
from statcube.operators.skew import salted_join
from statcube.sources.storage import checkpoint


def suggest_tags(posts: DataFrame, train_before: date) -> DataFrame:
    """Train on tagged posts dated before ``train_before`` and suggest a tag for every other post."""
    text_sql = fold_case("concat_ws(' ', title, description, body)")
    # Add an empty token to every post; its vote for the most frequent tag acts as the fallback.
    words_sql = rf"array_union(regexp_extract_all({text_sql}, r'[\p{{L}}\p{{M}}\p{{N}}]++', 0), array(''))"
    is_training = (
        f"coalesce(size(categories) > 0 AND post_date < DATE '{train_before}', false)"
    )
    tokenized = checkpoint(
        posts.select(
            *DOCUMENT_KEY,
            "categories",
            *named_columns(words=words_sql, training=is_training),
        )
    )

    inference_words = tokenized.filter("NOT training").selectExpr(
        *DOCUMENT_KEY, "categories", "explode(words) AS word"
    )
    votes = salted_join(
        inference_words,
        _compute_word_tag_weights(tokenized.filter("training")),
        ["word"],
        "file_path",
        "left",
    )
    # Weights are integers, so their sum does not depend on row order.
    tag_scores = votes.groupBy(*DOCUMENT_KEY, "categories", "tag").agg(
        *named_columns(rank="coalesce(-sum(weight), 1)")
    )
    top_tags = first_per_key(tag_scores, DOCUMENT_KEY, ["rank", "tag"])
    return top_tags.selectExpr(*DOCUMENT_KEY, "categories", "tag AS suggested_tag")


def _compute_word_tag_weights(training_posts: DataFrame) -> DataFrame:
    """Return the highest-weighted ``tag`` and its ``weight`` for each word.

    The empty word and empty tag are sentinels that give the total post counts per tag and per word.
    """
    cooccurrences = checkpoint(
        training_posts.selectExpr(
            "words", "explode(array_prepend(categories, '')) AS tag"
        )
        .selectExpr("tag", "explode(words) AS word")
        .groupBy("word", "tag")
        .agg(*named_columns(posts="count(*)"))
    )
    total_row = cooccurrences.filter("word = '' AND tag = ''").first()
    tag_counts = cooccurrences.filter("word = ''").selectExpr(
        "tag", "posts AS tag_posts"
    )
    word_counts = cooccurrences.filter("tag = ''").selectExpr(
        "word", "posts AS word_posts"
    )
    pairs = salted_join(cooccurrences.filter("tag <> ''"), tag_counts, ["tag"], "word")
    pairs = pairs.join(hint_shuffle_join(word_counts), "word")
    expected_count_sql = (
        f"word_posts / {total_row.posts if total_row else 1} * tag_posts"
    )
    weight_sql = f"bigint(1e9 * pow(greatest(ln((posts + 1) / ({expected_count_sql} + 1)), 0), 3))"
    vote_sql = f"max(struct({weight_sql} AS weight, posts, tag))"
    top_votes = pairs.groupBy("word").agg(*named_columns(vote=vote_sql))
    return top_votes.select("word", "vote.tag", "vote.weight")
