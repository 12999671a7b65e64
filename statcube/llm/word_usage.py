"""Classify words as proper nouns from their capitalisation across a corpus, in pure Spark SQL."""

from pyspark.sql import DataFrame

from statcube.functions.sql import literal, named_columns
from statcube.llm.corpus import staged, select_texts
from statcube.operators.joins import prefilter_by_keys, hint_shuffle_join

# Below 1 because names occasionally appear in lower case, such as in email addresses and URLs.
_PROPER_NOUN_THRESHOLD = 0.8


def classify_proper_nouns(documents: DataFrame, words: DataFrame) -> DataFrame:
    """Return each distinct capitalised ``word`` found in the documents, with an ``is_proper`` flag.

    A word is a proper noun if at least 80% of its occurrences across the full texts are
    capitalised. Null words and null texts are ignored, and documents are not deduplicated.
    """
    spellings = words.select("word").dropna().distinct()
    spellings = spellings.selectExpr(
        "word", "explode(array(word, lower(word))) AS spelling"
    )
    spellings = staged(spellings, "spellings")
    tokenize_sql = (
        f"explode(regexp_extract_all(text, {literal(r'\p{L}++')}, 0)) AS spelling"
    )
    occurrences = prefilter_by_keys(
        select_texts(documents).selectExpr(tokenize_sql), spellings, ["spelling"]
    )
    spelling_counts = hint_shuffle_join(occurrences.groupBy("spelling").count()).join(
        spellings, "spelling"
    )
    is_proper = (
        f"sum(IF(spelling = word, count, 0)) >= {_PROPER_NOUN_THRESHOLD} * sum(count)"
    )
    return staged(
        spelling_counts.groupBy("word").agg(*named_columns(is_proper=is_proper)),
        "word-usage",
    )
