"""Collocation mining: find frequent phrases whose parts usually occur together rather than separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.llm.frequent_phrases import frequent_phrases
from trawline.plans.ordering import top_k
from trawline.plans.staging import stage

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, inside_percent: int = 50
) -> DataFrame:
    """Mine collocations per language from documents with `doc_id`, `text` and `lang` columns.

    Each `phrase` has two to `max_words` words and a `count` of at least `min_count`. Splitting it in two gives parts
    with `left_count` and `right_count` occurrences and a `score` of
    floor(1000000 * count^2 / (left_count * right_count)). The lowest-scoring split is used, with ties going to the
    first. A phrase is dropped if a longer frequent phrase contains it and has at least `inside_percent` percent of its
    count. `total_words` is the word count of the language.

    Null and empty texts are ignored, a null `lang` becomes `und`, duplicate rows are all counted, and texts are never
    truncated. Languages with no frequent phrase produce no rows.
    """
    counts = frequent_phrases(docs, min_count, max_words)
    candidates = counts.where("words >= 2").withColumn("parts", F.split("phrase", " "))
    word_totals = counts.where("words = 0").select(
        "lang", F.col("count").alias("total_words")
    )
    is_subsumed = 100 * _to_decimal("longer_count") >= inside_percent * _to_decimal(
        "count"
    )
    scored = _weakest_splits(candidates, counts).join(
        _superphrase_counts(candidates, max_words), ["lang", "phrase"], "left"
    )
    return stage(scored.where(~is_subsumed.eqNullSafe(True)).drop("longer_count")).join(
        word_totals, "lang"
    )


def best_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top `k` collocations per language with their `rank`, by score, then count, then phrase byte order."""
    return top_k(
        collocations, ["lang"], [F.desc("score"), F.desc("count"), F.asc("phrase")], k
    )


def _to_decimal(count: str) -> Column:
    """Cast a count column to decimal, keeping the products in the score exact for up to 10^16 occurrences."""
    return F.col(count).cast("decimal(19, 0)")


def _subphrase(first: Column | int, words: Column | int) -> Column:
    return F.array_join(F.slice("parts", first, words), " ")


def _weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring two-way split of each candidate phrase.

    Every part of a frequent phrase is also frequent, so the inner joins drop no rows. `counts` is staged, which lets
    Spark split join partitions that are skewed by very common words.
    """
    split_pos = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    splits = splits.withColumns(
        {
            "left": _subphrase(1, split_pos),
            "right": _subphrase(split_pos + 1, F.col("words")),
        }
    ).drop("parts", "words")
    for side in ("left", "right"):
        side_counts = counts.select(
            "lang", F.col("phrase").alias(side), F.col("count").alias(f"{side}_count")
        )
        splits = splits.join(side_counts, ["lang", side]).drop(side)
    numerator = _to_decimal("count") * _to_decimal("count") * SCORE_SCALE
    denominator = _to_decimal("left_count") * _to_decimal("right_count")
    scored_split = F.struct(
        F.call_function("div", numerator, denominator).alias("score"),
        split_pos,
        "left_count",
        "right_count",
        "count",
    )
    min_splits = splits.groupBy("lang", "phrase").agg(
        F.min(scored_split).alias("weakest")
    )
    return min_splits.select("lang", "phrase", "weakest.*").drop("cut")


def _superphrase_counts(candidates: DataFrame, max_words: int) -> DataFrame:
    """Return each phrase contained in a longer candidate, with the highest such candidate count as `longer_count`."""
    length = F.col("words")
    spans = [
        (first, words)
        for words in range(2, max_words)
        for first in range(1, max_words - words + 2)
    ]
    subphrases = [
        F.when(
            (length > words) & (length >= first + words - 1), _subphrase(first, words)
        )
        for first, words in spans
    ]
    exploded = candidates.select(
        "lang",
        "count",
        F.explode(F.array(*subphrases).cast("array<string>")).alias("phrase"),
    )
    return (
        exploded.dropna()
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
