"""Exact phrase matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.terms import is_term, tokenize
from trawline.plans.compute import evaluate_once, spread
from trawline.plans.joins import salted_join_summaries, prefilter
from trawline.plans.ordering import earliest
from trawline.plans.staging import stage, stage_counted


def _explode_bigrams(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the token array `runs` into one row per bigram (`pair`), with the position `pos` of its first token."""
    bigrams = F.transform(
        "runs", lambda token, pos: F.concat(token, F.lit(" "), F.get("runs", pos + 1))
    )
    return df.select(
        *passthrough_cols, F.posexplode(bigrams).alias("pos", "pair")
    ).where(F.col("pair").isNotNull())


def find_phrase_matches(
    docs: DataFrame, key_col: str, text_col: str, queries: DataFrame
) -> DataFrame:
    """Return `occurrences` and `first_pos` for each multi-term query and each document containing it as a phrase.

    Phrases are matched on bigrams, which are far more selective than single terms. A phrase's rarest bigram gives
    the candidate start positions, and only those are checked for the remaining bigrams.
    """
    phrases = (
        evaluate_once(queries, "runs", tokenize(F.col("query_text")))
        .where(F.forall("runs", is_term))
        .withColumn("n_pairs", F.size("runs") - 1)
    )
    query_bigrams = stage_counted(
        _explode_bigrams(phrases, "query_text", "n_pairs").withColumnRenamed(
            "pos", "offset"
        )
    )
    tokenized_docs = spread(docs.select(key_col, text_col)).select(
        key_col, tokenize(F.col(text_col)).alias("runs")
    )
    doc_bigrams = stage(
        prefilter(_explode_bigrams(tokenized_docs, key_col), query_bigrams, "pair")
    )
    frequencies = (
        doc_bigrams.groupBy("pair")
        .agg(F.count("*").alias("frequency"))
        .hint("rebalance")
    )

    query_bigram_counts = query_bigrams.rows.join(frequencies, "pair", "left")
    rarest_bigrams = earliest(
        query_bigram_counts, ["query_text"], [F.asc_nulls_first("frequency"), "offset"]
    )
    start_pos = (F.col("pos") - F.col("offset")).alias("start")
    return (
        salted_join_summaries(doc_bigrams, rarest_bigrams, "pair", "frequency", key_col)
        .select("query_text", key_col, start_pos)
        .join(query_bigrams.rows, "query_text")
        .withColumn("pos", F.col("start") + F.col("offset"))
        .join(doc_bigrams, [key_col, "pos", "pair"], "left_semi")
        .groupBy("query_text", key_col, "start", "n_pairs")
        .count()
        .where(F.col("count") == F.col("n_pairs"))
        .groupBy("query_text", key_col)
        .agg(F.count("*").alias("occurrences"), F.min("start").alias("first_pos"))
    )
