"""Fetch failure prediction, so the frontier can spend its crawl budget on URLs that are likely to succeed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.status import SUCCESS, has_kind
from trawline.models.training import (
    Classifier,
    Examples,
    log_odds,
    smoothed_rate,
    stage_with_base_rate,
    weeks_ago,
    with_history_stats,
)


def failure_examples(results: DataFrame) -> Examples:
    """Build one example per fetch, with features from the failure rates of its host and URL in earlier weeks."""
    return _build_features(_past_fetches(results))


def predict_failure_risk(
    urls: DataFrame, results: DataFrame, classifier: Classifier
) -> DataFrame:
    """Predict the failure probability `p_fail` of each `host` and `url`, for a fetch after all weeks in `results`."""
    candidates = urls.select(
        "host", F.col("url").alias("source_url"), F.lit(-1).alias("weeks_ago")
    )
    examples = _build_features(
        _past_fetches(results).unionByName(candidates, allowMissingColumns=True)
    )
    predictions = classifier.predict(
        examples.rows.where(F.col("weeks_ago") < 0), examples.probability
    )
    return predictions.select(
        "host", F.col("source_url").alias("url"), examples.probability
    )


def _past_fetches(results: DataFrame) -> DataFrame:
    age_weeks = weeks_ago(results, "fetched_at").alias("weeks_ago")
    return results.select(
        "result_id",
        "source_url",
        "host",
        (~has_kind(SUCCESS)).alias("failed"),
        age_weeks,
    ).distinct()


def _build_features(fetches: DataFrame) -> Examples:
    fetches, base_rate = stage_with_base_rate(fetches, "failed")
    keyed_df = fetches.withColumn("fetch", F.xxhash64("result_id", "source_url"))
    history_df = with_history_stats(
        keyed_df, "failed", "fetch", of_host=F.col("host"), of_url=F.col("source_url")
    )
    host_rate = smoothed_rate("of_host", base_rate)
    features = {
        "host_odds": log_odds(host_rate),
        "url_odds": log_odds(smoothed_rate("of_url", host_rate)),
        "url_recent": F.coalesce("of_url.recent", host_rate),
        "no_host": F.col("host").isNull().cast("double"),
    }
    return Examples(
        history_df.withColumns(features),
        ["result_id"],
        list(features),
        "failed",
        "p_fail",
    )
