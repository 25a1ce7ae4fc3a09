"""Model training and scoring jobs. Training holds out the last week and returns the holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from trawline.models.fetch_failure import failure_examples, predict_failure_risk
from trawline.models.page_change import change_examples
from trawline.models.relevance import relevance_examples
from trawline.models.training import Classifier, train_and_evaluate
from trawline.operators.frontier import pending_urls
from trawline.sources.folders import PartFolder
from trawline.sources.tables import publish, read_table


def train_relevance(
    spark: SparkSession, *, search_log: str, docs: str, model: str
) -> DataFrame:
    """Train a query-document relevance classifier on rated search results."""
    examples = relevance_examples(
        read_table(spark, search_log, "search_log"),
        read_table(spark, docs, "page_docs"),
    )
    return train_and_evaluate(examples, model)


def train_fetch_failure(spark: SparkSession, *, results: str, model: str) -> DataFrame:
    """Train a classifier on the crawl history to predict whether a fetch will fail."""
    return train_and_evaluate(
        failure_examples(read_table(spark, results, "crawl_results")), model
    )


def score_frontier(
    spark: SparkSession, *, crawl_state: str, results: str, model: str, output: str
) -> DataFrame:
    """Publish each pending URL's failure probability, using the latest model saved by `train_fetch_failure`."""
    classifier = Classifier.load(spark, PartFolder(spark, model).current().path)
    pending_df = pending_urls(read_table(spark, crawl_state, "crawl_state"))
    return publish(
        predict_failure_risk(
            pending_df, read_table(spark, results, "crawl_results"), classifier
        ),
        output,
    )


def train_page_change(spark: SparkSession, *, results: str, model: str) -> DataFrame:
    """Train a classifier on the crawl history to predict whether a page will have changed by its next fetch."""
    return train_and_evaluate(
        change_examples(read_table(spark, results, "crawl_results")), model
    )
