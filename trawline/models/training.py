"""Shared training utilities: a last-week holdout, historical features, and persisted logistic regression models."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.functions.clock import DAY
from trawline.plans.joins import salted_join
from trawline.plans.staging import stage_counted, write_counted
from trawline.sources.folders import PartFolder

log = logging.getLogger(__name__)

WEEK = 7 * DAY
REGULARISATION = 0.01
# Weight of the prior, in pseudo-observations, when smoothing a key's rate.
PRIOR_STRENGTH = 2.0
# Number of probability bins for the ROC curve, which bounds the rows collected to the driver.
ROC_BINS = 10_000


@dataclass(frozen=True)
class Examples:
    """A dataset with a boolean `label`, numeric `features`, identifier columns (`kept`) and `weeks_ago`.

    Rows where `weeks_ago` is 0 form the holdout set; the rest form the training set.
    """

    rows: DataFrame
    kept: list[str]
    features: list[str]
    label: str
    probability: str


def weeks_ago(df: DataFrame, time_col: str) -> Column:
    """Return the number of whole weeks between each row's `time_col` and the latest value in `df`."""
    latest_micros = df.agg(F.max(F.unix_micros(time_col))).first()[0] or 0
    return F.expr(f"({latest_micros}L - unix_micros({time_col})) DIV {WEEK}L")


def with_history_stats(
    rows: DataFrame, label: str, row_id: str, **keys: Column
) -> DataFrame:
    """Add a struct column per entry in `keys` with that key's stats from earlier weeks: `n`, `hits`, `recent` rate.

    A row's own week is excluded, so training and holdout rows get comparable features and holdout labels cannot
    leak into them. `rows` is read twice and should be materialized.
    """
    key_hashes = {name: F.xxhash64(F.lit(name), key) for name, key in keys.items()}
    prior_weeks = (
        Window.partitionBy("key")
        .orderBy(F.desc("weeks_ago"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = F.struct(
        F.coalesce(F.sum("_rows").over(prior_weeks), F.lit(0)).alias("n"),
        F.coalesce(F.sum("hits").over(prior_weeks), F.lit(0)).alias("hits"),
        F.last(F.col("hits") / F.col("_rows")).over(prior_weeks).alias("recent"),
    )
    history = stage_counted(
        rows.select(
            F.explode(F.array(*key_hashes.values())).alias("key"), "weeks_ago", label
        )
        .groupBy("key", "weeks_ago")
        .agg(F.count("*").alias("_rows"), F.count_if(label).alias("hits"))
        .select(
            F.struct("key", "weeks_ago").alias("_cell"), "_rows", stats.alias("record")
        ),
        heaviest=F.coalesce(F.max("_rows"), F.lit(0)),
    )
    for name, key in key_hashes.items():
        keyed_df = rows.withColumn("_cell", F.struct(key.alias("key"), "weeks_ago"))
        stats_df = history.rows.withColumnRenamed("record", name)
        rows = salted_join(
            keyed_df, stats_df, "_cell", "_rows", history.measures["heaviest"], row_id
        ).drop("_cell", "_rows")
    return rows


def stage_with_base_rate(rows: DataFrame, label: str) -> tuple[DataFrame, Column]:
    """Stage labelled rows and return them with the training base rate, smoothed to lie strictly between 0 and 1."""
    is_train = F.col("weeks_ago") > 0
    staged = stage_counted(
        rows,
        rate=(F.count_if(is_train & F.col(label)) + 1) / (F.count_if(is_train) + 2),
    )
    return staged.rows, F.lit(staged.measures["rate"])


def smoothed_rate(stats_col: str, prior: Column) -> Column:
    """Return the hit rate in `stats_col`, shrunk towards `prior` when there are few observations."""
    return (F.col(f"{stats_col}.hits") + PRIOR_STRENGTH * prior) / (
        F.col(f"{stats_col}.n") + PRIOR_STRENGTH
    )


def log_odds(rate: Column) -> Column:
    epsilon = 1e-3
    return F.log((rate + epsilon) / (1 - rate + epsilon))


@dataclass(frozen=True)
class Classifier:
    """A logistic regression over named columns. Predicts 0.5 if no model was fitted because a class was missing."""

    features: list[str]
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str], label: str) -> Self:
        train_df = (
            cls(features, None)
            ._assemble(rows)
            .withColumn("_label", F.col(label).cast("double"))
        )
        estimator = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            regParam=REGULARISATION,
            tol=1e-4,
        )
        return cls(features, estimator.fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = HadoopFileSystem(spark, path).read_json(f"{path}/classifier.json")
        return cls(
            metadata["features"],
            (
                LogisticRegressionModel.load(f"{path}/regression")
                if metadata["fitted"]
                else None
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self.regression:
            self.regression.save(f"{path}/regression")
        metadata = {"features": self.features, "fitted": self.regression is not None}
        HadoopFileSystem(spark, path).write_json(f"{path}/classifier.json", metadata)

    def predict(self, rows: DataFrame, probability_col: str) -> DataFrame:
        if not self.regression:
            return rows.withColumn(probability_col, F.lit(0.5))
        # Round for reproducibility: the last digits depend on the order in which partitions were summed in training.
        p_positive = F.round(vector_to_array(F.col("probability"))[1], 9)
        return self.regression.transform(self._assemble(rows)).select(
            *rows.columns, p_positive.alias(probability_col)
        )

    def _assemble(self, rows: DataFrame) -> DataFrame:
        return VectorAssembler(
            inputCols=self.features, outputCol="_features"
        ).transform(rows)


def area_under_roc(
    predictions: DataFrame, label: str, probability_col: str
) -> float | None:
    """Compute ROC AUC from binned probabilities, counting ties as half. Return None if either class is missing."""
    bins = predictions.groupBy(F.floor(F.col(probability_col) * ROC_BINS)).agg(
        F.count_if(label), F.count_if(~F.col(label))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def train_and_evaluate(examples: Examples, location: str) -> DataFrame:
    """Fit and save a model, score the holdout week with the reloaded model, and return those predictions.

    The model, the predictions and `quality.json` are committed together as a new version at `location`.
    """
    spark = examples.rows.sparkSession
    label = F.col(examples.label)
    is_train = F.col("weeks_ago") > 0
    dataset = examples.rows.select(
        *examples.kept, examples.label, *examples.features, "weeks_ago"
    )
    staged = stage_counted(
        dataset,
        positives=F.count_if(is_train & label),
        negatives=F.count_if(is_train & ~label),
    )
    classifier = Classifier(examples.features, None)
    if all(staged.measures.values()):
        classifier = Classifier.fit(
            staged.rows.where(is_train), examples.features, examples.label
        )

    def write_version(path: str) -> int:
        classifier.save(spark, path)
        predictions = Classifier.load(spark, path).predict(
            staged.rows.where(~is_train), examples.probability
        )
        holdout_count = write_counted(
            predictions.drop(*examples.features, "weeks_ago"), f"{path}/predictions"
        )
        auc = area_under_roc(
            spark.read.parquet(f"{path}/predictions"),
            examples.label,
            examples.probability,
        )
        metrics = {
            "trained_on": staged.measures,
            "held_out": holdout_count,
            "area_under_roc": auc,
        }
        HadoopFileSystem(spark, path).write_json(f"{path}/quality.json", metrics)
        log.info("model of %r: %s", examples.label, metrics)
        return holdout_count

    version = PartFolder(spark, location).add_part(write_version, replace=True)
    return spark.read.parquet(f"{version.path}/predictions")
